"""The refused-but-legitimate report and its building blocks.

Every function takes and returns DataFrames and runs no Spark action, so the
steps compose with ``DataFrame.transform`` into one plan that Catalyst
optimises as a whole: year bounds and flags reach the Parquet scan, only the
needed columns are read, and aggregation is split into partial and final
steps.

The report's plan, read bottom-up::

    Sort uf, forma_pagamento, data_pedido (, id_pedido)     range shuffle
    +- Join on order id                                   broadcast or hash shuffle
       +- payments: year range, status = false, fraude = false (pushed to the scan)
       +- order totals: sum(price x quantity) by id, state, creation time
          +- order lines of the year, semi-joined to the qualifying order ids

The semi-join keeps only lines of orders that can reach the report before
they are aggregated; when the set of qualifying ids is small Spark
broadcasts it and the aggregation shuffles only matching lines, otherwise
both sides are hash-partitioned on the id once and the aggregation and the
final join reuse that partitioning.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from refusalscope.functions.time import in_utc_year
from refusalscope.schemas import REPORT_COLUMNS

DEFAULT_YEAR = 2025


def is_refused_legitimate(status: Column | str = "status", fraude: Column | str = "avaliacao_fraude.fraude") -> Column:
    """Refused and judged not fraudulent; a NULL in either flag disqualifies."""
    status = F.col(status) if isinstance(status, str) else status
    fraude = F.col(fraude) if isinstance(fraude, str) else fraude
    return (status == F.lit(False)) & (fraude == F.lit(False))


def filter_refused_legitimate(payments: DataFrame) -> DataFrame:
    """Payments refused although the fraud check found them legitimate, in any year.

    The score is never read: a legitimate verdict with a high score is kept.
    """
    return payments.where(is_refused_legitimate())


def filter_year(df: DataFrame, year: int = DEFAULT_YEAR, time_col: str = "data_processamento") -> DataFrame:
    """Rows whose ``time_col`` lies in the UTC calendar year; NULL times drop."""
    return df.where(in_utc_year(time_col, year))


def line_amount() -> Column:
    """Amount of an order line: unit price times quantity, unrounded; NULL propagates."""
    return F.col("VALOR_UNITARIO") * F.col("QUANTIDADE")


def line_totals(order_lines: DataFrame) -> DataFrame:
    """Order lines with ``valor_total_item`` added."""
    return order_lines.withColumn("valor_total_item", line_amount())


def order_totals(order_lines: DataFrame) -> DataFrame:
    """Sum of line amounts per (order id, state, creation time).

    An order whose lines disagree on state or time gets one total per
    combination; NULL keys form their own groups and NULL amounts are
    skipped (an all-NULL group totals NULL). Partial aggregation before the
    shuffle keeps hot customers' large orders cheap.
    """
    return order_lines.groupBy("ID_PEDIDO", "UF", "DATA_CRIACAO").agg(
        F.sum(line_amount()).alias("valor_total_pedido")
    )


def join_payments_orders(payments: DataFrame, orders: DataFrame) -> DataFrame:
    """Inner equi-join on exact order id; m payments and n order rows give m x n rows.

    NULL ids never match. ``orders`` may be raw order lines or order totals;
    only ``id_pedido`` is kept as the key column.
    """
    joined = payments.join(orders, payments["id_pedido"] == orders["ID_PEDIDO"], "inner")
    return joined.drop(orders["ID_PEDIDO"])


def flatten_payment(payments: DataFrame) -> DataFrame:
    """Payments with the fraud verdict's fields as top-level columns."""
    return payments.select(
        "id_pedido",
        "forma_pagamento",
        "valor_pagamento",
        "status",
        "data_processamento",
        F.col("avaliacao_fraude.fraude").alias("fraude"),
        F.col("avaliacao_fraude.score").alias("score"),
    )


def report_projection(joined: DataFrame) -> DataFrame:
    """The five report columns; amount and date come from the order, not the payment."""
    return joined.select(
        F.col("id_pedido"),
        F.col("UF").alias("uf"),
        F.col("forma_pagamento"),
        F.col("valor_total_pedido"),
        F.col("DATA_CRIACAO").alias("data_pedido"),
    )


def report_order() -> list[Column]:
    """Sort keys of the report: state, method, order time (NULLs first), then id."""
    return [
        F.col("uf").asc_nulls_first(),
        F.col("forma_pagamento").asc_nulls_first(),
        F.col("data_pedido").asc_nulls_first(),
        F.col("id_pedido").asc_nulls_first(),
    ]


def sort_report(report: DataFrame) -> DataFrame:
    """Report sorted by state, method and order time (NULLs first, byte order).

    Ties on all three keys break by order id, so output is repeatable.
    """
    return report.orderBy(*report_order())


def report_positions(report: DataFrame) -> DataFrame:
    """Sorted report with ``pos``, the 1-based position of each row.

    Positions come from the distributed global sort itself (see
    ``ordered.global_positions``); no task sees more than its own range.
    """
    from refusalscope.operators.ordered import global_positions

    return global_positions(sort_report(report), "pos")


def report_preview(report: DataFrame, n: int = 20) -> DataFrame:
    """The first ``n`` rows of the sorted report (a top-k, not a full sort)."""
    return sort_report(report).limit(n)


def qualifying_payments(payments: DataFrame, year: int) -> DataFrame:
    """Payments processed in the UTC ``year`` that were refused although judged legitimate."""
    return filter_refused_legitimate(filter_year(payments, year, "data_processamento"))


def order_totals_for(order_lines: DataFrame, year: int, order_ids: DataFrame | None = None) -> DataFrame:
    """Totals of the orders created in ``year``, optionally only for ``order_ids``."""
    lines = filter_year(order_lines, year, "DATA_CRIACAO").select(
        "ID_PEDIDO", "UF", "DATA_CRIACAO", "VALOR_UNITARIO", "QUANTIDADE"
    )
    if order_ids is not None:
        lines = lines.join(order_ids, lines["ID_PEDIDO"] == order_ids["id_pedido"], "left_semi")
    return order_totals(lines)


def refused_legitimate_report(payments: DataFrame, order_lines: DataFrame, year: int = DEFAULT_YEAR, sort: bool = True) -> DataFrame:
    """Orders of ``year`` whose payment was refused although judged legitimate.

    One row per pair of qualifying payment row and order total with the same
    exact id; both the payment's processing time and the order's creation
    time must fall in the UTC year. Repeated payments give repeated rows.
    """
    pays = qualifying_payments(payments, year).select("id_pedido", "forma_pagamento")
    return report_from_qualifying(pays, order_lines, year, sort)


def report_from_qualifying(pays: DataFrame, order_lines: DataFrame, year: int, sort: bool = True) -> DataFrame:
    """The report from already qualifying payments (``id_pedido``, ``forma_pagamento``).

    ``pays`` feeds both the semi-join that trims the order lines and the final
    join; callers reading expensive sources (gzip JSON) persist it once.
    """
    ids = pays.select("id_pedido").where(F.col("id_pedido").isNotNull()).distinct()
    totals = order_totals_for(order_lines, year, ids)
    report = report_projection(join_payments_orders(pays, totals)).select(*REPORT_COLUMNS)
    return sort_report(report) if sort else report
