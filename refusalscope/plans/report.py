"""The refused-but-legitimate report over the typed tables of a data folder.

Each ``(spark, data_dir)`` function reads ``payments`` and ``order_lines``
from ``data_dir`` and returns a DataFrame; the ``*_SQL`` constants state the
same results in plain SQL over tables of those names, for cross-checking.
"""

from __future__ import annotations

import logging

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from refusalscope.functions.time import utc_year
from refusalscope.operators import checks, report as ops
from refusalscope.schemas import REPORT, REPORT_COLUMNS
from refusalscope.sources.sinks import read_csv_export, read_parquet_or_empty, replace_parquet
from refusalscope.sources.sinks import sink_csv as write_csv
from refusalscope.sources.sinks import sink_parquet as write_parquet
from refusalscope.sources.tables import read_order_lines, read_payments
from refusalscope.sources.workspace import fresh_dir, stored

log = logging.getLogger(__name__)

DEFAULT_YEAR = ops.DEFAULT_YEAR


def _inputs(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    return read_payments(spark, data_dir), read_order_lines(spark, data_dir)


def filter_refused_legitimate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Payments refused although judged legitimate, in any year."""
    return ops.filter_refused_legitimate(read_payments(spark, data_dir))


def filter_year(spark: SparkSession, data_dir: str, year: int = DEFAULT_YEAR) -> DataFrame:
    """Payments processed in the UTC ``year``."""
    return ops.filter_year(read_payments(spark, data_dir), year)


def line_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Order lines with their amount, unit price times quantity."""
    return ops.line_totals(read_order_lines(spark, data_dir))


def order_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Order totals per (order id, state, creation time) over all order lines."""
    return ops.order_totals(read_order_lines(spark, data_dir))


def join_payments_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every payment paired with every order line of the same exact order id."""
    payments, lines = _inputs(spark, data_dir)
    return ops.join_payments_orders(ops.flatten_payment(payments), lines)


def report_projection(spark: SparkSession, data_dir: str) -> DataFrame:
    """All payments joined to all order totals, in the five report columns."""
    payments, lines = _inputs(spark, data_dir)
    totals = ops.order_totals(lines)
    return ops.report_projection(ops.join_payments_orders(payments.select("id_pedido", "forma_pagamento"), totals))


def refused_legitimate_report(spark: SparkSession, data_dir: str, year: int = DEFAULT_YEAR) -> DataFrame:
    """Flagship: the year's refused-but-legitimate orders, sorted for reading."""
    payments, lines = _inputs(spark, data_dir)
    return ops.refused_legitimate_report(payments, lines, year)


def require_non_empty(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row counts of payments and order lines; fails naming an empty one."""
    payments, lines = _inputs(spark, data_dir)
    return checks.require_non_empty(spark, {"payments": payments, "order_lines": lines})


def stage_counts(spark: SparkSession, data_dir: str, year: int = DEFAULT_YEAR) -> DataFrame:
    """Rows left after each step of the year's report."""
    payments, lines = _inputs(spark, data_dir)
    return checks.stage_counts(payments, lines, year)


def sort_report(spark: SparkSession, data_dir: str, year: int = DEFAULT_YEAR) -> DataFrame:
    """The year's report with each row's 1-based position in report order."""
    payments, lines = _inputs(spark, data_dir)
    return ops.report_positions(ops.refused_legitimate_report(payments, lines, year, sort=False))


def report_preview(spark: SparkSession, data_dir: str, year: int = DEFAULT_YEAR, n: int = 20) -> DataFrame:
    """The first ``n`` rows of the year's report in report order."""
    payments, lines = _inputs(spark, data_dir)
    return ops.report_preview(ops.refused_legitimate_report(payments, lines, year, sort=False), n)


def publish(spark: SparkSession, report: DataFrame, output_dir: str, single_file: bool = False) -> DataFrame:
    """Replace ``<output_dir>/fraud_report`` with the sorted report, then read it back.

    The previous report can be read until the new one is complete, and stays in
    ``fraud_report_previous``; a run that fails leaves it where it was.
    The written row count and a 20-row preview in report order are logged,
    both from the written files rather than by recomputing the inputs. An
    empty report still leaves a Parquet file with the five columns.
    """
    target = f"{output_dir.rstrip('/')}/fraud_report"
    replace_parquet(ops.sort_report(report.select(*REPORT_COLUMNS)), target, single_file=single_file)
    written = spark.read.schema(REPORT).parquet(target)
    log.info("report rows written: %d", written.count())
    preview = ops.report_preview(written, 20).collect()
    for row in preview:
        log.info("report: %s", ", ".join("NULL" if v is None else str(v) for v in row))
    return written


def publish_report(spark: SparkSession, data_dir: str, year: int = DEFAULT_YEAR, output_dir: str | None = None) -> DataFrame:
    """Publish the year's report to ``<output_dir>/fraud_report`` and return it read back."""
    payments, lines = _inputs(spark, data_dir)
    out = output_dir or fresh_dir(spark, "published-report")
    return publish(spark, ops.refused_legitimate_report(payments, lines, year, sort=False), out)


def all_years_report(payments: DataFrame, order_lines: DataFrame) -> DataFrame:
    """The report of every year at once, labelled with ``report_year``.

    A payment and an order total pair only when both fall in the same UTC
    year, exactly as running the yearly report once per year would, but in a
    single plan: the year becomes part of the join key.
    """
    pays = (
        ops.filter_refused_legitimate(payments)
        .where(F.col("data_processamento").isNotNull())
        .select("id_pedido", "forma_pagamento", utc_year("data_processamento").alias("report_year"))
    )
    ids = pays.select("id_pedido").where(F.col("id_pedido").isNotNull()).distinct()
    lines = order_lines.where(F.col("DATA_CRIACAO").isNotNull()).select(
        "ID_PEDIDO", "UF", "DATA_CRIACAO", "VALOR_UNITARIO", "QUANTIDADE"
    )
    lines = lines.join(ids, lines["ID_PEDIDO"] == ids["id_pedido"], "left_semi")
    totals = ops.order_totals(lines).withColumn("line_year", utc_year("DATA_CRIACAO"))
    joined = pays.join(
        totals, (pays["id_pedido"] == totals["ID_PEDIDO"]) & (pays["report_year"] == totals["line_year"]), "inner"
    )
    return joined.select(
        F.col("report_year").cast("int").alias("report_year"),
        pays["id_pedido"],
        F.col("UF").alias("uf"),
        F.col("forma_pagamento"),
        F.col("valor_total_pedido"),
        F.col("DATA_CRIACAO").alias("data_pedido"),
    )


def publish_all_years(spark: SparkSession, report: DataFrame, output_dir: str, years: list[int]) -> DataFrame:
    """Write each year's rows to a ``report_year=Y`` folder, replacing exactly the given years.

    A year without rows loses its old ones; years not given are left alone. A
    global sort by year and report order spreads every year over many
    writer tasks (a year is never funnelled into one task) while each task's
    files stay sorted.
    """
    rows = report.where(F.col("report_year").isin(years)).orderBy(F.col("report_year"), *ops.report_order())
    (
        rows.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("report_year")
        .parquet(output_dir)
    )
    written = {r[0] for r in report.select("report_year").distinct().collect()}
    for year in sorted(set(years) - written):
        spark.createDataFrame([], REPORT).write.mode("overwrite").parquet(f"{output_dir}/report_year={year}")
    schema = T.StructType([*REPORT.fields, T.StructField("report_year", T.IntegerType(), True)])
    return read_parquet_or_empty(spark, output_dir, schema).select("report_year", *REPORT_COLUMNS)


def report_all_years(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """The report of every year with payments, written one folder per year and read back."""
    payments, lines = _inputs(spark, data_dir)
    out = output_dir or fresh_dir(spark, "report-by-year")
    paid_in = payments.where("data_processamento is not null").select(utc_year("data_processamento")).distinct()
    report = stored(all_years_report(payments, lines), "report-of-all-years")
    return publish_all_years(spark, report, out, [r[0] for r in paid_in.collect()])


def sink_parquet(spark: SparkSession, data_dir: str, year: int = DEFAULT_YEAR) -> DataFrame:
    """Write the report to a fresh folder: overwrite, overwrite, append; read it back."""
    payments, lines = _inputs(spark, data_dir)
    report = ops.refused_legitimate_report(payments, lines, year).persist(StorageLevel.MEMORY_AND_DISK)
    target = fresh_dir(spark, "parquet-sink")
    try:
        for mode in ("overwrite", "overwrite", "append"):
            write_parquet(report, target, mode, single_file=True)
    finally:
        report.unpersist()
    return spark.read.schema(REPORT).parquet(target)


def sink_csv(spark: SparkSession, data_dir: str, year: int = DEFAULT_YEAR, separator: str = ",") -> DataFrame:
    """Export the report as one CSV file with a header, then read it back."""
    payments, lines = _inputs(spark, data_dir)
    report = ops.refused_legitimate_report(payments, lines, year)
    target = fresh_dir(spark, "csv-sink")
    write_csv(report, target, "overwrite", header=True, separator=separator, single_file=True)
    return read_csv_export(spark, target, REPORT, header=True, separator=separator)


# The same results stated in SQL (DuckDB dialect) for the default year 2025; times compare as
# UTC instants.
_IN_2025 = "{c} >= TIMESTAMPTZ '2025-01-01 00:00:00+00' AND {c} < TIMESTAMPTZ '2026-01-01 00:00:00+00'"

REPORT_ROWS_SQL = f"""
WITH qualifying AS (
  SELECT p.id_pedido, p.forma_pagamento FROM payments p
  WHERE {_IN_2025.format(c='p.data_processamento')}
    AND p.status = false AND p.avaliacao_fraude.fraude = false
), totals AS (
  SELECT l.ID_PEDIDO AS order_id, l.UF AS state, l.DATA_CRIACAO AS created,
         sum(l.VALOR_UNITARIO * l.QUANTIDADE) AS total
  FROM order_lines l
  WHERE {_IN_2025.format(c='l.DATA_CRIACAO')}
  GROUP BY l.ID_PEDIDO, l.UF, l.DATA_CRIACAO
)
SELECT q.id_pedido AS id_pedido, t.state AS uf, q.forma_pagamento AS forma_pagamento,
       t.total AS valor_total_pedido, t.created AS data_pedido
FROM qualifying q JOIN totals t ON q.id_pedido = t.order_id
"""

_REPORT_ORDER_SQL = "ORDER BY uf NULLS FIRST, forma_pagamento NULLS FIRST, data_pedido NULLS FIRST, id_pedido"

REFUSED_LEGITIMATE_REPORT_SQL = f"SELECT * FROM ({REPORT_ROWS_SQL}) r {_REPORT_ORDER_SQL}"

FILTER_REFUSED_LEGITIMATE_SQL = """
SELECT * FROM payments WHERE status = false AND avaliacao_fraude.fraude = false
"""

FILTER_YEAR_SQL = f"""
SELECT * FROM payments WHERE {_IN_2025.format(c='data_processamento')}
"""

LINE_TOTALS_SQL = """
SELECT *, VALOR_UNITARIO * QUANTIDADE AS valor_total_item FROM order_lines
"""

ORDER_TOTALS_SQL = """
SELECT ID_PEDIDO, UF, DATA_CRIACAO, sum(VALOR_UNITARIO * QUANTIDADE) AS valor_total_pedido
FROM order_lines GROUP BY ID_PEDIDO, UF, DATA_CRIACAO
"""

JOIN_PAYMENTS_ORDERS_SQL = """
SELECT p.id_pedido, p.forma_pagamento, p.valor_pagamento, p.status, p.data_processamento,
       p.avaliacao_fraude.fraude AS fraude, p.avaliacao_fraude.score AS score,
       l.PRODUTO, l.VALOR_UNITARIO, l.QUANTIDADE, l.DATA_CRIACAO, l.UF, l.ID_CLIENTE
FROM payments p JOIN order_lines l ON p.id_pedido = l.ID_PEDIDO
"""

REPORT_PROJECTION_SQL = """
WITH totals AS (
  SELECT ID_PEDIDO AS order_id, UF AS state, DATA_CRIACAO AS created,
         sum(VALOR_UNITARIO * QUANTIDADE) AS total
  FROM order_lines GROUP BY ID_PEDIDO, UF, DATA_CRIACAO
)
SELECT p.id_pedido AS id_pedido, t.state AS uf, p.forma_pagamento AS forma_pagamento,
       t.total AS valor_total_pedido, t.created AS data_pedido
FROM payments p JOIN totals t ON p.id_pedido = t.order_id
"""

REQUIRE_NON_EMPTY_SQL = """
SELECT 'payments' AS dataset, count(*) AS n_rows FROM payments
UNION ALL SELECT 'order_lines', count(*) FROM order_lines
"""

STAGE_COUNTS_SQL = f"""
WITH report AS ({REPORT_ROWS_SQL})
SELECT 'payments_in_year' AS stage, count(*) AS n_rows FROM payments
  WHERE {_IN_2025.format(c='data_processamento')}
UNION ALL SELECT 'lines_in_year', count(*) FROM order_lines
  WHERE {_IN_2025.format(c='DATA_CRIACAO')}
UNION ALL SELECT 'refused_legitimate', count(*) FROM payments
  WHERE {_IN_2025.format(c='data_processamento')} AND status = false AND avaliacao_fraude.fraude = false
UNION ALL SELECT 'order_totals', count(*) FROM (
  SELECT DISTINCT ID_PEDIDO, UF, DATA_CRIACAO FROM order_lines WHERE {_IN_2025.format(c='DATA_CRIACAO')})
UNION ALL SELECT 'report', count(*) FROM report
"""

REPORT_PREVIEW_SQL = f"SELECT * FROM ({REPORT_ROWS_SQL}) r {_REPORT_ORDER_SQL} LIMIT 20"

SORT_REPORT_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY uf NULLS FIRST, forma_pagamento NULLS FIRST,
                                data_pedido NULLS FIRST, id_pedido) AS BIGINT) AS pos, *
FROM ({REPORT_ROWS_SQL}) r
"""

REPORT_ALL_YEARS_SQL = """
WITH qualifying AS (
  SELECT p.id_pedido, p.forma_pagamento,
         CAST(year(p.data_processamento AT TIME ZONE 'UTC') AS INTEGER) AS y
  FROM payments p
  WHERE p.data_processamento IS NOT NULL AND p.status = false AND p.avaliacao_fraude.fraude = false
), totals AS (
  SELECT l.ID_PEDIDO AS order_id, l.UF AS state, l.DATA_CRIACAO AS created,
         CAST(year(l.DATA_CRIACAO AT TIME ZONE 'UTC') AS INTEGER) AS y,
         sum(l.VALOR_UNITARIO * l.QUANTIDADE) AS total
  FROM order_lines l WHERE l.DATA_CRIACAO IS NOT NULL
  GROUP BY ALL
)
SELECT q.y AS report_year, q.id_pedido AS id_pedido, t.state AS uf, q.forma_pagamento AS forma_pagamento,
       t.total AS valor_total_pedido, t.created AS data_pedido
FROM qualifying q JOIN totals t ON q.id_pedido = t.order_id AND q.y = t.y
"""

# Writing three times (overwrite, overwrite, append) leaves two copies.
SINK_PARQUET_SQL = f"""
SELECT * FROM ({REPORT_ROWS_SQL}) a
UNION ALL SELECT * FROM ({REPORT_ROWS_SQL}) b
"""

PUBLISH_REPORT_SQL = REPORT_ROWS_SQL

# CSV export trims outer white space from strings.
SINK_CSV_SQL = f"""
SELECT regexp_replace(id_pedido, '^\\s+|\\s+$', '', 'g') AS id_pedido,
       regexp_replace(uf, '^\\s+|\\s+$', '', 'g') AS uf,
       regexp_replace(forma_pagamento, '^\\s+|\\s+$', '', 'g') AS forma_pagamento,
       valor_total_pedido, data_pedido
FROM ({REPORT_ROWS_SQL}) r
"""
