"""Data-quality operators: validation with quarantine, duplicates, orphans, conflicts.

All are joins and aggregations that Spark partitions by key. Aggregations
combine map-side before the shuffle, so a hot key (the marketplace reseller,
a replayed order) costs one partial row per task, not one task for all its
rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from refusalscope.functions.text import (
    canonical_payment_method,
    is_order_id,
    is_state_code,
    normalized_order_id,
    DECIMAL_POINT_NUMBER,
    INTEGER_LITERAL,
)
from refusalscope.functions.time import parse_iso_timestamp, seconds_between, utc_year, whole_seconds_between
from refusalscope.operators.report import flatten_payment, line_amount
from refusalscope.schemas import ORDER_LINE_COLUMNS, PAYMENT_COLUMNS, PAYMENT_METHODS
from refusalscope.sources.parsing import order_csv_field_count, order_csv_fields

# --------------------------------------------------------------------------
# Validation


def _flag(cond: Column) -> Column:
    """A rule check that is false, never NULL, when its inputs are NULL-free and pass."""
    return F.coalesce(cond, F.lit(False))


def tag_reasons(df: DataFrame, rules: list[tuple[str, Column]]) -> DataFrame:
    """Add ``reasons``: the codes of the broken rules, in rule order."""
    codes = [F.when(_flag(cond), F.lit(code)) for code, cond in rules]
    return df.withColumn("reasons", F.array_compact(F.array(*codes)))


def payment_rules() -> list[tuple[str, Column]]:
    """Rules for a flattened payment row, in reporting order."""
    id_ = F.col("id_pedido")
    score = F.col("score")
    return [
        ("missing_id", id_.isNull()),
        ("bad_id", id_.isNotNull() & ~is_order_id(id_)),
        ("bad_method", F.col("forma_pagamento").isNull() | ~F.col("forma_pagamento").isin(*PAYMENT_METHODS)),
        ("bad_amount", F.col("valor_pagamento").isNull() | (F.col("valor_pagamento") < 0)),
        ("missing_status", F.col("status").isNull()),
        ("missing_time", F.col("data_processamento").isNull()),
        ("missing_verdict", F.col("fraude").isNull()),
        ("bad_score", score.isNull() | (score < 0) | (score > 1)),
    ]


def order_line_rules() -> list[tuple[str, Column]]:
    """Rules for an order line, in reporting order."""
    id_ = F.col("ID_PEDIDO")
    return [
        ("missing_id", id_.isNull()),
        ("bad_id", id_.isNotNull() & ~is_order_id(id_)),
        ("missing_product", F.col("PRODUTO").isNull() | (F.trim(F.regexp_replace("PRODUTO", r"\s", " ")) == "")),
        ("bad_price", F.col("VALOR_UNITARIO").isNull() | (F.col("VALOR_UNITARIO") < 0)),
        ("bad_quantity", F.col("QUANTIDADE").isNull() | (F.col("QUANTIDADE") < 1)),
        ("missing_time", F.col("DATA_CRIACAO").isNull()),
        ("bad_state", F.col("UF").isNull() | ~is_state_code("UF")),
        ("missing_customer", F.col("ID_CLIENTE").isNull()),
    ]


def validate_payments(payments: DataFrame) -> DataFrame:
    """Flattened payments with ``reasons``; an empty list means the row is valid."""
    return tag_reasons(flatten_payment(payments), payment_rules())


def validate_order_lines(order_lines: DataFrame) -> DataFrame:
    """Order lines with ``reasons``; an empty list means the row is valid."""
    return tag_reasons(order_lines.select(*ORDER_LINE_COLUMNS), order_line_rules())


def quarantined(tagged: DataFrame) -> DataFrame:
    """The rows that break at least one rule."""
    return tagged.where(F.size("reasons") > 0)


def clean(tagged: DataFrame) -> DataFrame:
    """The rows that break no rule, without the ``reasons`` column."""
    return tagged.where(F.size("reasons") == 0).drop("reasons")


def split_write(tagged: DataFrame, path: str) -> tuple[str, str]:
    """Write valid and quarantined rows in one pass, under ``clean`` and ``quarantine``.

    One scan of the input feeds both tables: the rows are written partitioned
    by their destination, so clean plus quarantine equals the input.
    """
    dest = F.when(F.size("reasons") > 0, F.lit("quarantine")).otherwise(F.lit("clean"))
    tagged.withColumn("table", dest).write.mode("overwrite").partitionBy("table").parquet(path)
    return f"{path}/table=clean", f"{path}/table=quarantine"


# --------------------------------------------------------------------------
# Raw-line checks


def malformed_json_lines(lines: DataFrame) -> DataFrame:
    """Payment lines that are neither blank nor exactly one well-formed JSON object."""
    from refusalscope.sources.parsing import malformed_payment_lines

    return malformed_payment_lines(lines).select("file_name", "line_no", "line")


def csv_row_errors(lines: DataFrame) -> DataFrame:
    """Order CSV rows (all lines but each file's first) whose fields break the schema.

    Codes, in order: field_count, bad_price, bad_quantity, bad_time,
    bad_customer. A field missing from a short row fails its own rule.
    """
    f = "__f"
    rows = lines.where(F.col("line_no") != 1).select(
        "file_name", "line_no", order_csv_fields("line").alias(f), order_csv_field_count("line").alias("__n")
    )
    fields = [F.col(f"{f}.f{i}") for i in range(1, 9)]
    n_fields = F.col("__n")
    price, qty, ts, cust = fields[2], fields[3], fields[4], fields[6]
    cust_ok = cust.rlike(INTEGER_LITERAL) & cust.try_cast("int").isNotNull()
    rules = [
        ("field_count", n_fields != 7),
        ("bad_price", price.isNull() | ~price.rlike(DECIMAL_POINT_NUMBER)),
        ("bad_quantity", qty.isNull() | ~qty.rlike(INTEGER_LITERAL)),
        ("bad_time", parse_iso_timestamp(ts).isNull()),
        ("bad_customer", cust.isNull() | ~cust_ok),
    ]
    tagged = tag_reasons(rows, rules)
    return tagged.where(F.size("reasons") > 0).select("file_name", "line_no", "reasons")


def file_year_mismatch(decoded: DataFrame) -> DataFrame:
    """Payment rows filed under a year other than the UTC year they were processed in.

    ``decoded`` is payments decoded from lines with their ``file_name``.
    """
    rows = decoded.select(
        "file_name",
        F.regexp_extract("file_name", r"pagamentos-([0-9]{4})", 1).alias("__fy"),
        utc_year("data_processamento").alias("row_year"),
    ).where(F.col("row_year").isNotNull())
    rows = rows.withColumn("file_year", F.when(F.col("__fy") != "", F.col("__fy").cast("int")))
    return (
        rows.where(F.col("row_year") != F.col("file_year"))
        .groupBy("file_name", "file_year", "row_year")
        .agg(F.count(F.lit(1)).alias("n_rows"))
    )


# --------------------------------------------------------------------------
# Duplicates


def duplicate_payments(payments: DataFrame) -> DataFrame:
    """Sets of payment rows equal in all six columns (NULL equals NULL), with their size."""
    grouped = payments.groupBy(*PAYMENT_COLUMNS).agg(F.count(F.lit(1)).alias("copies")).where(F.col("copies") > 1)
    return grouped.select(
        *[c for c in PAYMENT_COLUMNS if c != "avaliacao_fraude"],
        F.col("avaliacao_fraude.fraude").alias("fraude"),
        F.col("avaliacao_fraude.score").alias("score"),
        F.col("avaliacao_fraude").isNull().alias("avaliacao_null"),
        "copies",
    )


def dedup_payments(payments: DataFrame) -> DataFrame:
    """Each distinct payment row once (idempotent)."""
    return payments.select(*PAYMENT_COLUMNS).distinct()


def dedup_order_lines(order_lines: DataFrame) -> DataFrame:
    """Each distinct order line once (NULL equal to NULL); idempotent."""
    return order_lines.select(*ORDER_LINE_COLUMNS).distinct()


def normalize_payment_methods(payments: DataFrame) -> DataFrame:
    """Every raw method spelling with its canonical method and its number of rows."""
    counts = payments.groupBy(F.col("forma_pagamento").alias("raw_value")).agg(F.count(F.lit(1)).alias("n_rows"))
    return counts.select("raw_value", canonical_payment_method("raw_value").alias("canonical"), "n_rows")


# --------------------------------------------------------------------------
# Referential checks


def _line_ids(order_lines: DataFrame) -> DataFrame:
    return order_lines.select(F.col("ID_PEDIDO").alias("__id")).where(F.col("__id").isNotNull())


def orphan_payments(payments: DataFrame, order_lines: DataFrame) -> DataFrame:
    """Payments naming an order id (exact text) that no order line has."""
    ids = _line_ids(order_lines)
    pays = payments.where(F.col("id_pedido").isNotNull())
    return pays.join(ids, pays["id_pedido"] == ids["__id"], "left_anti").select(*PAYMENT_COLUMNS)


def unpaid_orders(payments: DataFrame, order_lines: DataFrame) -> DataFrame:
    """Orders with lines but no payment attempt at all."""
    per_order = (
        order_lines.where(F.col("ID_PEDIDO").isNotNull())
        .groupBy("ID_PEDIDO")
        .agg(F.count(F.lit(1)).alias("n_lines"), F.min("DATA_CRIACAO").alias("first_created"))
    )
    paid = payments.select(F.col("id_pedido").alias("__id")).where(F.col("__id").isNotNull())
    return per_order.join(paid, per_order["ID_PEDIDO"] == paid["__id"], "left_anti")


def order_line_conflicts(order_lines: DataFrame) -> DataFrame:
    """Orders whose lines disagree on state or creation time (NULL counts as a value)."""
    per_order = (
        order_lines.where(F.col("ID_PEDIDO").isNotNull())
        .groupBy("ID_PEDIDO")
        .agg(
            # A one-field struct is never NULL, so a NULL value counts as distinct.
            F.count_distinct(F.struct("UF")).alias("n_states"),
            F.count_distinct(F.struct("DATA_CRIACAO")).alias("n_times"),
            F.count(F.lit(1)).alias("n_lines"),
        )
    )
    return per_order.where((F.col("n_states") > 1) | (F.col("n_times") > 1))


def order_value_by_id(order_lines: DataFrame) -> DataFrame:
    """Total of all lines per exact order id, any state or time; NULL if no amount."""
    return (
        order_lines.where(F.col("ID_PEDIDO").isNotNull())
        .groupBy("ID_PEDIDO")
        .agg(F.sum(line_amount()).alias("order_total"))
    )


def order_creation(order_lines: DataFrame) -> DataFrame:
    """Earliest non-NULL creation time per exact order id (ids with none are absent)."""
    return (
        order_lines.where(F.col("ID_PEDIDO").isNotNull() & F.col("DATA_CRIACAO").isNotNull())
        .groupBy("ID_PEDIDO")
        .agg(F.min("DATA_CRIACAO").alias("created_at"))
    )


def payment_amount_mismatch(payments: DataFrame, order_lines: DataFrame, tolerance: float = 0.01) -> DataFrame:
    """Payments whose amount differs from their order's total by more than ``tolerance``.

    The order total sums all lines of the exact id, in any state or time;
    payments or orders without an amount are not listed.
    """
    totals = order_value_by_id(order_lines).where(F.col("order_total").isNotNull())
    pays = payments.where(F.col("valor_pagamento").isNotNull()).select("id_pedido", "valor_pagamento")
    joined = pays.join(totals, pays["id_pedido"] == totals["ID_PEDIDO"], "inner")
    diff = F.col("valor_pagamento") - F.col("order_total")
    return joined.where(F.abs(diff) > tolerance).select(
        pays["id_pedido"], "valor_pagamento", "order_total", diff.alias("difference")
    )


def payments_before_order(payments: DataFrame, order_lines: DataFrame) -> DataFrame:
    """Payments processed before their order's earliest creation time, with the lead in seconds."""
    created = order_creation(order_lines)
    pays = payments.where(F.col("data_processamento").isNotNull()).select("id_pedido", "data_processamento")
    joined = pays.join(created, pays["id_pedido"] == created["ID_PEDIDO"], "inner")
    return joined.where(F.col("data_processamento") < F.col("created_at")).select(
        pays["id_pedido"],
        "data_processamento",
        "created_at",
        whole_seconds_between("created_at", "data_processamento").alias("lead_seconds"),
    )


def id_case_mismatches(payments: DataFrame, order_lines: DataFrame) -> DataFrame:
    """Distinct (payment id, line id) pairs equal only after trimming and lower-casing.

    Both sides are reduced to distinct ids first; the pairs are then found by
    an equi-join on the normalised id, so only variants of one id meet.
    """
    pay_ids = (
        payments.select(F.col("id_pedido").alias("payment_id")).where(F.col("payment_id").isNotNull()).distinct()
        .withColumn("normalized_id", normalized_order_id("payment_id"))
    )
    line_ids = (
        order_lines.select(F.col("ID_PEDIDO").alias("line_id")).where(F.col("line_id").isNotNull()).distinct()
        .withColumn("__norm", normalized_order_id("line_id"))
    )
    pairs = pay_ids.join(line_ids, pay_ids["normalized_id"] == line_ids["__norm"], "inner")
    return pairs.where(F.col("payment_id") != F.col("line_id")).select("normalized_id", "payment_id", "line_id")


# --------------------------------------------------------------------------
# Per-order payment history


def _status_code(c: Column) -> Column:
    return F.when(c.isNull(), F.lit(0)).when(c, F.lit(2)).otherwise(F.lit(1))


def payment_attempts_per_order(payments: DataFrame) -> DataFrame:
    """Attempts, refusals, approvals, first/last time and final status per order.

    One aggregation: the latest row's status is found by taking the greatest
    ``(time, status)`` and the greatest ``(time, -status)``; if they disagree
    the latest time is shared by rows of different status and the final
    status is NULL.
    """
    rows = dedup_payments(payments).where(F.col("id_pedido").isNotNull())
    ts = F.col("data_processamento")
    code = _status_code(F.col("status"))
    agg = rows.groupBy("id_pedido").agg(
        F.count(F.lit(1)).alias("attempts"),
        F.count(F.when(F.col("status") == F.lit(False), 1)).alias("refused"),
        F.count(F.when(F.col("status") == F.lit(True), 1)).alias("approved"),
        F.min(ts).alias("first_at"),
        F.max(ts).alias("last_at"),
        F.max(F.when(ts.isNotNull(), F.struct(ts.alias("t"), code.alias("c")))).alias("__hi"),
        F.max(F.when(ts.isNotNull(), F.struct(ts.alias("t"), (-code).alias("c")))).alias("__lo"),
    )
    hi, lo = F.col("__hi.c"), -F.col("__lo.c")
    final = F.when(hi.isNotNull() & (hi == lo), F.when(hi == 2, F.lit(True)).when(hi == 1, F.lit(False)))
    return agg.select("id_pedido", "attempts", "refused", "approved", "first_at", "last_at", final.alias("final_status"))


def recovered_orders(payments: DataFrame) -> DataFrame:
    """Orders first refused and later approved, with the time to recover.

    Two keyed aggregations joined on the order id: the first refusal per
    order, then the first approval after it and the refusals in between.
    """
    rows = payments.where(
        F.col("id_pedido").isNotNull() & F.col("status").isNotNull() & F.col("data_processamento").isNotNull()
    ).select("id_pedido", "status", "data_processamento")
    first = rows.where(~F.col("status")).groupBy("id_pedido").agg(F.min("data_processamento").alias("first_refused_at"))
    joined = rows.join(first, "id_pedido")
    ts = F.col("data_processamento")
    recovered = (
        joined.where(F.col("status") & (ts > F.col("first_refused_at")))
        .groupBy("id_pedido", "first_refused_at")
        .agg(F.min(ts).alias("recovered_at"))
    )
    between = joined.join(recovered.select("id_pedido", "recovered_at"), "id_pedido")
    counts = (
        between.where(~F.col("status") & (ts >= F.col("first_refused_at")) & (ts < F.col("recovered_at")))
        .groupBy("id_pedido")
        .agg(F.count(F.lit(1)).alias("refusals_before"))
    )
    return recovered.join(counts, "id_pedido", "left").select(
        "id_pedido",
        "first_refused_at",
        "recovered_at",
        whole_seconds_between("recovered_at", "first_refused_at").alias("recovery_seconds"),
        F.coalesce("refusals_before", F.lit(0)).cast("bigint").alias("refusals_before"),
    )


def latest_status(current: DataFrame, arrivals: DataFrame) -> DataFrame:
    """Merge newly arrived payments into a current-status table, one row per order.

    Merging the same arrivals twice changes nothing.
    """
    cols = ["id_pedido", "forma_pagamento", "valor_pagamento", "status", "data_processamento", "fraude", "score"]
    old, new = current.select(*cols, F.lit(0).alias("__new")), arrivals.select(*cols, F.lit(1).alias("__new"))
    return latest_attempts(old.unionByName(new), newer="__new")


def latest_attempts(payments: DataFrame, newer: str | None = None) -> DataFrame:
    """One row per order: its latest attempt among flattened ``payments``.

    For each non-NULL id the row with the greatest processing time wins
    (NULL times lose to any time); ties prefer an approved status, then the
    greatest ``newer``. ``max_by`` is a mergeable aggregate, so an order with
    many attempts is combined map-side before the shuffle.
    """
    cols = ["forma_pagamento", "valor_pagamento", "status", "data_processamento", "fraude", "score"]
    ts = F.col("data_processamento")
    rank = F.struct(
        ts.isNotNull().alias("has_time"),
        ts.alias("t"),
        F.coalesce(F.col("status"), F.lit(False)).alias("approved"),
        (F.col(newer) if newer else F.lit(0)).alias("newer"),
        # Attempts that still tie are told apart by their other values, so that row order never decides.
        "forma_pagamento", "valor_pagamento", "fraude", "score",
    )
    winner = F.max_by(F.struct(*cols), rank)
    latest = payments.where(F.col("id_pedido").isNotNull()).groupBy("id_pedido").agg(winner.alias("__w"))
    return latest.select("id_pedido", *[F.col(f"__w.{c}").alias(c) for c in cols])


def seconds_lag(payments: DataFrame, order_lines: DataFrame) -> DataFrame:
    """Payment rows with their order's creation time and lag in seconds (both present)."""
    created = order_creation(order_lines)
    pays = payments.where(F.col("data_processamento").isNotNull()).select(
        "id_pedido", "forma_pagamento", "status", "data_processamento"
    )
    joined = pays.join(created, pays["id_pedido"] == created["ID_PEDIDO"], "inner")
    return joined.select(
        pays["id_pedido"],
        "forma_pagamento",
        "status",
        "created_at",
        "data_processamento",
        seconds_between("data_processamento", "created_at").alias("lag_seconds"),
    )
