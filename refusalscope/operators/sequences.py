"""Time-ordered views: attempt sequences, sessions, running totals and trends.

Per-key orderings (an order's attempts, a customer's orders) go through
``ordered_scan``, which spreads each key over hour buckets. Calendar series
(daily or monthly counts per state or method) are first aggregated to one row
per key and period, so their windows hold at most one row per period.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from refusalscope.functions.time import MICROS_PER_SECOND, seconds_between, utc_date, utc_month
from refusalscope.operators.ordered import hour_bucket, ordered_scan
from refusalscope.operators.quality import dedup_payments
from refusalscope.operators.report import is_refused_legitimate, line_amount


def fill_calendar(counts: DataFrame, key: str, period: str, value: str, step: str) -> DataFrame:
    """Every period from each key's first to its last, missing periods counted 0.

    ``step`` is an interval literal such as ``1 day``. The calendar of a key is
    generated from its first and last period only (one row per key before the
    explode), so it holds one row per key and period.
    """
    span = counts.groupBy(key).agg(F.min(period).alias("__lo"), F.max(period).alias("__hi"))
    calendar = span.select(key, F.explode(F.sequence("__lo", "__hi", F.expr(f"INTERVAL {step}"))).alias(period))
    found = counts.select(F.col(key).alias("__k"), F.col(period).alias("__p"), F.col(value).alias("__v"))
    cond = F.col(key).eqNullSafe(F.col("__k")) & (F.col(period) == F.col("__p"))
    filled = calendar.join(found, cond, "left")
    return filled.select(key, period, F.coalesce("__v", F.lit(0)).alias(value))


def rolling_7day_false_declines(payments: DataFrame, order_lines: DataFrame) -> DataFrame:
    """Daily false declines per state with the trailing seven-day total.

    A payment counts once for each distinct non-NULL state of its order's
    lines, or under NULL when there is none.
    """
    fd = payments.where(is_refused_legitimate() & F.col("data_processamento").isNotNull()).select(
        "id_pedido", utc_date("data_processamento").alias("day")
    )
    states = (
        order_lines.where(F.col("ID_PEDIDO").isNotNull() & F.col("UF").isNotNull())
        .select("ID_PEDIDO", "UF")
        .distinct()
    )
    located = fd.join(states, fd["id_pedido"] == states["ID_PEDIDO"], "left").select(F.col("UF").alias("uf"), "day")
    daily = located.groupBy("uf", "day").agg(F.count(F.lit(1)).alias("daily"))
    filled = fill_calendar(daily, "uf", "day", "daily", "1 day")
    w = Window.partitionBy("uf").orderBy("day").rowsBetween(-6, Window.currentRow)
    return filled.select("uf", "day", "daily", F.sum("daily").over(w).cast("bigint").alias("rolling_7d"))


def month_over_month_false_declines(payments: DataFrame) -> DataFrame:
    """Monthly false declines per method, empty months filled, with the change from the month before."""
    fd = payments.where(is_refused_legitimate() & F.col("data_processamento").isNotNull())
    counts = fd.groupBy("forma_pagamento", utc_month("data_processamento").alias("month")).agg(
        F.count(F.lit(1)).alias("false_declines")
    )
    filled = fill_calendar(counts, "forma_pagamento", "month", "false_declines", "1 month")
    w = Window.partitionBy("forma_pagamento").orderBy("month")
    prev = F.lag("false_declines").over(w)
    return filled.select(
        "forma_pagamento", "month", "false_declines", prev.alias("previous"), (F.col("false_declines") - prev).alias("change")
    )


def state_rank_by_month(all_years: DataFrame) -> DataFrame:
    """Dense rank of states within each month by the value of their false declines."""
    per_state = all_years.groupBy(utc_month("data_pedido").alias("month"), "uf").agg(
        F.coalesce(F.sum("valor_total_pedido"), F.lit(0.0)).alias("value"),
        F.count(F.lit(1)).alias("report_rows"),
    )
    w = Window.partitionBy("month").orderBy(F.col("value").desc())
    return per_state.withColumn("rank", F.dense_rank().over(w).cast("int"))


def top_states_per_method(report: DataFrame, n: int = 3) -> DataFrame:
    """For each method, the ``n`` states with the most report rows (ties by state text, NULL last)."""
    per_pair = report.groupBy("forma_pagamento", "uf").agg(F.count(F.lit(1)).alias("report_rows"))
    w = Window.partitionBy("forma_pagamento").orderBy(F.col("report_rows").desc(), F.col("uf").asc_nulls_last())
    ranked = per_pair.withColumn("position", F.row_number().over(w).cast("int"))
    return ranked.where(F.col("position") <= n).select("forma_pagamento", "position", "uf", "report_rows")


def customer_orders(order_lines: DataFrame) -> DataFrame:
    """One row per (customer, order): earliest creation time and value (0 if none)."""
    return (
        order_lines.where(F.col("ID_CLIENTE").isNotNull() & F.col("ID_PEDIDO").isNotNull())
        .groupBy("ID_CLIENTE", "ID_PEDIDO")
        .agg(F.min("DATA_CRIACAO").alias("order_time"), F.sum(line_amount()).alias("__value"))
        .where(F.col("order_time").isNotNull())
        .select("ID_CLIENTE", "ID_PEDIDO", "order_time", F.coalesce("__value", F.lit(0.0)).alias("order_value"))
    )


def running_customer_spend(order_lines: DataFrame) -> DataFrame:
    """Each customer's orders in time order with their rank and cumulative spend."""
    orders = customer_orders(order_lines)
    scanned = ordered_scan(
        orders,
        ["ID_CLIENTE"],
        [F.col("order_time").asc(), F.col("ID_PEDIDO").asc()],
        hour_bucket("order_time"),
        row_number="order_seq",
        running_sum={"cumulative": "order_value"},
    )
    return scanned.select(
        "ID_CLIENTE", "ID_PEDIDO", "order_time", "order_value", F.col("order_seq").cast("bigint"), "cumulative"
    )


def customer_purchase_sessions(order_lines: DataFrame, gap_minutes: int = 30) -> DataFrame:
    """Sessions of each customer's order events split by gaps longer than ``gap_minutes``."""
    events = (
        order_lines.where(
            F.col("ID_CLIENTE").isNotNull() & F.col("ID_PEDIDO").isNotNull() & F.col("DATA_CRIACAO").isNotNull()
        )
        .select("ID_CLIENTE", "ID_PEDIDO", F.col("DATA_CRIACAO").alias("t"))
        .distinct()
    )
    order = [F.col("t").asc(), F.col("ID_PEDIDO").asc()]
    gap = F.lit(gap_minutes * 60 * MICROS_PER_SECOND)

    with_previous = ordered_scan(events, ["ID_CLIENTE"], order, hour_bucket("t"), previous={"__prev": "t"})
    starts = F.col("__prev").isNull() | (F.unix_micros("t") - F.unix_micros("__prev") > gap)
    flagged = with_previous.withColumn("__start", F.when(starts, F.col("t"))).drop("__prev")
    # The latest start so far is the start of the event's session.
    sessions = ordered_scan(flagged, ["ID_CLIENTE"], order, hour_bucket("t"), running_max={"session_start": "__start"})
    return sessions.groupBy("ID_CLIENTE", "session_start").agg(
        F.max("t").alias("session_end"),
        F.count_distinct("ID_PEDIDO").alias("orders"),
        F.count(F.lit(1)).alias("events"),
    )


def _attempt_order() -> list[Column]:
    status_rank = F.when(F.col("status") == F.lit(False), 0).when(F.col("status") == F.lit(True), 1).otherwise(2)
    return [
        F.col("data_processamento").asc(),
        status_rank.asc(),
        F.col("forma_pagamento").asc_nulls_first(),
        F.col("valor_pagamento").asc_nulls_first(),
    ]


def attempt_sequence(payments: DataFrame) -> DataFrame:
    """Distinct payment rows numbered per order in time order, with the previous attempt."""
    rows = dedup_payments(payments).where(F.col("id_pedido").isNotNull() & F.col("data_processamento").isNotNull())
    return ordered_scan(
        rows,
        ["id_pedido"],
        _attempt_order(),
        hour_bucket("data_processamento"),
        row_number="attempt",
        previous={"prev_time": "data_processamento", "prev_method": "forma_pagamento", "prev_status": "status"},
    )


def payment_attempt_sequence(payments: DataFrame) -> DataFrame:
    """Each order's distinct payment attempts numbered in time order, with the gap to the previous one."""
    seq = attempt_sequence(payments)
    return seq.select(
        "id_pedido",
        F.col("attempt").cast("int").alias("attempt"),
        "data_processamento",
        "forma_pagamento",
        "status",
        seconds_between("data_processamento", "prev_time").alias("gap_seconds"),
    )


def method_switch_after_refusal(payments: DataFrame) -> DataFrame:
    """Retries after a refusal by (refused method, retry method), with approvals."""
    seq = attempt_sequence(payments)
    retries = seq.where((F.col("attempt") > 1) & (F.col("prev_status") == F.lit(False)))
    return retries.groupBy(F.col("prev_method").alias("from_method"), F.col("forma_pagamento").alias("to_method")).agg(
        F.count(F.lit(1)).alias("retries"), F.count(F.when(F.col("status") == F.lit(True), 1)).alias("approved")
    )
