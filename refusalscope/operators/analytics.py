"""Reporting aggregates over payments, order lines and the yearly report.

Each is a keyed aggregation that Spark splits into a map-side partial step
and a final step, so hot keys (the reseller account, the largest state)
shrink to one partial row per task before any shuffle. Where a result is
re-aggregated (rollups, pivots) the input is first reduced to one row per
finest group, so the expansion works on small data.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from refusalscope.functions.time import (
    BRAZIL_TIME_ZONE,
    MICROS_PER_DAY,
    in_utc_year,
    iso_weekday,
    local_hour,
    utc_month,
    utc_year,
)
from refusalscope.operators.quality import order_value_by_id, seconds_lag
from refusalscope.operators.report import is_refused_legitimate, line_amount, order_totals
from refusalscope.schemas import PAYMENT_METHODS


def _count_if(cond: Column) -> Column:
    return F.count(F.when(cond, F.lit(1)))


def refused() -> Column:
    """A refused payment: status false (a NULL status is not refused)."""
    return F.col("status") == F.lit(False)


def refusal_rate_by_method_month(payments: DataFrame) -> DataFrame:
    """Payments, refusals and false declines per UTC month and method as stored.

    The refusal rate divides refusals by the payments whose status is known,
    and is NULL when none is.
    """
    rows = payments.where(F.col("data_processamento").isNotNull())
    agg = rows.groupBy(utc_month("data_processamento").alias("month"), "forma_pagamento").agg(
        F.count(F.lit(1)).alias("payments"),
        _count_if(refused()).alias("refused"),
        _count_if(is_refused_legitimate()).alias("false_declines"),
        F.count("status").alias("__known"),
    )
    rate = F.when(F.col("__known") > 0, F.col("refused") / F.col("__known"))
    return agg.select("month", "forma_pagamento", "payments", "refused", "false_declines", rate.alias("refusal_rate"))


def false_declines_by_state_method(report: DataFrame) -> DataFrame:
    """Report rows, distinct orders and summed order value per state and method.

    An order refused twice appears twice in the report, so its value counts
    twice, as in the report itself.
    """
    return report.groupBy("uf", "forma_pagamento").agg(
        F.count(F.lit(1)).alias("report_rows"),
        F.count_distinct("id_pedido").alias("orders"),
        F.sum("valor_total_pedido").alias("total_value"),
    )


def false_decline_value_by_month(payments: DataFrame, order_lines: DataFrame) -> DataFrame:
    """Order value lost per month to false declines of orders never approved.

    An order counts in month M when it has a refused-but-legitimate payment
    processed in M and no approved payment at all; its value is the total of
    all its lines. Each order counts once per month.
    """
    pays = payments.where(F.col("id_pedido").isNotNull())
    approved = pays.where(F.col("status") == F.lit(True)).select("id_pedido").distinct()
    declined = (
        pays.where(is_refused_legitimate() & F.col("data_processamento").isNotNull())
        .select("id_pedido", utc_month("data_processamento").alias("month"))
        .distinct()
        .join(approved, "id_pedido", "left_anti")
    )
    values = order_value_by_id(order_lines)
    joined = declined.join(values, declined["id_pedido"] == values["ID_PEDIDO"], "left")
    return joined.groupBy("month").agg(F.count(F.lit(1)).alias("orders"), F.sum("order_total").alias("value"))


def state_method_pivot(report: DataFrame) -> DataFrame:
    """Report rows per state, one column per canonical method plus ``other``."""
    method = F.col("forma_pagamento")
    cols = [_count_if(method == m).alias(m) for m in PAYMENT_METHODS]
    known = method.isin(*PAYMENT_METHODS)
    return report.groupBy("uf").agg(*cols, _count_if(~known | method.isNull()).alias("other"))


def false_declines_rollup(report: DataFrame) -> DataFrame:
    """Counts and value per (state, method), per state and overall, with a ``level``."""
    finest = report.groupBy("uf", "forma_pagamento").agg(
        F.count(F.lit(1)).alias("__n"), F.sum("valor_total_pedido").alias("__v")
    )
    rolled = finest.rollup("uf", "forma_pagamento").agg(
        F.sum("__n").alias("report_rows"), F.sum("__v").alias("total_value"), F.grouping_id().alias("__gid")
    )
    level = F.when(F.col("__gid") == 0, 2).when(F.col("__gid") == 1, 1).otherwise(0).cast("int")
    return rolled.select(
        level.alias("level"), "uf", "forma_pagamento", F.col("report_rows").cast("bigint").alias("report_rows"), "total_value"
    )


def customer_false_declines(report: DataFrame, order_lines: DataFrame) -> DataFrame:
    """Per owning customer: falsely declined orders and their value (largest total per order)."""
    per_order = report.groupBy("id_pedido").agg(F.max("valor_total_pedido").alias("__v"))
    owners = (
        order_lines.where(F.col("ID_PEDIDO").isNotNull() & F.col("ID_CLIENTE").isNotNull())
        .select("ID_PEDIDO", "ID_CLIENTE")
        .distinct()
    )
    joined = per_order.join(owners, per_order["id_pedido"] == owners["ID_PEDIDO"], "inner")
    return joined.groupBy("ID_CLIENTE").agg(F.count(F.lit(1)).alias("orders"), F.sum("__v").alias("value"))


def ranked_top(df: DataFrame, order: list[Column], n: int, rank_name: str = "rank") -> DataFrame:
    """The first ``n`` rows by ``order`` with a 1-based rank.

    ``limit`` over a sort plans as a top-k (each task keeps its best ``n``),
    and only those ``n`` rows are numbered.
    """
    top = df.orderBy(*order).limit(n)
    return top.withColumn(rank_name, F.row_number().over(Window.orderBy(*order)).cast("int"))


def top_customers_by_false_declines(customers: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` customers with the most falsely declined orders (ties by value, then id)."""
    order = [F.col("orders").desc(), F.col("value").desc_nulls_last(), F.col("ID_CLIENTE").asc()]
    return ranked_top(customers, order, n).select("rank", "ID_CLIENTE", "orders", "value")


def top_products_by_revenue(order_lines: DataFrame, year: int, n: int = 20) -> DataFrame:
    """The ``n`` products with the highest line revenue among lines created in ``year``.

    Products are grouped by their exact text; ties break by product text in
    byte order.
    """
    lines = order_lines.where(in_utc_year("DATA_CRIACAO", year) & F.col("PRODUTO").isNotNull())
    per_product = lines.groupBy("PRODUTO").agg(
        F.sum(line_amount()).alias("revenue"), F.sum("QUANTIDADE").cast("bigint").alias("units")
    )
    order = [F.col("revenue").desc_nulls_last(), F.col("PRODUTO").asc()]
    return ranked_top(per_product, order, n).select("rank", "PRODUTO", "revenue", "units")


def basket_size_distribution(order_lines: DataFrame) -> DataFrame:
    """How many orders have 1, 2, 3, ... distinct lines, per UTC year of the order.

    Repeated lines are removed first; an order's year is that of its earliest
    creation time, and orders with no time are skipped.
    """
    from refusalscope.operators.quality import dedup_order_lines

    per_order = (
        dedup_order_lines(order_lines)
        .where(F.col("ID_PEDIDO").isNotNull())
        .groupBy("ID_PEDIDO")
        .agg(F.min("DATA_CRIACAO").alias("__first"), F.count(F.lit(1)).alias("n_lines"))
        .where(F.col("__first").isNotNull())
    )
    return per_order.groupBy(utc_year("__first").alias("year"), "n_lines").agg(F.count(F.lit(1)).alias("orders"))


def payment_lag_by_method(payments: DataFrame, order_lines: DataFrame) -> DataFrame:
    """Seconds from order creation to payment per method: count, min, max, mean, negatives."""
    lags = seconds_lag(payments, order_lines)
    lag = F.col("lag_seconds")
    return lags.groupBy("forma_pagamento").agg(
        F.count(F.lit(1)).alias("payments"),
        F.min(lag).alias("min_lag"),
        F.max(lag).alias("max_lag"),
        F.avg(lag).alias("mean_lag"),
        _count_if(lag < 0).alias("negative"),
    )


def late_settlements(payments: DataFrame, order_lines: DataFrame, days: int = 5) -> DataFrame:
    """Payments processed more than ``days`` days after their order was created."""
    lags = seconds_lag(payments, order_lines)
    late = F.unix_micros("data_processamento") > F.unix_micros("created_at") + F.lit(days * MICROS_PER_DAY)
    return lags.where(late).select(
        "id_pedido", "forma_pagamento", "status", "created_at", "data_processamento",
        (F.col("lag_seconds") / F.lit(86400.0)).alias("lag_days"),
    )


def score_band_distribution(payments: DataFrame) -> DataFrame:
    """Payments per tenth of the fraud score, verdict and status.

    Scores outside [0, 1] are skipped and a score of 1.0 joins the 0.9 band.
    """
    score = F.col("avaliacao_fraude.score")
    rows = payments.where(score.isNotNull() & (score >= 0) & (score <= 1))
    band = F.least(F.floor(score * 10), F.lit(9)) / F.lit(10.0)
    return rows.groupBy(
        band.alias("band"), F.col("avaliacao_fraude.fraude").alias("fraude"), F.col("status")
    ).agg(F.count(F.lit(1)).alias("payments"))


def score_thresholds(step_percent: int = 5) -> list[float]:
    """Thresholds 0.05, 0.10, ..., 0.95 as the doubles nearest those decimals."""
    return [float(f"{p / 100:.2f}") for p in range(step_percent, 100, step_percent)]


def score_threshold_confusion(payments: DataFrame, thresholds: list[float] | None = None) -> DataFrame:
    """Confusion counts of ``score >= t`` against the verdict, for every threshold in one pass."""
    thresholds = thresholds or score_thresholds()
    score = F.col("avaliacao_fraude.score")
    fraud = F.col("avaliacao_fraude.fraude")
    rows = payments.where(score.isNotNull() & fraud.isNotNull())
    aggs = []
    for i, t in enumerate(thresholds):
        pred = score >= F.lit(t)
        aggs += [
            _count_if(pred & fraud).alias(f"tp{i}"),
            _count_if(pred & ~fraud).alias(f"fp{i}"),
            _count_if(~pred & fraud).alias(f"fn{i}"),
            _count_if(~pred & ~fraud).alias(f"tn{i}"),
        ]
    wide = rows.agg(*aggs)
    cells = [
        F.struct(
            F.lit(t).alias("threshold"),
            F.col(f"tp{i}").alias("tp"),
            F.col(f"fp{i}").alias("fp"),
            F.col(f"fn{i}").alias("fn"),
            F.col(f"tn{i}").alias("tn"),
        )
        for i, t in enumerate(thresholds)
    ]
    long = wide.select(F.explode(F.array(*cells)).alias("c")).select("c.*")
    prec = F.when(F.col("tp") + F.col("fp") > 0, F.col("tp") / (F.col("tp") + F.col("fp")))
    rec = F.when(F.col("tp") + F.col("fn") > 0, F.col("tp") / (F.col("tp") + F.col("fn")))
    return long.select("threshold", "tp", "fp", "fn", "tn", prec.alias("precision"), rec.alias("recall"))


def high_score_not_flagged(payments: DataFrame, cutoff: float = 0.8) -> DataFrame:
    """Refused payments judged legitimate although their fraud score is at least ``cutoff``."""
    score = F.col("avaliacao_fraude.score")
    return payments.where(is_refused_legitimate() & (score >= F.lit(cutoff))).select(
        "id_pedido", "forma_pagamento", "valor_pagamento", "data_processamento", score.alias("score")
    )


def hourly_refusal_profile(payments: DataFrame, tz: str = BRAZIL_TIME_ZONE) -> DataFrame:
    """Payments, refusals and false declines by local weekday and hour in ``tz``."""
    rows = payments.where(F.col("data_processamento").isNotNull() & F.col("status").isNotNull())
    agg = rows.groupBy(
        iso_weekday("data_processamento", tz).alias("weekday"), local_hour("data_processamento", tz).alias("hour")
    ).agg(
        F.count(F.lit(1)).alias("payments"),
        _count_if(refused()).alias("refused"),
        _count_if(is_refused_legitimate()).alias("false_declines"),
    )
    return agg.withColumn("refusal_rate", F.col("refused") / F.col("payments"))


def customer_order_stats(order_lines: DataFrame) -> DataFrame:
    """Per customer and UTC year: distinct orders, lines, units, spend and spend per order."""
    rows = order_lines.where(F.col("ID_CLIENTE").isNotNull() & F.col("DATA_CRIACAO").isNotNull())
    agg = rows.groupBy("ID_CLIENTE", utc_year("DATA_CRIACAO").alias("year")).agg(
        F.count_distinct("ID_PEDIDO").alias("orders"),
        F.count(F.lit(1)).alias("lines"),
        F.sum("QUANTIDADE").cast("bigint").alias("units"),
        F.sum(line_amount()).alias("spend"),
    )
    avg = F.when(F.col("orders") > 0, F.col("spend") / F.col("orders"))
    return agg.withColumn("avg_order", avg)


def product_revenue_by_state(order_lines: DataFrame) -> DataFrame:
    """Lines, units and revenue per UTC month, state and product."""
    rows = order_lines.where(F.col("DATA_CRIACAO").isNotNull())
    return rows.groupBy(utc_month("DATA_CRIACAO").alias("month"), "UF", "PRODUTO").agg(
        F.count(F.lit(1)).alias("lines"),
        F.sum("QUANTIDADE").cast("bigint").alias("units"),
        F.sum(line_amount()).alias("revenue"),
    )


def order_value_outliers(order_lines: DataFrame, sigmas: float = 3.0) -> DataFrame:
    """Order totals above mean + ``sigmas`` population standard deviations of their state."""
    totals = order_totals(order_lines).where(F.col("UF").isNotNull() & F.col("valor_total_pedido").isNotNull())
    stats = totals.groupBy("UF").agg(
        F.avg("valor_total_pedido").alias("state_mean"), F.stddev_pop("valor_total_pedido").alias("state_stddev")
    )
    joined = totals.join(stats, "UF")
    cut = F.col("state_mean") + F.lit(sigmas) * F.col("state_stddev")
    flagged = joined.where((F.col("state_stddev") > 0) & (F.col("valor_total_pedido") > cut))
    return flagged.select(
        "ID_PEDIDO",
        "UF",
        "DATA_CRIACAO",
        F.col("valor_total_pedido").alias("total"),
        "state_mean",
        "state_stddev",
        ((F.col("valor_total_pedido") - F.col("state_mean")) / F.col("state_stddev")).alias("z"),
    )


def false_decline_recovery_rate(payments: DataFrame) -> DataFrame:
    """How many falsely declined orders were later approved, per month and method.

    An order's first false decline is its earliest payment refused with a
    legitimate verdict; it counts in that payment's UTC month and method
    (the smallest non-NULL method text when several share the earliest
    time). It is
    recovered when some approved payment of the same exact id is processed
    later. Two keyed aggregations joined on the id; no order's rows are
    collected.
    """
    rows = payments.where(F.col("id_pedido").isNotNull() & F.col("data_processamento").isNotNull())
    ts = F.col("data_processamento")
    first = (
        rows.where(is_refused_legitimate())
        .groupBy("id_pedido")
        .agg(
            F.min(
                F.struct(ts.alias("t"), F.col("forma_pagamento").isNull().alias("n"), F.col("forma_pagamento").alias("m"))
            ).alias("__first")
        )
        .select("id_pedido", F.col("__first.t").alias("__declined_at"), F.col("__first.m").alias("forma_pagamento"))
    )
    approvals = rows.where(F.col("status") == F.lit(True)).select(F.col("id_pedido").alias("__id"), ts.alias("__approved_at"))
    later = first.join(
        approvals, (F.col("id_pedido") == F.col("__id")) & (F.col("__approved_at") > F.col("__declined_at")), "left"
    )
    per_order = later.groupBy("id_pedido", "__declined_at", "forma_pagamento").agg(
        F.min("__approved_at").alias("__recovered_at")
    )
    hours = (F.unix_micros("__recovered_at") - F.unix_micros("__declined_at")) / F.lit(3_600_000_000.0)
    agg = per_order.groupBy(utc_month("__declined_at").alias("month"), "forma_pagamento").agg(
        F.count(F.lit(1)).alias("declined_orders"),
        F.count("__recovered_at").alias("recovered_orders"),
        F.avg(hours).alias("mean_hours_to_recover"),
    )
    return agg.select(
        "month",
        "forma_pagamento",
        "declined_orders",
        "recovered_orders",
        (F.col("recovered_orders") / F.col("declined_orders")).alias("recovery_rate"),
        "mean_hours_to_recover",
    )
