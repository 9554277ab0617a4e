"""Sketch-based estimates, sampling and frequent product pairs.

Distinct counts use HLL sketches, frequent products a frequent-items sketch
(both from Apache DataSketches, built into Spark) and quantiles
Greenwald-Khanna summaries: all are mergeable aggregation buffers of bounded
size, so every task keeps a small summary per group and only summaries are
shuffled.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from refusalscope.functions.time import utc_month, utc_year
from refusalscope.operators.quality import seconds_lag

# log2 of the HLL sketch's bucket count: 2^14 buckets give a relative
# standard error near 0.8%, so a 5% error is six standard errors away. Small
# groups stay in the sketch's exact coupon mode, where a plain HyperLogLog
# would already miscount by one item in ten.
DISTINCT_LG_K = 14
# Accuracy of percentile_approx: rank error at most n / accuracy.
QUANTILE_ACCURACY = 10_000
# Parts into which a sample's random draws are sorted, so that no task orders a whole stratum.
DRAW_BINS = 4096


def distinct_estimate(c: str, lg_k: int = DISTINCT_LG_K) -> Column:
    """Estimated number of distinct non-NULL values of ``c`` (an aggregate)."""
    return F.hll_sketch_estimate(F.hll_sketch_agg(c, lg_k)).cast("double")


def approx_distinct_customers_by_state(order_lines: DataFrame, lg_k: int = DISTINCT_LG_K) -> DataFrame:
    """Estimated distinct customers per UTC month and state, from one HLL sketch per group."""
    rows = order_lines.where(F.col("ID_CLIENTE").isNotNull() & F.col("DATA_CRIACAO").isNotNull())
    return rows.groupBy(utc_month("DATA_CRIACAO").alias("month"), "UF").agg(
        distinct_estimate("ID_CLIENTE", lg_k).alias("customers_est")
    )


def approx_distinct_orders_by_month(payments: DataFrame, lg_k: int = DISTINCT_LG_K) -> DataFrame:
    """Estimated distinct paid-for orders per UTC month and method, from one HLL sketch per group."""
    rows = payments.where(F.col("id_pedido").isNotNull() & F.col("data_processamento").isNotNull())
    return rows.groupBy(utc_month("data_processamento").alias("month"), "forma_pagamento").agg(
        distinct_estimate("id_pedido", lg_k).alias("orders_est")
    )


def approx_amount_quantiles_by_method(payments: DataFrame, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Approximate median, 90th and 99th percentile of payment amounts per UTC year and method.

    The exact row count comes with them; each value is one present in the
    group, within ``n / accuracy`` ranks of the exact quantile.
    """
    rows = payments.where(F.col("valor_pagamento").isNotNull() & F.col("data_processamento").isNotNull())
    agg = rows.groupBy(utc_year("data_processamento").alias("year"), "forma_pagamento").agg(
        F.count(F.lit(1)).alias("n"),
        F.percentile_approx("valor_pagamento", [0.5, 0.9, 0.99], accuracy).alias("__q"),
    )
    return agg.select(
        "year", "forma_pagamento", "n", F.col("__q")[0].alias("p50"), F.col("__q")[1].alias("p90"), F.col("__q")[2].alias("p99")
    )


def approx_lag_quantiles_by_method(payments: DataFrame, order_lines: DataFrame, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Approximate median and 95th percentile of the order-to-payment lag per method."""
    lags = seconds_lag(payments, order_lines)
    agg = lags.groupBy("forma_pagamento").agg(
        F.count(F.lit(1)).alias("n"), F.percentile_approx("lag_seconds", [0.5, 0.95], accuracy).alias("__q")
    )
    return agg.select("forma_pagamento", "n", F.col("__q")[0].alias("p50"), F.col("__q")[1].alias("p95"))


# Items the frequent-items sketch tracks per task. Its count error is at most
# about 3.5 / TOP_ITEMS_TRACKED of all rows (about 0.02%).
TOP_ITEMS_TRACKED = 16_384


def approx_top_products(
    order_lines: DataFrame, share: float = 0.005, floor_share: float = 0.004, tracked: int = TOP_ITEMS_TRACKED
) -> DataFrame:
    """Products on at least ``share`` of all order lines, in one pass with bounded memory.

    One aggregation computes the row count and a frequent-items sketch
    (``approx_top_k``, at most ``tracked`` counters per task, merged across
    tasks). Products whose estimate reaches the midpoint between
    ``floor_share`` and ``share`` are listed: with the sketch's error far below
    half that gap, every product above ``share`` is listed and none below
    ``floor_share``.
    """
    error = 3.5 / tracked
    cut = (share + floor_share) / 2
    # No more products than this can reach the cut, so the sketch reports them all.
    k = int(math.ceil(1 / (cut - error))) + 1
    lines = order_lines.where(F.col("PRODUTO").isNotNull())
    agg = lines.agg(
        F.count(F.lit(1)).alias("__n"), F.expr(f"approx_top_k(PRODUTO, {k}, {tracked})").alias("__top")
    )
    items = agg.select("__n", F.explode("__top").alias("__t"))
    return items.where(F.col("__t.count") >= F.lit(cut) * F.col("__n")).select(
        F.col("__t.item").alias("PRODUTO"), F.col("__t.count").cast("bigint").alias("lines_est")
    )


def stable_uniform(cols: list[str], seed: int) -> Column:
    """A uniform number in [0, 1) from a hash of the row's values and ``seed``.

    Unlike ``rand()``, it gives a row the same number however the data is
    partitioned or recomputed, so a sample stays consistent across the
    several passes a plan may make.
    """
    h = F.xxhash64(F.lit(seed), *cols)
    return F.pmod(h, F.lit(1 << 53)).cast("double") / F.lit(float(1 << 53))


def stratified_sample(df: DataFrame, stratum: str, fraction: float = 0.1, seed: int = 17) -> DataFrame:
    """A random sample of ``fraction`` of each stratum's rows, rounded, and one row at least.

    Each row draws a number from ``stable_uniform``; rows that repeat each other
    are numbered and draw one by one. The smallest draws are kept.
    """
    cols = df.columns
    copies = df.groupBy(*cols).agg(F.count(F.lit(1)).alias("__n"))
    each = copies.select(*cols, F.explode(F.sequence(F.lit(1), F.col("__n"))).alias("__copy"))
    drawn = each.withColumn("__u", stable_uniform([*cols, "__copy"], seed)).withColumn("__bin", F.floor(F.col("__u") * DRAW_BINS))
    whole = Window.partitionBy("__s")
    bins = (
        drawn.groupBy(F.col(stratum).alias("__s"), F.col("__bin").alias("__b"))
        .agg(F.count(F.lit(1)).alias("__in_bin"))
        .withColumn("__wanted", F.greatest(F.lit(1), F.round(F.sum("__in_bin").over(whole) * fraction)))
        .withColumn("__below", F.sum("__in_bin").over(whole.orderBy("__b")) - F.col("__in_bin"))
        .where("__below < __wanted")
    )
    joined = drawn.join(bins, F.col(stratum).eqNullSafe(F.col("__s")) & (F.col("__bin") == F.col("__b")))
    place = F.row_number().over(Window.partitionBy(stratum, "__bin").orderBy("__u", *cols, "__copy"))
    return joined.withColumn("__place", place).where("__below + __place <= __wanted").select(*cols)


def _pairs_within_orders(rows: DataFrame) -> DataFrame:
    """``(product_a, product_b, orders)`` for products together in an order, a < b."""
    a = rows.select(F.col("ID_PEDIDO").alias("__o"), F.col("PRODUTO").alias("product_a"))
    b = rows.select(F.col("ID_PEDIDO").alias("__o2"), F.col("PRODUTO").alias("product_b"))
    pairs = a.join(b, (F.col("__o") == F.col("__o2")) & (F.col("product_a") < F.col("product_b")), "inner")
    return pairs.groupBy("product_a", "product_b").agg(F.count(F.lit(1)).alias("orders"))


def co_purchased_products(order_lines: DataFrame, min_orders: int | None = None, support: float = 0.001) -> DataFrame:
    """Product pairs bought together in at least ``min_orders`` orders (A-priori).

    Without ``min_orders`` the limit is ``support`` times the number of orders,
    two at least. Both products of a frequent pair are in that many orders, and so
    on that many lines: lines of other products are dropped before baskets are
    formed. At most the mean number of lines per order divided by ``support``
    products remain. That bounds the pairs of the largest order whatever the
    data's size, and keeps the list of products small enough to broadcast.
    """
    lines = order_lines.where(F.col("ID_PEDIDO").isNotNull() & F.col("PRODUTO").isNotNull()).select("ID_PEDIDO", "PRODUTO")
    if min_orders is None:
        n_orders = lines.agg(F.count_distinct("ID_PEDIDO")).scalar()
        threshold = F.greatest(F.lit(2), F.ceil(F.lit(support) * n_orders))
    else:
        threshold = F.lit(min_orders)
    common = lines.groupBy("PRODUTO").agg(F.count(F.lit(1)).alias("__n")).where(F.col("__n") >= threshold).select("PRODUTO")
    if min_orders is None:
        common = F.broadcast(common)
    baskets = lines.join(common, "PRODUTO", "left_semi").distinct()
    return _pairs_within_orders(baskets).where(F.col("orders") >= threshold)
