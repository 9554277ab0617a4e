"""Sketches, sampling, frequent pairs and models: error bounds, brute force, held-out accuracy."""

from __future__ import annotations

import math
from collections import Counter, defaultdict
from itertools import combinations

import pytest
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import functions as F

from refusalscope.functions.time import utc_month, utc_year
from refusalscope.operators import estimates as e
from refusalscope.operators import report as rep
from refusalscope.operators.quality import seconds_lag
from refusalscope.sources.tables import read_order_lines, read_payments


@pytest.fixture(scope="module")
def tables(spark, data_dir):
    return read_payments(spark, data_dir), read_order_lines(spark, data_dir)


def test_distinct_estimates_within_five_percent(tables):
    payments, lines = tables
    est = {(r.month, r.UF): r.customers_est for r in e.approx_distinct_customers_by_state(lines).collect()}
    exact = {
        (r.month, r.UF): r.n
        for r in lines.where("ID_CLIENTE IS NOT NULL AND DATA_CRIACAO IS NOT NULL")
        .groupBy(utc_month("DATA_CRIACAO").alias("month"), "UF")
        .agg(F.count_distinct("ID_CLIENTE").alias("n"))
        .collect()
    }
    assert est.keys() == exact.keys()
    assert all(abs(est[k] - exact[k]) <= 0.05 * exact[k] for k in exact)
    est2 = {(r.month, r.forma_pagamento): r.orders_est for r in e.approx_distinct_orders_by_month(payments).collect()}
    exact2 = {
        (r.month, r.forma_pagamento): r.n
        for r in payments.where("id_pedido IS NOT NULL AND data_processamento IS NOT NULL")
        .groupBy(utc_month("data_processamento").alias("month"), "forma_pagamento")
        .agg(F.count_distinct("id_pedido").alias("n"))
        .collect()
    }
    assert est2.keys() == exact2.keys()
    assert all(abs(est2[k] - exact2[k]) <= 0.05 * exact2[k] for k in exact2)


def _rank_ok(values: list[float], v: float, q: float) -> bool:
    """``v`` is present and one of its ranks lies near ``q * n``.

    The tolerance is 0.01 * n, but at least one rank: below 100 rows no rank
    can be closer than that to ``q * n`` in general (n = 2, q = 0.9).
    """
    n = len(values)
    s = sorted(values)
    lo = s.index(v) + 1
    hi = n - s[::-1].index(v)
    target = q * n
    tol = max(0.01 * n, 1.0)
    return lo - tol <= target <= hi + tol


def test_quantile_ranks(tables):
    payments, lines = tables
    groups = defaultdict(list)
    rows = payments.where("valor_pagamento IS NOT NULL AND data_processamento IS NOT NULL").select(
        utc_year("data_processamento").alias("y"), "forma_pagamento", "valor_pagamento"
    )
    for r in rows.collect():
        groups[(r.y, r.forma_pagamento)].append(r.valor_pagamento)
    for r in e.approx_amount_quantiles_by_method(payments).collect():
        vals = groups[(r.year, r.forma_pagamento)]
        assert r.n == len(vals)
        for q, v in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            assert _rank_ok(vals, v, q)
    lags = defaultdict(list)
    for r in seconds_lag(payments, lines).collect():
        lags[r.forma_pagamento].append(r.lag_seconds)
    for r in e.approx_lag_quantiles_by_method(payments, lines).collect():
        assert r.n == len(lags[r.forma_pagamento])
        assert _rank_ok(lags[r.forma_pagamento], r.p50, 0.5) and _rank_ok(lags[r.forma_pagamento], r.p95, 0.95)


def test_top_products_band(tables):
    _, lines = tables
    counts = Counter(r.PRODUTO for r in lines.where("PRODUTO IS NOT NULL").select("PRODUTO").collect())
    n = sum(counts.values())
    got = {r.PRODUTO: r.lines_est for r in e.approx_top_products(lines).collect()}
    assert {p for p, c in counts.items() if c >= 0.005 * n} <= set(got)
    assert all(counts[p] >= 0.004 * n and abs(got[p] - counts[p]) <= 0.0005 * n for p in got)


def test_stratified_sample_bounds(spark, tables):
    payments, lines = tables
    report = rep.refused_legitimate_report(payments, lines, 2025, sort=False)
    sample = e.stratified_sample(report, "uf", 0.1)
    full = Counter(tuple(r) for r in report.collect())
    kept = Counter(tuple(r) for r in sample.collect())
    assert all(kept[k] <= full[k] for k in kept)  # multiset inclusion
    per_uf_full = Counter(k[1] for k in full.elements())
    per_uf_kept = Counter(k[1] for k in kept.elements())
    for uf, n in per_uf_full.items():
        k = per_uf_kept[uf]
        assert k == max(1, math.floor(0.1 * n + 0.5))


def test_co_purchased_brute_force(tables):
    _, lines = tables
    baskets = defaultdict(set)
    for r in lines.where("ID_PEDIDO IS NOT NULL AND PRODUTO IS NOT NULL").select("ID_PEDIDO", "PRODUTO").collect():
        baskets[r.ID_PEDIDO].add(r.PRODUTO)
    s = max(2, math.ceil(0.001 * len(baskets)))
    pairs = Counter()
    for items in baskets.values():
        for a, b in combinations(sorted(items, key=lambda x: x.encode()), 2):
            pairs[(a, b)] += 1
    want = {k: v for k, v in pairs.items() if v >= s}
    got = {(r.product_a, r.product_b): r.orders for r in e.co_purchased_products(lines).collect()}
    assert got == want


def _pava(points):
    """Weighted pool-adjacent-violators over (x, y, w) sorted by x."""
    blocks = []
    for x, y, w in points:
        blocks.append([y * w, w, [x]])
        while len(blocks) > 1 and blocks[-2][0] / blocks[-2][1] > blocks[-1][0] / blocks[-1][1]:
            s, wt, xs = blocks.pop()
            blocks[-1][0] += s
            blocks[-1][1] += wt
            blocks[-1][2] += xs
    return {x: s / wt for s, wt, xs in blocks for x in xs}


def _auc(df, col):
    ev = BinaryClassificationEvaluator(rawPredictionCol="__p", labelCol="__y", metricName="areaUnderROC")
    return ev.evaluate(df.select(F.col(col).cast("double").alias("__p"), F.col("__y")))


def _brute_pairs(baskets: dict, min_orders: int) -> dict:
    pairs = Counter()
    for items in baskets.values():
        for a, b in combinations(sorted(set(items), key=lambda x: x.encode()), 2):
            pairs[(a, b)] += 1
    return {k: v for k, v in pairs.items() if v >= min_orders}


@pytest.mark.parametrize("min_orders", [3, 1])
def test_co_purchased_with_a_hot_order(spark, min_orders):
    from refusalscope.schemas import ORDER_LINE

    # Made-up baskets: small orders over a few products, and one huge order
    # holding most rows that also contains those products.
    pool = [f"p{i}" for i in range(8)]
    baskets = {f"o{k}": [pool[k % 8], pool[(k + 1) % 8], pool[(k * 3) % 8]] for k in range(40)}
    baskets["huge"] = pool + [f"bulk{i}" for i in range(300)]
    rows = [(o, p, 1.0, 1, None, "SP", 1) for o, items in baskets.items() for p in items]
    lines = spark.createDataFrame(rows, ORDER_LINE)
    got = {(r.product_a, r.product_b): r.orders for r in e.co_purchased_products(lines, min_orders).collect()}
    # Products must themselves be in enough orders, as in the library.
    order_count = Counter(p for items in baskets.values() for p in set(items))
    frequent = {o: [p for p in items if order_count[p] >= min_orders] for o, items in baskets.items()}
    assert got == _brute_pairs(frequent, min_orders)


@pytest.mark.parametrize("min_orders", [None, 2])
def test_co_purchased_with_repeated_and_incomplete_lines(spark, min_orders):
    from refusalscope.schemas import ORDER_LINE

    # Made-up lines: "often" is on many lines but in one order only.
    rows = [("o1", "often")] * 5 + [(o, p) for o in ("o1", "o2", "o3") for p in ("", "a", "b", "b", None)]
    rows += [(None, "a"), (None, "b"), (None, None), ("o4", "a"), ("o4", None), ("o5", "often ")]
    lines = spark.createDataFrame([(o, p, 1.0, 1, None, None, None) for o, p in rows], ORDER_LINE)
    got = {(r.product_a, r.product_b): r.orders for r in e.co_purchased_products(lines, min_orders).collect()}
    assert got == {("", "a"): 3, ("", "b"): 3, ("a", "b"): 3}
    assert e.co_purchased_products(lines.limit(0), min_orders).collect() == []


def test_co_purchased_drops_rare_products_before_forming_baskets(spark, tables):
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")  # as for tables too large to broadcast
    try:
        plan = e.co_purchased_products(tables[1])._jdf.queryExecution().sparkPlan().toString().splitlines()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
    semi = next(i for i, node in enumerate(plan) if "LeftSemi" in node)
    assert "BroadcastHashJoin" in plan[semi]
    depth = plan[semi].index("BroadcastHashJoin")
    kept = plan[semi + 1 : next(i for i in range(semi + 1, len(plan)) if plan[i][depth] == "+")]
    assert kept and not any("Aggregate" in node for node in kept)
