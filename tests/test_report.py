"""The report and its building blocks, on built rows and on the shared tables."""

from __future__ import annotations

from datetime import datetime, timezone

import pytest
from pyspark.sql import Row

from refusalscope.operators import report as ops
from refusalscope.plans import report as plans
from refusalscope.schemas import ORDER_LINE, PAYMENT
from tests.conftest import assert_same_rows


def utc(*args) -> datetime:
    return datetime(*args, tzinfo=timezone.utc)


def pay(id_, method, status, ts, fraude, score=0.1, amount=10.0):
    verdict = None if fraude == "missing" else Row(fraude=fraude, score=score)
    return (id_, method, amount, status, ts, verdict)


def line(id_, price, qty, ts, uf, product="p", cust=1):
    return (id_, product, price, qty, ts, uf, cust)


@pytest.fixture()
def shop(spark):
    """A made-up shop: a buyer who pays at the second try, a split order and a late slip."""
    payments = spark.createDataFrame(
        [
            pay("tea-set", "CARTAO_CREDITO", False, utc(2025, 6, 3, 14), False, 0.42),
            pay("tea-set", "PIX", True, utc(2025, 6, 3, 15), False, 0.4),
            pay("bicycle", "BOLETO", False, utc(2025, 11, 28, 9), False, 0.05),
            pay("phone", "CARTAO_CREDITO", False, utc(2025, 8, 9), True, 0.97),
            pay("lamp", "BOLETO", False, utc(2026, 1, 4), False, 0.2),
        ],
        PAYMENT,
    )
    lines = spark.createDataFrame(
        [
            line("tea-set", 12.25, 6, utc(2025, 6, 3, 13), "BA", "cup"),
            line("tea-set", 80.0, 1, utc(2025, 6, 3, 13), "BA", "pot"),
            line("bicycle", 1800.5, 1, utc(2025, 11, 27), "PR"),
            line("bicycle", 35.0, 2, utc(2025, 11, 27), "SC", "lock"),
            line("phone", 2999.0, 1, utc(2025, 8, 8), "AM"),
            line("lamp", 60.0, 3, utc(2025, 12, 30), "GO"),
        ],
        ORDER_LINE,
    )
    return payments, lines


def test_refused_and_legitimate_payments_of_any_year(shop):
    kept = ops.filter_refused_legitimate(shop[0]).collect()
    assert sorted((r.id_pedido, r.forma_pagamento) for r in kept) == [
        ("bicycle", "BOLETO"), ("lamp", "BOLETO"), ("tea-set", "CARTAO_CREDITO"),
    ]


def test_payments_of_a_year(shop):
    per_year = {y: ops.filter_year(shop[0], y).count() for y in (2024, 2025, 2026)}
    assert per_year == {2024: 0, 2025: 4, 2026: 1}


def test_an_order_is_totalled_per_state(shop):
    totals = {(r.ID_PEDIDO, r.UF): r.valor_total_pedido for r in ops.order_totals(shop[1]).collect()}
    assert totals == {
        ("tea-set", "BA"): 153.5, ("bicycle", "PR"): 1800.5, ("bicycle", "SC"): 70.0, ("phone", "AM"): 2999.0, ("lamp", "GO"): 180.0,
    }


def test_report_of_the_shop(shop):
    rows = ops.refused_legitimate_report(*shop, 2025).collect()
    assert [tuple(r)[:4] for r in rows] == [
        ("tea-set", "BA", "CARTAO_CREDITO", 153.5), ("bicycle", "PR", "BOLETO", 1800.5), ("bicycle", "SC", "BOLETO", 70.0),
    ]
    assert rows[0].data_pedido == datetime(2025, 6, 3, 13)
    assert ops.refused_legitimate_report(*shop, 2026).count() == 0


def test_every_payment_meets_every_total_of_its_order(shop):
    payments, lines = shop
    out = ops.report_projection(ops.join_payments_orders(payments, ops.order_totals(lines)))
    assert out.columns == ["id_pedido", "uf", "forma_pagamento", "valor_total_pedido", "data_pedido"]
    assert sorted(r.id_pedido for r in out.collect()) == ["bicycle", "bicycle", "lamp", "phone", "tea-set", "tea-set"]


def test_sort_order(spark):
    """State first (NULL, then byte order), then method, then order time, then id."""
    wanted = [
        ("n", None, "PIX", 9), ("d", " BA", "PIX", 1), ("m", "AC", None, 5), ("k", "AC", "BOLETO", 7), ("a", "AC", "PIX", 2),
        ("c", "AC", "PIX", 2), ("b", "AC", "PIX", 3), ("e", "TO", "BOLETO", 1), ("f", "ac", "BOLETO", 1),
    ]
    rows = spark.createDataFrame(
        [(i, uf, method, 1.0, utc(2025, 4, day)) for i, uf, method, day in sorted(wanted)],
        "id_pedido string, uf string, forma_pagamento string, valor_total_pedido double, data_pedido timestamp",
    )
    ids = [w[0] for w in wanted]
    assert [r.id_pedido for r in ops.sort_report(rows).collect()] == ids
    assert [(r.pos, r.id_pedido) for r in ops.report_positions(rows).collect()] == list(enumerate(ids, start=1))


def test_edge_cases(spark):
    payments = spark.createDataFrame(
        [
            pay("a", "PIX", None, utc(2025, 3, 1), False),            # NULL status: dropped
            pay("b", "PIX", False, utc(2025, 3, 1), None),            # NULL verdict: dropped
            pay("c", "PIX", False, utc(2025, 3, 1), "missing"),       # no assessment: dropped
            pay("d", "PIX", False, utc(2025, 3, 1), False, 0.99),     # high score: kept
            pay("d", "PIX", False, utc(2025, 3, 1), False, 0.99),     # repeated: kept twice
            pay("e", "BOLETO", False, utc(2026, 1, 2), False),        # paid next year
            pay("f", "PIX", False, utc(2025, 12, 31, 23, 59, 59, 999999), False),
            pay("g", "PIX", False, utc(2026, 1, 1), False),           # first instant of 2026
            pay(None, "PIX", False, utc(2025, 5, 1), False),
            pay("D", "PIX", False, utc(2025, 3, 1), False),           # case differs from lines
        ],
        PAYMENT,
    )
    lines = spark.createDataFrame(
        [
            line("d", 10.0, 1, utc(2025, 2, 1), "SP"),
            line("d", 10.0, 1, utc(2025, 2, 1), "SP"),   # identical line: summed
            line("d", None, 1, utc(2025, 2, 1), "RJ"),   # second state, NULL amount
            line("e", 5.0, 1, utc(2025, 12, 31), "MG"),
            line("f", 2.5, 2, utc(2025, 1, 1), None),
            line("g", 1.0, 1, utc(2025, 6, 1), "SP"),
            line(None, 1.0, 1, utc(2025, 6, 1), "SP"),
        ],
        ORDER_LINE,
    )
    got = sorted(
        (r.id_pedido, r.uf, r.valor_total_pedido) for r in ops.refused_legitimate_report(payments, lines, 2025).collect()
    )
    assert got == sorted([("d", "SP", 20.0), ("d", "SP", 20.0), ("d", "RJ", None), ("d", "RJ", None), ("f", None, 5.0)])


def test_year_is_utc_whatever_the_session_zone(spark, shop):
    payments, _ = shop
    edge = spark.createDataFrame([pay("x", "PIX", False, datetime(2026, 1, 1, 2, 30, tzinfo=timezone.utc), False)], PAYMENT)
    spark.conf.set("spark.sql.session.timeZone", "America/Sao_Paulo")
    try:
        assert ops.filter_year(edge, 2025).count() == 0
        assert ops.filter_year(edge, 2026).count() == 1
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def test_report_matches_sql(spark, data_dir):
    assert_same_rows(plans.refused_legitimate_report(spark, data_dir), data_dir, plans.REFUSED_LEGITIMATE_REPORT_SQL)


def test_report_rows_come_sorted(spark, data_dir):
    rows = plans.refused_legitimate_report(spark, data_dir).collect()
    keys = [(r.uf is not None, r.uf or "", r.forma_pagamento is not None, r.forma_pagamento or "",
             r.data_pedido is not None, r.data_pedido or datetime.min) for r in rows]
    byte_keys = [(a, b.encode(), c, d.encode(), e, f) for a, b, c, d, e, f in keys]
    assert byte_keys == sorted(byte_keys)


@pytest.mark.parametrize(
    "name",
    ["filter_refused_legitimate", "filter_year", "line_totals", "order_totals", "join_payments_orders",
     "report_projection", "require_non_empty", "stage_counts", "sort_report", "report_preview", "report_all_years"],
)
def test_table_queries_match_sql(spark, data_dir, name):
    df = getattr(plans, name)(spark, data_dir)
    assert_same_rows(df, data_dir, getattr(plans, f"{name.upper()}_SQL"))


def test_year_bounds_are_exact_to_the_microsecond(spark):
    edges = [
        ("last-2024", datetime(2024, 12, 31, 23, 59, 59, 999999, tzinfo=timezone.utc)),
        ("first-2025", datetime(2025, 1, 1, tzinfo=timezone.utc)),
        ("last-2025", datetime(2025, 12, 31, 23, 59, 59, 999999, tzinfo=timezone.utc)),
        ("first-2026", datetime(2026, 1, 1, tzinfo=timezone.utc)),
        ("no-time", None),
    ]
    df = spark.createDataFrame([pay(name, "PIX", False, ts, False) for name, ts in edges], PAYMENT)
    assert sorted(r.id_pedido for r in ops.filter_year(df, 2025).collect()) == ["first-2025", "last-2025"]
