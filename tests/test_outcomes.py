"""Order outcomes and customer behaviour against SQL; repaired deliveries on made-up lines."""

from __future__ import annotations

from datetime import datetime, timezone

import pytest
from pyspark.sql import functions as F

from refusalscope.operators.outcomes import order_outcomes, payment_velocity_features
from refusalscope.operators.repair import repair_order_lines, repair_payment_lines
from refusalscope.plans import outcomes as plans
from refusalscope.schemas import ORDER_LINE, PAYMENT
from tests.conftest import assert_same_rows

VELOCITY = "id_pedido string, forma_pagamento string, valor_pagamento double, status boolean, data_processamento timestamp"
RAW = "file_name string, line_no long, line string"


@pytest.mark.parametrize("name", ["order_outcomes", "return_after_false_decline", "payment_velocity_features", "unreported_false_declines"])
def test_matches_sql(spark, data_dir, name):
    assert_same_rows(getattr(plans, name)(spark, data_dir), data_dir, getattr(plans, f"{name.upper()}_SQL"))


def test_outcomes_of_replayed_and_incomplete_payments(spark):
    """Made-up payments, each but the last delivered twice."""
    attempts = [
        ("paid", False, False), ("paid", True, None),
        ("false_decline", False, True), ("false_decline", False, False), ("false_decline", None, None),
        ("fraud_decline", False, True), ("fraud_decline", False, None),
        ("unclear", False, None), ("unclear", None, False),
        (None, True, False),
    ]
    pays = [(o, "PIX", 1.0, status, None, (fraud, 0.5)) for o, status, fraud in attempts]
    lines = [(o, "p", 1.0, 1, None, None, None) for o in ("paid", "false_decline", "fraud_decline", "unclear", "unpaid", None)]
    got = order_outcomes(spark.createDataFrame(pays + pays[:-1], PAYMENT), spark.createDataFrame(lines, ORDER_LINE)).collect()
    assert {(r.ID_PEDIDO, r.outcome, r.attempts, r.refused) for r in got} == {
        ("paid", "paid", 2, 1), ("false_decline", "false_decline", 3, 2), ("fraud_decline", "fraud_decline", 2, 2),
        ("unclear", "unclear", 2, 1), ("unpaid", "unpaid", 0, 0),
    }


def test_outcomes_alone_need_no_deduplication(spark, data_dir):
    plan = plans.return_after_false_decline(spark, data_dir)._jdf.queryExecution().sparkPlan().toString()
    assert "avaliacao_fraude" in plan and "valor_pagamento" not in plan


def test_repaired_payments(spark):
    lines = [
        '{"ID_PEDIDO": " AB ", "forma_pagamento": "pix ", "valor_pagamento": "12.5", "Status": " FALSE", "data_processamento": "31/12/2025 10:00:00", "Avaliacao_Fraude": {"FRAUDE": "true", "score": 0.5}}',
        '{"status": true, "Status": false, "id_pedido": "x", "forma_pagamento": "DEBITO", "data_processamento": "2025-01-02T03:04:05Z", "valor_pagamento": true}',
        '{"id_pedido": "x"', "  ", '{"id_pedido": "", "status": 1, "data_processamento": "soon"}',
    ]
    rows = repair_payment_lines(spark.createDataFrame([("f", i, t) for i, t in enumerate(lines)], RAW)).collect()
    got = {r.line_no: tuple(r)[3:] for r in rows}
    assert got == {
        0: ("ab", "PIX", 12.5, False, datetime(2025, 12, 31, 10), True, 0.5, None),
        1: ("x", "DEBITO", None, True, datetime(2025, 1, 2, 3, 4, 5), None, None, None),
        2: (None,) * 7 + ("malformed",),
        4: (None,) * 7 + ("missing_id,missing_status,missing_time",),
    }


def test_repaired_order_lines(spark):
    lines = ["header", ' AB ; x ;12,50; 2.0;31/12/2025 10:00:00; sp ;7', "b;p;1.234,50;2.5;2025-01-01 00:00:00", "c;;3;1;2025-01-01 00:00:00;RJ;;extra"]
    rows = repair_order_lines(spark.createDataFrame([("f", i + 1, t) for i, t in enumerate(lines)], RAW)).collect()
    assert {r.line_no: tuple(r)[3:] for r in rows} == {
        2: ("ab", " x ", 12.5, 2, datetime(2025, 12, 31, 10), "SP", 7, None),
        3: ("b", "p", None, None, datetime(2025, 1, 1), None, None, "bad_price,bad_quantity"),
        4: ("c", None, 3.0, 1, datetime(2025, 1, 1), "RJ", None, None),
    }


def test_clean_and_set_aside_hold_every_line(spark, data_dir, scratch_dir):
    for job, table, header in ((plans.repair_payment_files, "payment_json_lines", 0), (plans.repair_order_files, "order_csv_lines", 1)):
        clean = job(spark, data_dir, f"{scratch_dir}/{table}")
        lines = spark.read.parquet(f"{data_dir}/{table}.parquet")
        wanted = lines.where("line_no != 1" if header else "trim(line) != ''").count()
        aside = spark.read.parquet(f"{scratch_dir}/{table}/table=set_aside")
        assert clean.count() + aside.count() == wanted and aside.where("reason is null").count() == 0


def test_velocity_of_one_busy_customer(spark):
    """Made-up payments of one customer, against counting by hand."""
    width = 24 * 3600
    times = sorted({(i * 7919) % 400_000 for i in range(500)} | {0, width, 2 * width})
    pays = spark.createDataFrame([("o", "PIX", i / 100, i % 3 > 0, datetime.fromtimestamp(t, timezone.utc)) for i, t in enumerate(times)], VELOCITY)
    lines = spark.createDataFrame([("o", 1)], "ID_PEDIDO string, ID_CLIENTE int")
    got = {r.valor_pagamento: r for r in payment_velocity_features(pays.withColumn("avaliacao_fraude", F.lit(None)), lines).collect()}
    for i, t in enumerate(times):
        past = [j for j, u in enumerate(times) if t - width <= u < t]
        r = got[i / 100]
        assert (r.attempts_before, r.refused_before) == (len(past), sum(j % 3 == 0 for j in past))
        assert r.amount_before == pytest.approx(sum(past) / 100)
