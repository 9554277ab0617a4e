"""Data-quality jobs: SQL cross-checks on the shared tables, brute force on built rows."""

from __future__ import annotations

import csv
import json
import re
from datetime import datetime, timezone

import pytest
from pyspark.sql import Row

from refusalscope.operators import quality as q
from refusalscope.operators.report import flatten_payment
from refusalscope.plans import quality as plans
from refusalscope.schemas import PAYMENT
from refusalscope.sources.parsing import decode_payment_lines
from refusalscope.sources.tables import read_order_csv_lines, read_payment_json_lines
from tests.conftest import assert_same_rows

SQL_CHECKED = [
    "validate_payments",
    "validate_order_lines",
    "duplicate_payments",
    "dedup_payments",
    "dedup_order_lines",
    "normalize_payment_methods",
    "orphan_payments",
    "unpaid_orders",
    "order_line_conflicts",
    "payment_amount_mismatch",
    "payments_before_order",
    "id_case_mismatches",
    "payment_attempts_per_order",
    "recovered_orders",
]


@pytest.mark.parametrize("name", SQL_CHECKED)
def test_matches_sql(spark, data_dir, name):
    df = getattr(plans, name)(spark, data_dir)
    cols = [c for c in df.columns if c != "table"]
    assert_same_rows(df.select(*cols), data_dir, getattr(plans, f"{name.upper()}_SQL"))


def test_validation_splits_every_row(spark, data_dir, scratch_dir):
    from refusalscope.sources.tables import read_payments

    payments = read_payments(spark, data_dir)
    clean_path, quarantine_path = q.split_write(q.validate_payments(payments), scratch_dir + "/v")
    n_clean = spark.read.parquet(clean_path).count()
    n_bad = spark.read.parquet(quarantine_path).count()
    assert n_clean + n_bad == payments.count()
    assert n_bad > 0


def test_dedup_is_idempotent(spark, data_dir):
    from refusalscope.sources.tables import read_payments

    once = q.dedup_payments(read_payments(spark, data_dir))
    twice = q.dedup_payments(once)
    assert once.count() == twice.count()


def test_canonical_methods(spark):
    rows = spark.createDataFrame(
        [(x,) for x in ["PIX", "pix", " Pix\t", "CARTÃO_CREDITO", "CARTAO CREDITO", "cartão crédito", "", "DEBITO", None, "boleto"]],
        "forma_pagamento string",
    )
    got = {r.raw_value: r.canonical for r in q.normalize_payment_methods(rows).collect()}
    assert got == {
        "PIX": "PIX", "pix": "PIX", " Pix\t": "PIX", "CARTÃO_CREDITO": "CARTAO_CREDITO",
        "CARTAO CREDITO": "CARTAO_CREDITO", "cartão crédito": "CARTAO_CREDITO", "": None,
        "DEBITO": None, None: None, "boleto": "BOLETO",
    }


def _python_json_record(line: str):
    """Brute-force reading of one payment line: the record dict, or None when malformed."""
    if not line.strip():
        return "blank"
    try:
        obj = json.loads(line)
    except ValueError:
        return None
    return obj if isinstance(obj, dict) else None


def test_malformed_lines_brute_force(spark, data_dir):
    lines = read_payment_json_lines(spark, data_dir)
    got = {(r.file_name, r.line_no) for r in q.malformed_json_lines(lines).collect()}
    want = {(r.file_name, r.line_no) for r in lines.collect() if _python_json_record(r.line) is None}
    assert got == want


def _iso(text):
    if not isinstance(text, str):
        return None
    if not re.fullmatch(r"\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2}(\.\d{1,9})?(Z|[+-]\d{2}:\d{2})?", text):
        return None
    t = text.replace(" ", "T").replace("Z", "+00:00")
    m = re.match(r"(.*T\d{2}:\d{2}:\d{2})(\.\d+)?(.*)", t)
    frac = (m.group(2) or "")[:7]
    zone = m.group(3) or "+00:00"
    try:
        return datetime.fromisoformat(m.group(1) + frac + zone).astimezone(timezone.utc).replace(tzinfo=None)
    except ValueError:
        return None


def test_decoded_payments_brute_force(spark, data_dir):
    lines = read_payment_json_lines(spark, data_dir)
    decoded = decode_payment_lines(lines, keep=("file_name",))
    got = sorted(
        ((r.file_name, r.id_pedido, r.status, r.valor_pagamento, r.data_processamento) for r in decoded.collect()),
        key=repr,
    )
    want = []
    for r in lines.collect():
        rec = _python_json_record(r.line)
        if rec == "blank":
            continue
        rec = rec or {}

        def typed(key, kind):
            v = rec.get(key)
            if kind is bool:
                return v if isinstance(v, bool) else None
            if kind is float:
                return float(v) if isinstance(v, (int, float)) and not isinstance(v, bool) else None
            return v if isinstance(v, str) else None

        want.append((r.file_name, typed("id_pedido", str), typed("status", bool), typed("valor_pagamento", float),
                     _iso(rec.get("data_processamento"))))
    assert got == sorted(want, key=repr)


def test_csv_row_errors_brute_force(spark, data_dir):
    lines = read_order_csv_lines(spark, data_dir)
    got = {(r.file_name, r.line_no): list(r.reasons) for r in q.csv_row_errors(lines).collect()}
    want = {}
    for r in lines.collect():
        if r.line_no == 1:
            continue
        fields = next(csv.reader([r.line], delimiter=";", quotechar='"', doublequote=True))
        f = fields + [None] * 8
        reasons = []
        if len(fields) != 7:
            reasons.append("field_count")
        if f[2] is None or not re.fullmatch(r"[+-]?(\d+(\.\d*)?|\.\d+)", f[2]):
            reasons.append("bad_price")
        if f[3] is None or not re.fullmatch(r"[+-]?\d+", f[3]):
            reasons.append("bad_quantity")
        if f[4] is None or not re.fullmatch(r"\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2}(\.\d{1,9})?(Z|[+-]\d{2}:\d{2})?", f[4]):
            reasons.append("bad_time")
        if f[6] is None or not re.fullmatch(r"[+-]?\d+", f[6]) or not -(2**31) <= int(f[6]) < 2**31:
            reasons.append("bad_customer")
        if reasons:
            want[(r.file_name, r.line_no)] = reasons
    assert got == want


def test_file_year_mismatch_brute_force(spark, data_dir):
    lines = read_payment_json_lines(spark, data_dir)
    got = {(r.file_name, r.row_year): r.n_rows for r in plans.file_year_mismatch(spark, data_dir).collect()}
    want: dict = {}
    for r in lines.collect():
        rec = _python_json_record(r.line)
        if not isinstance(rec, dict):
            continue
        t = _iso(rec.get("data_processamento"))
        fy = int(re.search(r"pagamentos-(\d{4})", r.file_name).group(1))
        if t is not None and t.year != fy:
            want[(r.file_name, t.year)] = want.get((r.file_name, t.year), 0) + 1
    assert got == want


def test_status_upsert_is_idempotent(spark, data_dir, scratch_dir):
    table = scratch_dir + "/status"
    first = {tuple(r) for r in plans.payment_status_upsert(spark, data_dir, table).collect()}
    again = {tuple(r) for r in plans.payment_status_upsert(spark, data_dir, table).collect()}
    assert first == again
    ids = [r[0] for r in first]
    assert len(ids) == len(set(ids))


def test_status_merge_writes_only_touched_orders_and_snapshots_keep_the_table(spark, scratch_dir):
    table, t = scratch_dir + "/status", datetime(2025, 1, 1)

    def payments(*rows):
        return spark.createDataFrame([(i, method, 1.0, ok, at, Row(fraude=False, score=0.1)) for i, method, ok, at in rows], PAYMENT)

    def content(df):
        return {r.id_pedido: r.forma_pagamento for r in df.collect()}

    def merge(*rows):
        return content(plans.upsert_status(spark, table, flatten_payment(payments(*rows))))

    assert content(plans.seed_status(spark, table, payments(("a", "PIX", False, t), ("b", "PIX", True, t), (None, "PIX", True, t)))) == {"a": "PIX", "b": "PIX"}
    assert merge(("b", "BOLETO", True, t), ("c", "PIX", False, None)) == {"a": "PIX", "b": "BOLETO", "c": "PIX"}
    assert content(spark.read.parquet(table + "/version=2")) == {"b": "BOLETO", "c": "PIX"}
    # An older or a refused attempt of the same time does not replace an approved one.
    expected = {"a": "PIX", "b": "BOLETO", "c": "BOLETO"}
    assert merge(("b", "PIX", False, t), ("c", "BOLETO", False, t)) == expected
    assert content(plans.snapshot_status(spark, table)) == content(plans.snapshot_status(spark, table)) == expected
    assert len(plans.read_status_table(spark, table).inputFiles()) == len(spark.read.parquet(table + "/snapshot=3").inputFiles())
    assert merge(("a", "BOLETO", True, t)) == expected | {"a": "BOLETO"}
    assert merge() == expected | {"a": "BOLETO"}


def test_latest_status_tie_rules(spark):
    t = datetime(2025, 1, 1, tzinfo=timezone.utc)
    cols = "id_pedido string, forma_pagamento string, valor_pagamento double, status boolean, data_processamento timestamp, fraude boolean, score double"
    current = spark.createDataFrame([("a", "PIX", 1.0, False, t, False, 0.1), ("b", "PIX", 1.0, True, t, False, 0.1),
                                     ("c", "PIX", 1.0, False, None, False, 0.1)], cols)
    arrivals = spark.createDataFrame([("a", "BOLETO", 2.0, True, t, False, 0.1), ("b", "BOLETO", 2.0, True, t, False, 0.1),
                                      ("c", "BOLETO", 2.0, False, t, False, 0.1)], cols)
    got = {r.id_pedido: r.forma_pagamento for r in q.latest_status(current, arrivals).collect()}
    assert got == {"a": "BOLETO", "b": "BOLETO", "c": "BOLETO"}


def test_attempts_final_status(spark):
    t1, t2 = datetime(2025, 1, 1, tzinfo=timezone.utc), datetime(2025, 1, 2, tzinfo=timezone.utc)
    rows = [
        ("a", "PIX", 1.0, False, t1, Row(fraude=False, score=0.1)),
        ("a", "PIX", 1.0, True, t2, Row(fraude=False, score=0.1)),
        ("b", "PIX", 1.0, False, t2, Row(fraude=False, score=0.1)),
        ("b", "PIX", 2.0, True, t2, Row(fraude=False, score=0.1)),
        ("c", "PIX", 1.0, False, None, None),
    ]
    got = {r.id_pedido: (r.attempts, r.final_status) for r in q.payment_attempts_per_order(spark.createDataFrame(rows, PAYMENT)).collect()}
    assert got == {"a": (2, True), "b": (2, None), "c": (1, None)}


def test_status_upsert_brute_force(spark, data_dir, scratch_dir):
    from refusalscope.sources.tables import read_payments

    table = scratch_dir + "/status"
    got = {r.id_pedido: tuple(r) for r in plans.payment_status_upsert(spark, data_dir, table).collect()}
    current = [tuple(r) + (0,) for r in flatten_payment(read_payments(spark, data_dir)).collect()]
    lines = read_payment_json_lines(spark, data_dir)
    arrivals = [tuple(r) + (1,) for r in flatten_payment(decode_payment_lines(lines)).collect()]
    best: dict = {}
    for row in current + arrivals:
        if row[0] is None:
            continue
        rank = (row[4] is not None, row[4] or datetime.min, bool(row[3]), row[7])
        if row[0] not in best or rank > best[row[0]][0]:
            best[row[0]] = (rank, row[:7])
    assert set(got) == set(best)
    # Rows tied on the whole rank may be either one; compare the ranking fields.
    for k, (rank, row) in best.items():
        g = got[k]
        assert (g[4], bool(g[3])) == (row[4], bool(row[3]))
