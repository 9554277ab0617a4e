"""Delivery-file scans, the whole report job and sinks, on gzip files the tests write."""

from __future__ import annotations

import csv
import gzip
import os
import re
from collections import defaultdict
from datetime import datetime, timezone

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from refusalscope.plans import jobs
from refusalscope.schemas import ORDER_CSV_HEADER, REPORT
from refusalscope.sources import files
from refusalscope.sources.sinks import read_csv_export, sink_csv, sink_parquet
from tests.test_quality import _iso, _python_json_record


def write_gz(folder: str, name: str, lines: list[str]) -> None:
    with gzip.open(os.path.join(folder, name), "wt", encoding="utf-8") as f:
        f.write("\n".join(lines) + "\n")


# Made-up delivery lines for the test, including broken and dirty ones.
PAYMENT_LINES = [
    '{"id_pedido": "a", "forma_pagamento": "PIX", "valor_pagamento": 10.0, "status": false, '
    '"data_processamento": "2025-03-01T10:00:00.123-03:00", "avaliacao_fraude": {"fraude": false, "score": 0.2}}',
    '{"id_pedido": "b", "status": "false", "valor_pagamento": "12.5", "data_processamento": "2025-03-01 10:00:00"}',
    '{"id_pedido": "c", "Status": false, "data_processamento": "01/03/2025 10:00:00", "extra": [1, 2]}',
    '{"id_pedido": "d", "status": false',
    "",
    '{"id_pedido": "e"} {"id_pedido": "f"}',
    '{"id_pedido": "caf\\u00e9", "forma_pagamento": "CARTÃO_CREDITO", "data_processamento": "2025-12-31T23:30:00Z"}',
]


def test_json_scan_rules(spark, scratch_dir):
    write_gz(scratch_dir, "pagamentos-2025-03-lote-aa.json.gz", PAYMENT_LINES)
    rows = files.scan_json_gz(spark, scratch_dir).collect()
    assert len(rows) == 6  # the blank line gives no row
    by_id = {r.id_pedido: r for r in rows}
    assert by_id["a"].status is False and by_id["a"].avaliacao_fraude.fraude is False
    assert by_id["a"].data_processamento == datetime(2025, 3, 1, 13, 0, 0, 123000)
    assert by_id["b"].status is None and by_id["b"].valor_pagamento is None
    assert by_id["b"].data_processamento == datetime(2025, 3, 1, 10, 0, 0)
    assert by_id["c"].status is None and by_id["c"].data_processamento is None
    assert by_id["café"].forma_pagamento == "CARTÃO_CREDITO"
    all_null = [r for r in rows if all(v is None for v in r)]
    assert len(all_null) == 2  # truncated line, two objects on one line


def test_csv_scan_rules(spark, scratch_dir):
    lines = [
        ORDER_CSV_HEADER,
        'a;"Prod; with ""quotes""";12,50;2.0;2025-01-01 10:00:00;SP;1',
        "b; spaced ;1.5;3;02/01/2025 10:00:00; sp",
        "c;y;;;2025-01-01T10:00:00.123456Z;;5;extra",
        "d;z;7.25;2;2025-01-01T10:00:00-03:00;RJ;2147483648",
    ]
    write_gz(scratch_dir, "pedidos-2025-01-lote-aa.csv.gz", lines)
    rows = {r.ID_PEDIDO: r for r in files.scan_csv_gz(spark, scratch_dir).collect()}
    assert len(rows) == 4
    assert rows["a"].PRODUTO == 'Prod; with "quotes"' and rows["a"].VALOR_UNITARIO is None and rows["a"].QUANTIDADE is None
    assert rows["a"].UF == "SP" and rows["a"].ID_CLIENTE == 1
    assert rows["b"].PRODUTO == " spaced " and rows["b"].DATA_CRIACAO is None and rows["b"].UF == " sp"
    assert rows["b"].ID_CLIENTE is None
    assert rows["c"].VALOR_UNITARIO is None and rows["c"].UF is None and rows["c"].ID_CLIENTE == 5
    assert rows["c"].DATA_CRIACAO == datetime(2025, 1, 1, 10, 0, 0, 123456)
    assert rows["d"].DATA_CRIACAO == datetime(2025, 1, 1, 13, 0, 0) and rows["d"].ID_CLIENTE is None


def test_year_selection_and_not_found(spark, scratch_dir):
    write_gz(scratch_dir, "pagamentos-2024-12-lote-aa.json.gz", [PAYMENT_LINES[0]])
    write_gz(scratch_dir, "pagamentos-2025-01-lote-aa.json.gz", [PAYMENT_LINES[1]])
    assert [r.id_pedido for r in files.scan_year_files(spark, scratch_dir, 2024).collect()] == ["a"]
    with pytest.raises(FileNotFoundError):
        files.scan_year_files(spark, scratch_dir, 1999)
    names = sorted(r.file_name for r in files.file_manifest(spark, scratch_dir, ".json.gz").collect())
    assert names == ["pagamentos-2024-12-lote-aa.json.gz", "pagamentos-2025-01-lote-aa.json.gz"]
    assert files.file_manifest(spark, scratch_dir, ".csv.gz").count() == 0


def test_header_only_input_fails(spark, scratch_dir):
    write_gz(scratch_dir, "pagamentos-2025-01-lote-aa.json.gz", [PAYMENT_LINES[0]])
    write_gz(scratch_dir, "pedidos-2025-01-lote-aa.csv.gz", [ORDER_CSV_HEADER])
    with pytest.raises(ValueError, match="order_lines"):
        jobs.extract_inputs(spark, scratch_dir, scratch_dir, 2025)
    with pytest.raises(ValueError, match="order_lines"):
        jobs.run_report_job(spark, scratch_dir, scratch_dir, os.path.join(scratch_dir, "out"), 2025)


def _land_tables(folder: str, sf_dir: str) -> None:
    """Write every delivery file of the raw-line tables as a gzip file."""
    for table in ("payment_json_lines", "order_csv_lines"):
        t = pq.read_table(os.path.join(sf_dir, f"{table}.parquet")).to_pylist()
        by_file = defaultdict(list)
        for r in t:
            by_file[r["file_name"]].append((r["line_no"], r["line"]))
        for name, lines in by_file.items():
            write_gz(folder, name, [line for _, line in sorted(lines)])


def _brute_force_report(sf_dir: str, year: int, by_file_name: bool = True) -> list[tuple]:
    """The yearly report computed in plain Python from the raw lines."""
    pays, totals = [], defaultdict(lambda: None)
    for r in pq.read_table(os.path.join(sf_dir, "payment_json_lines.parquet")).to_pylist():
        if by_file_name and str(year) not in r["file_name"]:
            continue
        rec = _python_json_record(r["line"])
        if not isinstance(rec, dict):
            continue
        t = _iso(rec.get("data_processamento"))
        verdict = rec.get("avaliacao_fraude")
        fraude = verdict.get("fraude") if isinstance(verdict, dict) else None
        if t is None or t.year != year or rec.get("status") is not False or fraude is not False:
            continue
        ident = rec.get("id_pedido") if isinstance(rec.get("id_pedido"), str) else None
        method = rec.get("forma_pagamento") if isinstance(rec.get("forma_pagamento"), str) else None
        pays.append((ident, method))
    for r in pq.read_table(os.path.join(sf_dir, "order_csv_lines.parquet")).to_pylist():
        if (by_file_name and str(year) not in r["file_name"]) or r["line_no"] == 1:
            continue
        f = next(csv.reader([r["line"]], delimiter=";", quotechar='"')) + [""] * 7
        t = _iso(f[4] or None)
        if t is None or t.year != year:
            continue
        key = (f[0] or None, f[5] or None, t)
        price = float(f[2]) if re.fullmatch(r"[+-]?(\d+(\.\d*)?|\.\d+)", f[2]) else None
        qty = int(f[3]) if re.fullmatch(r"[+-]?\d+", f[3]) and -(2**31) <= int(f[3]) < 2**31 else None
        amount = price * qty if price is not None and qty is not None else None
        if key not in totals:
            totals[key] = None
        if amount is not None:
            totals[key] = (totals[key] or 0.0) + amount
    out = []
    for ident, method in pays:
        for (oid, uf, t), total in totals.items():
            if ident is not None and oid == ident:
                out.append((ident, uf, method, None if total is None else round(total, 6), t))
    return sorted(out, key=repr)


def test_run_report_job_matches_brute_force(spark, tiny_dir, scratch_dir):
    landing = os.path.join(scratch_dir, "landing")
    os.makedirs(landing)
    _land_tables(landing, tiny_dir)
    out = os.path.join(scratch_dir, "out")
    first = jobs.run_report_job(spark, landing, landing, out, 2025)
    got = sorted(((r[0], r[1], r[2], None if r[3] is None else round(r[3], 6), r[4]) for r in first.collect()), key=repr)
    assert got == _brute_force_report(tiny_dir, 2025)
    again = jobs.run_report_job(spark, landing, landing, out, 2025)
    assert again.count() == len(got)  # a rerun replaces, never appends


def test_parquet_sink_modes_and_order(spark, scratch_dir):
    rows = [(f"id{i}", "SP", "PIX", float(i), datetime(2025, 1, 1, 0, 0, 0, i, tzinfo=timezone.utc)) for i in range(50)]
    df = spark.createDataFrame(rows, REPORT).orderBy("valor_total_pedido")
    target = os.path.join(scratch_dir, "p")
    sink_parquet(df, target, "overwrite", single_file=True)
    sink_parquet(df, target, "overwrite", single_file=True)
    assert len([f for f in os.listdir(target) if f.startswith("part-")]) == 1
    assert [r.valor_total_pedido for r in spark.read.parquet(target).collect()] == [float(i) for i in range(50)]
    sink_parquet(df, target, "append", single_file=True)
    assert spark.read.parquet(target).count() == 100
    assert len([f for f in os.listdir(target) if f.startswith("part-")]) == 2


def test_csv_sink_round_trip(spark, scratch_dir):
    rows = [
        ("a", " SP ", "PIX", 1.5, datetime(2025, 1, 1, 0, 0, 0, 123456, tzinfo=timezone.utc)),
        ("b", None, "", None, None),
        ("c;d", 'say "hi"', "BOLETO", 2.0, datetime(2025, 6, 1, 12, tzinfo=timezone.utc)),
    ]
    df = spark.createDataFrame(rows, REPORT)
    target = os.path.join(scratch_dir, "c")
    sink_csv(df, target, single_file=True)
    back = {r.id_pedido: r for r in read_csv_export(spark, target, REPORT).collect()}
    assert back["a"].uf == "SP" and back["a"].data_pedido == datetime(2025, 1, 1, 0, 0, 0, 123456)
    assert back["b"].uf is None and back["b"].forma_pagamento == "" and back["b"].valor_total_pedido is None
    assert back["c;d"].uf == 'say "hi"'
    assert len([f for f in os.listdir(target) if f.startswith("part-")]) == 1


def test_empty_report_keeps_schema(spark, scratch_dir):
    from refusalscope.plans.report import publish

    empty = spark.createDataFrame([], REPORT)
    written = publish(spark, empty, scratch_dir)
    assert written.count() == 0 and written.columns == [f.name for f in REPORT.fields]


def test_failed_publishing_leaves_the_old_report(spark, scratch_dir):
    from refusalscope.plans.report import publish
    from refusalscope.sources.workspace import move

    def report(name):
        return spark.createDataFrame([(name, "SP", "PIX", 1.0, None)], REPORT)

    def ids(folder):
        return [r.id_pedido for r in spark.read.parquet(f"{scratch_dir}/{folder}").collect()]

    publish(spark, report("first"), scratch_dir)
    publish(spark, report("second"), scratch_dir)
    assert ids("fraud_report") == ["second"] and ids("fraud_report_previous") == ["first"]
    broken = report("third").withColumn("uf", F.raise_error(F.lit("stopped")).cast("string"))
    with pytest.raises(Exception, match="stopped"):
        publish(spark, broken, scratch_dir)
    assert ids("fraud_report") == ["second"]
    # A run that stopped while the folders changed places.
    move(spark, f"{scratch_dir}/fraud_report", f"{scratch_dir}/fraud_report_between")
    with pytest.raises(Exception, match="stopped"):
        publish(spark, broken, scratch_dir)
    assert ids("fraud_report") == ["second"]
    publish(spark, report("fourth"), scratch_dir)
    assert ids("fraud_report") == ["fourth"] and ids("fraud_report_previous") == ["second"]


def test_blank_order_lines_give_no_row(spark, scratch_dir):
    lines = [ORDER_CSV_HEADER, "", "a;p;1.0;1;2025-03-01 09:00:00;SP;1", " \t ", ";;;;;;", "b"]
    write_gz(scratch_dir, "pedidos-2025-03-lote-aa.csv.gz", lines)
    assert sorted(str(r.ID_PEDIDO) for r in files.scan_csv_gz(spark, scratch_dir).collect()) == ["None", "a", "b"]


def test_job_without_qualifying_payments_publishes_empty_report(spark, scratch_dir):
    # Made-up deliveries: every payment is approved, so nothing qualifies.
    approved = (
        '{"id_pedido": "a", "forma_pagamento": "PIX", "valor_pagamento": 10.0, "status": true, '
        '"data_processamento": "2025-03-01T10:00:00Z", "avaliacao_fraude": {"fraude": false, "score": 0.1}}'
    )
    write_gz(scratch_dir, "pagamentos-2025-03-lote-aa.json.gz", [approved])
    write_gz(scratch_dir, "pedidos-2025-03-lote-aa.csv.gz", [ORDER_CSV_HEADER, "a;p;10.00;1;2025-03-01 09:00:00;SP;1"])
    out = os.path.join(scratch_dir, "out")
    written = jobs.run_report_job(spark, scratch_dir, scratch_dir, out, 2025)
    assert written.count() == 0
    assert spark.read.parquet(os.path.join(out, "fraud_report")).columns == [f.name for f in REPORT.fields]


def _typed_csv_row(fields: list[str]) -> tuple:
    """Brute-force typing of one order CSV row, following the delivery rules."""
    f = fields + [""] * 7

    def num(text, pattern, kind, lo=None, hi=None):
        if not text or not re.fullmatch(pattern, text):
            return None
        v = kind(text)
        return None if lo is not None and not lo <= v < hi else v

    return (
        f[0] or None,
        f[1] or None,
        num(f[2], r"[+-]?(\d+(\.\d*)?|\.\d+)", float),
        num(f[3], r"[+-]?\d+", int, -(2**31), 2**31),
        _iso(f[4] or None),
        f[5] or None,
        num(f[6], r"[+-]?\d+", int, -(2**31), 2**31),
    )


def test_file_scans_match_brute_force(spark, data_dir, scratch_dir):
    landing = os.path.join(scratch_dir, "landing")
    os.makedirs(landing)
    _land_tables(landing, data_dir)
    want_csv = []
    for r in pq.read_table(os.path.join(data_dir, "order_csv_lines.parquet")).to_pylist():
        if r["line_no"] != 1 and r["line"] != "":
            want_csv.append(_typed_csv_row(next(csv.reader([r["line"]], delimiter=";", quotechar='"'))))
    got_csv = [tuple(r) for r in files.scan_csv_gz(spark, landing).collect()]
    assert sorted(got_csv, key=repr) == sorted(want_csv, key=repr)

    want_json = []
    for r in pq.read_table(os.path.join(data_dir, "payment_json_lines.parquet")).to_pylist():
        rec = _python_json_record(r["line"])
        if rec == "blank":
            continue
        rec = rec if isinstance(rec, dict) else {}
        status = rec.get("status")
        want_json.append((
            rec.get("id_pedido") if isinstance(rec.get("id_pedido"), str) else None,
            status if isinstance(status, bool) else None,
            _iso(rec.get("data_processamento")),
        ))
    got_json = [(r.id_pedido, r.status, r.data_processamento) for r in files.scan_json_gz(spark, landing).collect()]
    assert sorted(got_json, key=repr) == sorted(want_json, key=repr)


def test_file_selection_loss_brute_force(spark, tiny_dir, scratch_dir):
    from collections import Counter

    landing = os.path.join(scratch_dir, "landing")
    os.makedirs(landing)
    _land_tables(landing, tiny_dir)
    by_name = Counter(_brute_force_report(tiny_dir, 2025, by_file_name=True))
    everything = Counter(_brute_force_report(tiny_dir, 2025, by_file_name=False))
    want = sorted(
        [("missed",) + k for k in (everything - by_name).elements()] + [("extra",) + k for k in (by_name - everything).elements()],
        key=repr,
    )
    got = sorted(
        ((r[0], r[1], r[2], r[3], None if r[4] is None else round(r[4], 6), r[5])
         for r in jobs.report_file_selection_loss(spark, landing, landing, 2025).collect()),
        key=repr,
    )
    assert got == want
