"""The daily run takes each file once and leaves unchanged years alone."""

from __future__ import annotations

import gzip
import os
import re

from pyspark.sql import functions as F

from refusalscope.plans import daily
from refusalscope.plans.daily import update_reports
from refusalscope.plans.report import all_years_report
from refusalscope.sources.files import scan_csv_gz, scan_json_gz
from tests.conftest import rows_match, spark_rows


def land(spark, data_dir, table, landing, wanted):
    os.makedirs(landing, exist_ok=True)
    lines = spark.read.parquet(f"{data_dir}/{table}.parquet").orderBy("file_name", "line_no").collect()
    files = {}
    for r in lines:
        files.setdefault(r.file_name, []).append(r.line)
    for name, text in files.items():
        if wanted(name):
            with gzip.open(f"{landing}/{name}", "wt", encoding="utf-8", newline="") as f:
                f.write("\n".join(text) + "\n")


def test_reports_follow_the_files(spark, tiny_dir, scratch_dir, monkeypatch):
    payments, lines = (spark.read.parquet(f"{tiny_dir}/{t}.parquet") for t in ("payments", "order_lines"))
    landing, state, out = (f"{scratch_dir}/{d}" for d in ("landing", "state", "out"))
    os.makedirs(landing)

    def run():
        return update_reports(spark, payments, lines, landing, state, out)

    def files():
        return {y: sorted(os.listdir(f"{out}/{y}")) for y in os.listdir(out) if y.startswith("report_year")}

    assert rows_match(spark_rows(run().drop("report_year")), spark_rows(all_years_report(payments, lines).drop("report_year")))
    for table in ("payment_json_lines", "order_csv_lines"):
        # The newest files first, then all others.
        for wanted in (lambda n: re.search("2025-1[0-2]", n), lambda n: not re.search("2025-1[0-2]", n)):
            land(spark, tiny_dir, table, landing, wanted)
            run()
    before = files()
    monkeypatch.setattr(daily, "all_years_report", None)  # without new files nothing is computed again
    updated = run()
    assert files() == before
    whole = all_years_report(
        payments.unionByName(scan_json_gz(spark, landing)), lines.unionByName(scan_csv_gz(spark, landing))
    )
    got, want = (df.withColumn("valor_total_pedido", F.round("valor_total_pedido", 6)) for df in (updated, whole))
    assert rows_match(spark_rows(got), spark_rows(want.select(*got.columns)))
