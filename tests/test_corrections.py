"""Corrected reports: what changed, and folders that stay as they were."""

from __future__ import annotations

import os
from collections import Counter

import pytest
from pyspark.sql import functions as F

from refusalscope.plans import corrections
from refusalscope.plans.corrections import correct_published_reports
from refusalscope.plans.report import all_years_report, publish_all_years


def rows(df):
    total = F.round("valor_total_pedido", 2).alias("total")
    return Counter(tuple(r) for r in df.select("report_year", "id_pedido", "uf", "forma_pagamento", "data_pedido", total).collect())


def test_changes_turn_the_published_reports_into_the_correct_ones(spark, tiny_dir, scratch_dir, monkeypatch):
    payments, lines = (spark.read.parquet(f"{tiny_dir}/{t}.parquet") for t in ("payments", "order_lines"))
    published = all_years_report(payments, lines)
    before, reports, changes_dir = rows(published), f"{scratch_dir}/reports", f"{scratch_dir}/changes"
    years = sorted({y for y, *_ in before})
    publish_all_years(spark, published, reports, years)
    # Made-up corrections: prices in one state, payments without their repeats, all in the latest year.
    latest = F.year("DATA_CRIACAO") == years[-1]
    fixed_lines = lines.withColumn("VALOR_UNITARIO", F.when(latest & (F.col("UF") == "SP"), F.col("VALOR_UNITARIO") + 1).otherwise(F.col("VALOR_UNITARIO")))
    last = F.year("data_processamento") == years[-1]
    fixed_payments = payments.where(~last).union(payments.where(last).distinct())
    files = {y: sorted(os.listdir(f"{reports}/report_year={y}")) for y in years}

    # The first run stops once the changes are written.
    with monkeypatch.context() as stopped:
        stopped.setattr(corrections, "publish_all_years", lambda s, r, d, ys: publish_all_years(s, r, d, ys) if not ys else 1 / 0)
        with pytest.raises(ZeroDivisionError):
            correct_published_reports(spark, fixed_payments, fixed_lines, reports, changes_dir)
    changes = correct_published_reports(spark, fixed_payments, fixed_lines, reports, changes_dir)

    each = {c: rows(changes.where(F.col("change") == c).withColumn("copy", F.explode(F.sequence(F.lit(1), "copies")))) for c in ("removed", "added")}
    after = rows(all_years_report(fixed_payments, fixed_lines))
    assert after == before - each["removed"] + each["added"] and each["removed"] and not each["removed"] & each["added"]
    assert rows(spark.read.parquet(reports)) == after
    assert {y for y in years if sorted(os.listdir(f"{reports}/report_year={y}")) != files[y]} == {years[-1]}
