"""The command line runs the report job and table jobs in a given session."""

from __future__ import annotations

import os

from refusalscope import cli
from refusalscope.plans import analytics
from tests.conftest import spark_rows
from tests.test_files import _land_tables


def test_table_job_writes_the_job_result(spark, data_dir, scratch_dir):
    out = os.path.join(scratch_dir, "rates")
    cli.run(spark, ["table-job", "refusal_rate_by_method_month", "--data", data_dir, "--output", out])
    assert spark_rows(spark.read.parquet(out)) == spark_rows(analytics.refusal_rate_by_method_month(spark, data_dir))


def test_report_command_publishes(spark, tiny_dir, scratch_dir):
    landing = os.path.join(scratch_dir, "landing")
    os.makedirs(landing)
    _land_tables(landing, tiny_dir)
    out = os.path.join(scratch_dir, "out")
    cli.run(spark, ["report", "--payments", landing, "--orders", landing, "--output", out, "--year", "2025"])
    written = spark.read.parquet(os.path.join(out, "fraud_report"))
    assert written.columns == ["id_pedido", "uf", "forma_pagamento", "valor_total_pedido", "data_pedido"]
    assert written.count() > 0
