"""The whole report job: from landed delivery files to the published report.

``run_report_job`` reads only the files named for the year, checks that both
inputs have rows, builds the report as one plan and publishes it. The inputs
are probed for emptiness (each probe stops at its first row) and then read
once for the report; the written report is counted and previewed from its own
Parquet files, so the raw inputs are never re-read.
"""

from __future__ import annotations

import logging
from functools import reduce

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from refusalscope.operators import checks
from refusalscope.operators import report as ops
from refusalscope.plans.report import publish
from refusalscope.schemas import REPORT_COLUMNS
from refusalscope.sources.files import scan_csv_gz, scan_json_gz

log = logging.getLogger(__name__)

DEFAULT_YEAR = ops.DEFAULT_YEAR


def load_year_inputs(spark: SparkSession, payments_dir: str, orders_dir: str, year: int) -> dict[str, DataFrame]:
    """Payments and order lines read only from the files whose name contains ``year``.

    Raises ``FileNotFoundError`` when no file of either kind matches.
    """
    return {
        "payments": scan_json_gz(spark, payments_dir, year),
        "order_lines": scan_csv_gz(spark, orders_dir, year),
    }


def require_rows(inputs: dict[str, DataFrame]) -> None:
    """Fail naming any input that has no rows.

    One job probes every input for a single row; at most one row per input
    reaches the driver.
    """
    probes = [df.limit(1).select(F.lit(name).alias("dataset")) for name, df in inputs.items()]
    present = {r.dataset for r in reduce(DataFrame.unionByName, probes).collect()}
    missing = [name for name in inputs if name not in present]
    if missing:
        raise ValueError(f"dataset has no rows: {', '.join(missing)}")


def extract_inputs(spark: SparkSession, payments_dir: str, orders_dir: str, year: int = DEFAULT_YEAR) -> DataFrame:
    """Load both inputs of the year, fail on an empty one, and return their row counts."""
    inputs = load_year_inputs(spark, payments_dir, orders_dir, year)
    return checks.require_non_empty(spark, inputs)


def run_report_job(
    spark: SparkSession,
    payments_dir: str,
    orders_dir: str,
    output_dir: str,
    year: int = DEFAULT_YEAR,
    single_file: bool = False,
) -> DataFrame:
    """Read the year's files, check them, build and publish the sorted report.

    The report replaces ``<output_dir>/fraud_report`` once it is complete; a run
    stopped half-way leaves the old one, and a rerun writes the whole report again.
    """
    inputs = load_year_inputs(spark, payments_dir, orders_dir, year)
    require_rows(inputs)
    # The qualifying payments (a small share of all) are decoded from JSON once
    # and kept for both of their uses in the plan.
    pays = ops.qualifying_payments(inputs["payments"], year).select("id_pedido", "forma_pagamento")
    pays = pays.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        report = ops.report_from_qualifying(pays, inputs["order_lines"], year, sort=False)
        return publish(spark, report, output_dir, single_file=single_file)
    finally:
        pays.unpersist()


def report_file_selection_loss(spark: SparkSession, payments_dir: str, orders_dir: str, year: int = DEFAULT_YEAR) -> DataFrame:
    """Report rows that selecting files by the year in their name gets wrong.

    The job reads only files named for the year; a payment processed on
    1 January can sit in December's file, and an order's lines can sit in
    files of another year. This compares that report with the report built
    from all files, filtered by each row's own dates:

    * ``missed``: rows of the full report absent from the file-selected one;
    * ``extra``: rows of the file-selected report absent from the full one
      (an order total built from only part of its lines).

    Each report is computed once: equal rows are counted with +1 for the full
    report and -1 for the file-selected one, and what does not cancel out is
    returned. Order totals are compared, and reported, rounded to a millionth:
    the same lines summed in another order can differ in the last bits of a double.
    """
    selected = load_year_inputs(spark, payments_dir, orders_dir, year)
    by_name = ops.refused_legitimate_report(selected["payments"], selected["order_lines"], year, sort=False)
    everything = ops.refused_legitimate_report(
        scan_json_gz(spark, payments_dir), scan_csv_gz(spark, orders_dir), year, sort=False
    )
    both = everything.withColumn("__sign", F.lit(1)).unionByName(by_name.withColumn("__sign", F.lit(-1)))
    both = both.withColumn("valor_total_pedido", F.round("valor_total_pedido", 6))
    left = both.groupBy(*REPORT_COLUMNS).agg(F.sum("__sign").alias("__left")).where("__left != 0")
    side = F.when(F.col("__left") > 0, F.lit("missed")).otherwise(F.lit("extra"))
    each = left.select(side.alias("side"), *REPORT_COLUMNS, F.explode(F.sequence(F.lit(1), F.abs("__left"))).alias("__copy"))
    return each.drop("__copy")
