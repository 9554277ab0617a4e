"""The daily run: newly landed files into the published yearly reports."""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StructField, StructType

from refusalscope.functions.time import in_utc_year, utc_year
from refusalscope.plans.report import all_years_report, publish_all_years
from refusalscope.schemas import ORDER_LINE, ORDER_LINE_COLUMNS, PAYMENT, PAYMENT_COLUMNS, REPORT, REPORT_COLUMNS
from refusalscope.sources.workspace import list_dir, path_exists, stored
from refusalscope.streaming.jobs import ingest_order_files, ingest_payment_files, read_ingested


#: The yearly reports in one table.
ALL_YEARS = StructType([StructField("report_year", IntegerType()), *REPORT.fields])


def _yearly_sums(report: DataFrame) -> DataFrame:
    """Rows and a checksum per year; totals count to a millionth, as sums of doubles depend on their order."""
    total = F.round("valor_total_pedido", 6)
    row = F.xxhash64("id_pedido", "uf", "forma_pagamento", total, "data_pedido", F.isnull("uf"), F.isnull("forma_pagamento"))
    return report.groupBy("report_year").agg(F.count(F.lit(1)).alias("rows"), F.sum(row.cast("decimal(38,0)")).alias("sum"))


def _unreported(spark: SparkSession, state_dir: str, table: str) -> list[str]:
    """Folders of ingested rows that no finished run has brought into the reports."""
    done = f"{state_dir}/_reported/{table}"
    reported = {r.name for r in spark.read.schema("name string").parquet(done).collect()} if path_exists(spark, done) else set()
    return sorted(n for n in list_dir(spark, f"{state_dir}/{table}") if n.startswith("batch_id=") and n not in reported)


def _years_of(spark: SparkSession, state_dir: str, table: str, time: str, batches: list[str]) -> set[int]:
    if not batches:
        return set()
    rows = spark.read.schema(f"{time} timestamp").parquet(*[f"{state_dir}/{table}/{name}" for name in batches])
    return {r.y for r in rows.select(utc_year(time).alias("y")).where("y is not null").distinct().collect()}


def _in_years(time: str, years: set[int]) -> Column:
    """The time lies in one of the years, as ranges that reach the scan."""
    return reduce(or_, [in_utc_year(time, year) for year in sorted(years)])


def _publish_changes(spark: SparkSession, report: DataFrame | None, output_dir: str, years: set[int]) -> DataFrame:
    """Write those of the given years whose report changed, and read all published years back."""
    nothing = spark.createDataFrame([], ALL_YEARS)
    published = publish_all_years(spark, nothing, output_dir, [])
    if report is None:
        return published
    report = stored(report, "updated-reports")
    now, before = _yearly_sums(report), _yearly_sums(published.where(F.col("report_year").isin(sorted(years))))
    # A year whose rows and checksum are on both sides is as it was.
    differing = now.exceptAll(before).union(before.exceptAll(now)).select("report_year").distinct()
    changed = [r[0] for r in differing.collect()]
    if changed:
        published = publish_all_years(spark, report.where(F.col("report_year").isin(changed)), output_dir, changed)
    return published


def update_reports(
    spark: SparkSession, payments: DataFrame, order_lines: DataFrame, landing_dir: str, state_dir: str, output_dir: str
) -> DataFrame:
    """Bring the yearly reports in ``output_dir`` up to date with the files in ``landing_dir``.

    ``payments`` and ``order_lines`` are the data from before any file.
    ``state_dir`` holds what was taken in since: each file once, whatever year
    its name says, also if a run stops half-way. Only years to which rows belong
    that are new since the last finished run are computed again, and only those
    whose report changed are written.
    Returns the reports of all years.
    """
    if not path_exists(spark, output_dir):
        years = [r[0] for r in payments.where("data_processamento is not null").select(utc_year("data_processamento")).distinct().collect()]
        publish_all_years(spark, stored(all_years_report(payments, order_lines), "first-reports"), output_dir, years)
    ingest_payment_files(spark, landing_dir, f"{state_dir}/payments", f"{state_dir}/_payments")
    ingest_order_files(spark, landing_dir, f"{state_dir}/order_lines", f"{state_dir}/_order_lines")
    new_payments = read_ingested(spark, f"{state_dir}/payments", PAYMENT).select(*PAYMENT_COLUMNS)
    new_lines = read_ingested(spark, f"{state_dir}/order_lines", ORDER_LINE).select(*ORDER_LINE_COLUMNS)

    batches = {table: _unreported(spark, state_dir, table) for table in ("payments", "order_lines")}
    years = _years_of(spark, state_dir, "payments", "data_processamento", batches["payments"])
    years |= _years_of(spark, state_dir, "order_lines", "DATA_CRIACAO", batches["order_lines"])
    report = None
    if years:
        report = all_years_report(
            payments.select(*PAYMENT_COLUMNS).unionByName(new_payments).where(_in_years("data_processamento", years)),
            order_lines.select(*ORDER_LINE_COLUMNS).unionByName(new_lines).where(_in_years("DATA_CRIACAO", years)),
        )
    published = _publish_changes(spark, report, output_dir, years)
    for table, names in batches.items():
        if names:
            spark.createDataFrame([(n,) for n in names], "name string").write.mode("append").parquet(f"{state_dir}/_reported/{table}")
    return published.select("report_year", *REPORT_COLUMNS)
