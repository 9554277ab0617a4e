"""Published reports brought in line with repaired inputs, with an account of every changed row."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from refusalscope.plans.report import all_years_report, publish_all_years
from refusalscope.schemas import REPORT_COLUMNS
from refusalscope.sources.workspace import is_committed, stored

#: Totals that differ by less are the same; sums of doubles depend on their order.
SAME_TOTAL = 0.001
_ROW = ["report_year", *[c for c in REPORT_COLUMNS if c != "valor_total_pedido"]]


def report_changes(before: DataFrame, after: DataFrame) -> DataFrame:
    """The rows that turn one set of yearly reports into another.

    One row per different report row: ``change`` is ``removed`` or ``added``, and
    ``copies`` says how many. A corrected total gives one of each.
    """
    sides = before.select(*_ROW, "valor_total_pedido", F.lit(False).alias("new")).union(
        after.select(*_ROW, "valor_total_pedido", F.lit(True).alias("new"))
    )
    # An order's lines of the same state and time have one total, so a row has one on each side.
    counted = sides.groupBy(*_ROW).agg(
        F.count_if(~F.col("new")).alias("old_rows"),
        F.count_if("new").alias("new_rows"),
        F.max(F.when(~F.col("new"), F.col("valor_total_pedido"))).alias("old_total"),
        F.max(F.when(F.col("new"), F.col("valor_total_pedido"))).alias("new_total"),
    )
    same = F.coalesce(F.abs(F.col("old_total") - F.col("new_total")) < SAME_TOTAL, F.col("old_total").isNull() & F.col("new_total").isNull())
    kept = F.when(same, F.least("old_rows", "new_rows")).otherwise(0)
    changes = F.array(
        F.struct(F.lit("removed").alias("change"), F.col("old_total").alias("total"), (F.col("old_rows") - kept).alias("copies")),
        F.struct(F.lit("added").alias("change"), F.col("new_total").alias("total"), (F.col("new_rows") - kept).alias("copies")),
    )
    each = counted.select(*_ROW, F.explode(changes).alias("c")).where("c.copies > 0")
    columns = [F.col("c.total").alias(c) if c == "valor_total_pedido" else F.col(c) for c in REPORT_COLUMNS]
    return each.select("c.change", "report_year", *columns, "c.copies")


def correct_published_reports(
    spark: SparkSession, payments: DataFrame, order_lines: DataFrame, reports_dir: str, changes_dir: str
) -> DataFrame:
    """Make the yearly reports in ``reports_dir`` those of the given rows, and return what changed.

    The changes are written to ``changes_dir`` before any report. A run that stopped
    in between is finished by the next one with the same changes. Years without a
    change are not written.
    """
    report = stored(all_years_report(payments, order_lines), "correct-reports")
    if not is_committed(spark, changes_dir):
        published = publish_all_years(spark, report.limit(0), reports_dir, [])
        report_changes(published, report).write.mode("overwrite").parquet(changes_dir)
    changes = spark.read.parquet(changes_dir)
    years = [r.report_year for r in changes.select("report_year").distinct().collect()]
    if years:
        publish_all_years(spark, report.where(F.col("report_year").isin(years)), reports_dir, years)
    return changes
