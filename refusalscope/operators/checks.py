"""Guards and row counts for the job's log."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from refusalscope.operators.report import filter_year, is_refused_legitimate, refused_legitimate_report

log = logging.getLogger(__name__)


def dataset_sizes(datasets: dict[str, DataFrame]) -> DataFrame:
    """One row per dataset: ``dataset``, ``n_rows`` (a lazy union of counts)."""
    parts = [df.agg(F.count(F.lit(1)).alias("n_rows")).select(F.lit(name).alias("dataset"), "n_rows") for name, df in datasets.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def require_non_empty(spark: SparkSession, datasets: dict[str, DataFrame]) -> DataFrame:
    """Fail naming any dataset that has no rows; otherwise return each one's size.

    All counts run in one Spark job; only one small row per dataset reaches
    the driver. Repeated and all-NULL rows count.
    """
    sizes = {r["dataset"]: r["n_rows"] for r in dataset_sizes(datasets).collect()}
    empty = [name for name in datasets if sizes.get(name, 0) == 0]
    if empty:
        raise ValueError(f"dataset has no rows: {', '.join(empty)}")
    for name in datasets:
        log.info("dataset %s has %d rows", name, sizes[name])
    return spark.createDataFrame([(name, int(sizes[name])) for name in datasets], "dataset string, n_rows bigint")


def stage_counts(payments: DataFrame, order_lines: DataFrame, year: int) -> DataFrame:
    """Rows left after each step of the year's report, as ``(stage, n_rows)``.

    Counts come from aggregates, not from observing the sorted plan, so the
    sort's sampling pass cannot count rows twice. Each input is aggregated
    once for its stages: payments with two conditional counts, order lines
    through the totals' groups (their row counts add up to the line count).
    """
    pays = filter_year(payments, year, "data_processamento").agg(
        F.count(F.lit(1)).alias("payments_in_year"),
        F.count(F.when(is_refused_legitimate(), 1)).alias("refused_legitimate"),
    )
    groups = (
        filter_year(order_lines, year, "DATA_CRIACAO")
        .groupBy("ID_PEDIDO", "UF", "DATA_CRIACAO")
        .agg(F.count(F.lit(1)).alias("__lines"))
    )
    lines = groups.agg(
        F.coalesce(F.sum("__lines"), F.lit(0)).alias("lines_in_year"), F.count(F.lit(1)).alias("order_totals")
    )
    report = refused_legitimate_report(payments, order_lines, year, sort=False).agg(F.count(F.lit(1)).alias("report"))

    def rows(df: DataFrame, names: list[str]) -> DataFrame:
        cells = [F.struct(F.lit(n).alias("stage"), F.col(n).cast("bigint").alias("n_rows")) for n in names]
        return df.select(F.explode(F.array(*cells)).alias("s")).select("s.stage", "s.n_rows")

    return (
        rows(pays, ["payments_in_year", "refused_legitimate"])
        .unionByName(rows(lines, ["lines_in_year", "order_totals"]))
        .unionByName(rows(report, ["report"]))
    )
