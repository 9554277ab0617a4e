"""Parquet and CSV sinks.

By default every task writes its own part file, which is what scales. With
``single_file=True`` the rows are funnelled into one writer task through
``coalesce(1)``; applied to a sorted DataFrame it keeps the sort order in the
single part file. Use it only for results known to be small, such as a
filtered report.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from refusalscope.sources.workspace import move, path_exists

# ISO-8601 with microseconds and the zone offset.
TIMESTAMP_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"

# Marker the reader gives a quoted empty field ("") so that an empty string
# is told apart from NULL (an unquoted empty field).
_EMPTY_MARK = "\u0001"


def _shape(df: DataFrame, single_file: bool) -> DataFrame:
    return df.coalesce(1) if single_file else df


def sink_parquet(df: DataFrame, path: str, mode: str = "overwrite", single_file: bool = False, partition_by: list[str] | None = None) -> None:
    """Write ``df`` as Parquet; ``overwrite`` replaces the folder, ``append`` adds part files."""
    writer = _shape(df, single_file).write.mode(mode)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def replace_parquet(df: DataFrame, path: str, single_file: bool = False) -> None:
    """Replace the Parquet folder ``path``, which stays readable until the new one is complete.

    The rows are written beside it, to ``<path>_previous``, and the two folders then
    change places, so the content before the last run stays there. A write that
    fails leaves ``path`` as it was. A run stopped while the folders change places
    is put right by the next one.
    """
    spark, path = df.sparkSession, path.rstrip("/")
    previous, between = f"{path}_previous", f"{path}_between"
    if path_exists(spark, between):
        move(spark, between, previous if path_exists(spark, path) else path)
    sink_parquet(df, previous, "overwrite", single_file)
    if path_exists(spark, path):
        move(spark, path, between)
        move(spark, previous, path)
        move(spark, between, previous)
    else:
        move(spark, previous, path)


def sink_csv(
    df: DataFrame,
    path: str,
    mode: str = "overwrite",
    header: bool = True,
    separator: str = ",",
    single_file: bool = False,
) -> None:
    """Write ``df`` as uncompressed CSV with an optional header line.

    Strings are written trimmed (Spark's CSV writer default), NULL as an empty
    field, and times with microseconds and their zone offset, so they read
    back exactly.
    """
    (
        _shape(df, single_file)
        .write.mode(mode)
        .option("header", str(header).lower())
        .option("sep", separator)
        .option("compression", "none")
        .option("timestampFormat", TIMESTAMP_FORMAT)
        .csv(path)
    )


def read_csv_export(spark: SparkSession, path: str, schema: T.StructType, header: bool = True, separator: str = ",") -> DataFrame:
    """Read a folder written by ``sink_csv`` back with ``schema``.

    NULL reads back as NULL and an empty string as an empty string.
    """
    rows = (
        spark.read.schema(schema)
        .option("header", str(header).lower())
        .option("sep", separator)
        .option("emptyValue", _EMPTY_MARK)
        .option("multiLine", "true")
        .option("timestampFormat", TIMESTAMP_FORMAT)
        .csv(path)
    )
    cols = [
        F.when(F.col(f.name) == _EMPTY_MARK, F.lit("")).otherwise(F.col(f.name)).alias(f.name)
        if isinstance(f.dataType, T.StringType)
        else F.col(f.name)
        for f in schema.fields
    ]
    return rows.select(*cols)


def read_parquet_or_empty(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read a written Parquet folder with its known schema.

    A partitioned write of no rows leaves no data files (or no partition
    folder at all); that reads as an empty DataFrame instead of an error.
    """
    if not path_exists(spark, path):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(path).select(*[f.name for f in schema.fields])
