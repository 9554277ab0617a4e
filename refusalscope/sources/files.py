"""Scans of landed delivery files: gzip JSON Lines payments, gzip ``;`` CSV orders.

Spark expands the file globs itself, so any Hadoop file system works
(HDFS, object stores, local disk). gzip is not splittable: one file is read by
one task, and scans scale with the number of files delivered.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from refusalscope.schemas import ORDER_LINE, ORDER_LINE_TEXT
from refusalscope.sources.parsing import ORDER_CSV_OPTIONS, decode_payment_lines, type_order_fields

PAYMENT_EXTENSION = ".json.gz"
ORDER_EXTENSION = ".csv.gz"


def file_glob(folder: str, extension: str, name_contains: str | int | None = None) -> str:
    """Glob of the folder's files with ``extension``, optionally whose name contains a text."""
    middle = f"*{name_contains}*" if name_contains is not None else "*"
    return f"{folder.rstrip('/')}/{middle}{extension}"


def _not_found(pattern: str, err: Exception) -> FileNotFoundError:
    return FileNotFoundError(f"no input file matches {pattern}: {err}")


def read_payment_text(spark: SparkSession, folder: str, year: int | None = None) -> DataFrame:
    """Raw lines of the payment files, with the name of the file of each line.

    With ``year``, only files whose name contains the year are read; rows of
    other years inside them are kept. No matching file raises
    ``FileNotFoundError``.
    """
    pattern = file_glob(folder, PAYMENT_EXTENSION, year)
    try:
        text = spark.read.text(pattern)
    except AnalysisException as err:
        raise _not_found(pattern, err) from err
    return text.select(F.col("_metadata.file_name").alias("file_name"), F.col("value").alias("line"))


def _read_with_schema(reader: DataFrameReader, kind: str, pattern: str, schema: StructType | str, options: dict | None) -> DataFrame:
    try:
        return reader.schema(schema).options(**(options or {})).format(kind).load(pattern)
    except AnalysisException as err:
        raise _not_found(pattern, err) from err


def read_json(spark: SparkSession, folder: str, schema: StructType | str, options: dict | None = None, name_contains: str | int | None = None) -> DataFrame:
    """Gzip JSON Lines files read with the caller's schema and reader options.

    ``options`` are those of Spark's JSON reader; ``mode=FAILFAST`` stops with an
    error at a broken row.
    """
    return _read_with_schema(spark.read, "json", file_glob(folder, PAYMENT_EXTENSION, name_contains), schema, options)


def read_csv(
    spark: SparkSession,
    folder: str,
    schema: StructType | str = ORDER_LINE,
    separator: str = ";",
    options: dict | None = None,
    name_contains: str | int | None = None,
) -> DataFrame:
    """Gzip CSV files with a header line, read with the caller's schema, separator and reader options.

    Fields bind by position. Text keeps its outer white space and may hold
    separators, quotes and line breaks inside double quotes. ``options`` are
    those of Spark's CSV reader; ``mode=FAILFAST`` stops at a broken row.
    """
    dialect = {**ORDER_CSV_OPTIONS, "sep": separator, "header": "true", "enforceSchema": "true", "multiLine": "true"}
    pattern = file_glob(folder, ORDER_EXTENSION, name_contains)
    return _read_with_schema(spark.read, "csv", pattern, schema, {**dialect, **(options or {})})


def scan_json_gz(spark: SparkSession, folder: str, year: int | None = None, with_file_name: bool = False) -> DataFrame:
    """Typed payments from gzip JSON Lines files, one row per non-blank line.

    Malformed lines become all-NULL rows; the fixed payment schema is applied,
    never inferred.
    """
    keep = ("file_name",) if with_file_name else ()
    return decode_payment_lines(read_payment_text(spark, folder, year), keep=keep)


def read_order_text_fields(spark: SparkSession, folder: str, year: int | None = None, options: dict | None = None) -> DataFrame:
    """The seven positional text fields of every non-header order CSV line.

    Spark's CSV reader drops line 1 of each file, binds fields by position,
    pads short rows and cuts long ones.
    """
    pattern = file_glob(folder, ORDER_EXTENSION, year)
    opts = dict(ORDER_CSV_OPTIONS, header="true", enforceSchema="true")
    opts.update(options or {})
    try:
        rows = spark.read.options(**opts).schema(ORDER_LINE_TEXT).csv(pattern)
    except AnalysisException as err:
        raise _not_found(pattern, err) from err
    return rows.select("*", F.col("_metadata.file_name").alias("file_name"))


def scan_csv_gz(spark: SparkSession, folder: str, year: int | None = None, with_file_name: bool = False) -> DataFrame:
    """Typed order lines from gzip ``;`` CSV files with a header row."""
    keep = ("file_name",) if with_file_name else ()
    return type_order_fields(read_order_text_fields(spark, folder, year), keep=keep)


def scan_year_files(spark: SparkSession, folder: str, year: int = 2025) -> DataFrame:
    """Payments read only from files whose name contains ``year``."""
    return scan_json_gz(spark, folder, year).select("id_pedido", "forma_pagamento", "data_processamento")


def file_manifest(spark: SparkSession, folder: str, extension: str = PAYMENT_EXTENSION) -> DataFrame:
    """Names of the folder's files ending with ``extension`` (case-sensitive).

    Listing goes through the ``binaryFile`` source with only file metadata
    selected, so file contents are never read; Spark lists large folders in
    parallel.
    """
    files = (
        spark.read.format("binaryFile")
        .option("pathGlobFilter", f"*{extension}")
        .option("recursiveFileLookup", "false")
        .load(folder.rstrip("/"))
    )
    names = files.select(F.col("_metadata.file_name").alias("file_name"))
    return names.where(F.col("file_name").endswith(extension)).distinct()
