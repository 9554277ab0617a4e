"""Loaders for the typed Parquet tables of a data folder.

A data folder holds one Parquet dataset per table, named ``<table>.parquet``.
Loaders only declare the scan; Catalyst prunes columns and pushes filters
into it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from refusalscope.schemas import ORDER_LINE_COLUMNS, PAYMENT_COLUMNS


def table_path(data_dir: str, name: str) -> str:
    """Path of a table inside a data folder."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """A table of a data folder as a lazy Parquet scan."""
    return spark.read.parquet(table_path(data_dir, name))


def read_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Payments: one payment attempt per row, with the nested fraud verdict."""
    return read_table(spark, data_dir, "payments").select(*PAYMENT_COLUMNS)


def read_order_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Order lines: one product line of an order per row."""
    return read_table(spark, data_dir, "order_lines").select(*ORDER_LINE_COLUMNS)


def read_payment_json_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw text lines of the gzip JSON payment delivery (file_name, line_no, line)."""
    return read_table(spark, data_dir, "payment_json_lines").select("file_name", "line_no", "line")


def read_order_csv_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw text lines of the gzip CSV order delivery (file_name, line_no, line)."""
    return read_table(spark, data_dir, "order_csv_lines").select("file_name", "line_no", "line")
