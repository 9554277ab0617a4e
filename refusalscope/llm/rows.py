"""Row numbers that let a decision find its row again."""

from __future__ import annotations

import json
from collections.abc import Iterator

import pandas as pd
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from refusalscope.sources.workspace import stored

ROW = "__row"
#: Numbers set aside for each file.
ROWS_PER_FILE = 1 << 40


def numbered(rows: DataFrame) -> DataFrame:
    """``rows`` of a stored table with a number for each row in column ``__row``.

    The numbers tell apart rows that repeat each other and rows without an
    identifier. A row's number follows from its file and its place in the file, so
    it is the same in every job over the table, however many tasks read it.
    Numbers rise from row to row in the order of the files' names. Rows that don't
    come from Parquet files raise ``ValueError``.
    """
    try:
        placed = rows.select("*", F.input_file_name().alias("__file"), F.col("_metadata.row_index").alias("__place"))
    except AnalysisException as err:
        raise ValueError("only rows of a stored table can be numbered") from err
    # One row per file, which Spark's driver lists in any case.
    names = F.from_json(F.lit(json.dumps(sorted(rows.inputFiles()))), "array<string>")
    files = rows.sparkSession.range(1).select(F.posexplode(names).alias("__at", "__file"))
    number = F.col("__at") * F.lit(ROWS_PER_FILE) + F.col("__place")
    return placed.join(F.broadcast(files), "__file").withColumn(ROW, number).drop("__file", "__at", "__place")


def without(rows: DataFrame, dropped: DataFrame) -> DataFrame:
    """The rows of a stored table whose number is not in ``dropped``.

    The dropped numbers are stored first, so that Spark knows their size when it
    plans the join: it moves the rows themselves only if the numbers are many.
    """
    gone = stored(dropped.select(ROW), "dropped-rows")
    return numbered(rows).join(gone, ROW, "left_anti").select(*[F.col(f"`{c}`") for c in rows.columns])


def whole_groups(batches: Iterator[pd.DataFrame], keys: list[str]) -> Iterator[pd.DataFrame]:
    """Regroup the batches of a partition sorted by ``keys`` so that none ends inside a group."""
    held: list[pd.DataFrame] = []
    for batch in batches:
        if not len(batch):
            continue
        last = (batch[keys] == batch[keys].iloc[-1]).all(axis=1)
        if held and last.all() and (held[-1][keys].iloc[-1] == batch[keys].iloc[-1]).all():
            held.append(batch)
            continue
        if held or not last.all():
            yield pd.concat([*held, batch[~last]], ignore_index=True)
        held = [batch[last]]
    if held:
        yield pd.concat(held, ignore_index=True)
