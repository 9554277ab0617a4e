"""Exact duplicates: a tree merge of digest runs.

Rows are dealt into *runs*, and each run is reduced to one entry per distinct
text: its digest, how many rows hold it and the smallest (or largest)
identifier. Runs then meet in rounds, as in a binomial tree: a round merges
``fan_in`` neighbouring runs into one and keeps, per text, the best identifier
of the entries that meet, until a single run is left. No round moves a text,
only its digest, and a text that a third of all rows share reaches the last
round as a handful of entries.

A text is recognised by its SHA-256, verified at every level by its length and
an independent 64-bit hash, which are part of the merge key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from refusalscope.llm.rows import ROW, numbered, without

DIGEST = ["sha256", "check", "n_bytes"]


def exact_duplicates(
    rows: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    keep: str = "smallest",
    runs: int = 4096,
    fan_in: int = 64,
) -> DataFrame:
    """The group of identical texts that each row belongs to.

    Returns one row per input row: ``id``, ``keep_id`` (the identifier of the row
    that stays), ``group_size``, ``kept``, ``sha256`` and the row's number
    ``__row``. Exactly one row of a group is kept.

    A NULL text counts as empty. A NULL identifier stays only when every row of
    its group has one. Of rows that repeat both identifier and text, the first
    (or last) in the table stays. Other columns are ignored, so their names do
    not matter. An empty table gives an empty result.
    """
    if keep not in ("smallest", "largest"):
        raise ValueError(f"keep must be 'smallest' or 'largest', not {keep!r}")
    best = F.min if keep == "smallest" else F.max
    text = F.coalesce(F.col(f"`{text_col}`"), F.lit(""))
    digests = (
        numbered(rows.select(F.col(f"`{id_col}`").alias("id"), text.alias("text")))
        .select(
            "id",
            ROW,
            F.sha2("text", 256).alias("sha256"),
            F.xxhash64("text").alias("check"),
            F.octet_length("text").alias("n_bytes"),
            F.pmod(F.xxhash64(ROW), F.lit(runs)).cast("int").alias("run"),
        )
    )
    # A NULL identifier must lose against any other in both directions.
    present = F.col("id").isNull() if keep == "smallest" else F.col("id").isNotNull()
    first = digests.groupBy(*DIGEST, "run").agg(
        best(F.struct(present.alias("rank"), "id", ROW)).alias("best"), F.count("*").alias("group_size")
    )
    merged, left = first, runs
    while left > 1:
        left = -(-left // fan_in)
        merged = (
            merged.withColumn("run", F.floor(F.col("run") / fan_in).cast("int"))
            .groupBy(*DIGEST, "run")
            .agg(best("best").alias("best"), F.sum("group_size").alias("group_size"))
        )
    # Only texts that several rows hold are sent back, the way they came: first to
    # the runs that hold them, then to the rows of each run.
    shared = merged.where("group_size > 1").drop("run")
    by_run = first.select(*DIGEST, "run").join(shared, DIGEST)
    return digests.join(by_run, [*DIGEST, "run"], "left").select(
        "id",
        F.when(F.col("best").isNull(), F.col("id")).otherwise(F.col("best.id")).alias("keep_id"),
        F.coalesce("group_size", F.lit(1)).cast("long").alias("group_size"),
        (F.col("best").isNull() | (F.col(f"best.{ROW}") == F.col(ROW))).alias("kept"),
        "sha256",
        ROW,
    )


def drop_exact_duplicates(
    rows: DataFrame, id_col: str = "doc_id", text_col: str = "text", keep: str = "smallest"
) -> DataFrame:
    """The rows of a stored table with one left of every group of identical texts."""
    return without(rows, exact_duplicates(rows, id_col, text_col, keep).where("not kept"))
