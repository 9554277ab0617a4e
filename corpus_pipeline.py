"""Cleaning and mixing of a text corpus in five stages.

``run`` takes the ``documents`` of a data folder through ``STAGES`` in order.
Each stage gets all rows that the one before kept, as a stored table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from refusalscope.llm.decontamination import drop_contaminated
from refusalscope.llm.exact import drop_exact_duplicates
from refusalscope.llm.jobs import TOXIC_SCORE, toxicity_model
from refusalscope.llm.mixing import mix
from refusalscope.llm.rows import ROW, numbered, stored
from refusalscope.llm.simhash import drop_near_duplicates
from refusalscope.sources.tables import read_table


def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Leave out the documents that the toxicity model rejects."""
    model = toxicity_model(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels"))
    return model.score(docs, name="__toxicity").where(F.col("__toxicity") < TOXIC_SCORE).drop("__toxicity")


def drop_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each group of identical texts, the one with the largest id."""
    return drop_exact_duplicates(docs, keep="largest")


def drop_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each group whose SimHash fingerprints are within four bits."""
    return drop_near_duplicates(docs, words=4, max_distance=4)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Leave out the documents that contain a benchmark item."""
    return drop_contaminated(docs, read_table(spark, data_dir, "benchmark"))


def mix_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Add to every document how many of its words the training mix takes, repeats counted.

    Columns ``n_words``, ``target`` (of its source) and ``taken`` are added, or replaced.
    """
    taken = mix(docs).select(ROW, F.col("size").alias("n_words"), "target", "taken")
    return numbered(docs.drop("n_words", "target", "taken")).join(taken, ROW).drop(ROW)


STAGES = [
    ("toxicity", drop_toxic),
    ("exact dedup", drop_copies),
    ("SimHash near-dedup", drop_near_copies),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("mixing sources", mix_sources),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The mixed corpus: every document that passed, with the words taken from it."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.lower().replace(" ", "-"))
    return docs
