"""Row numbers and decisions stay the same when the cluster changes between two jobs."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from refusalscope.llm.decontamination import drop_contaminated
from refusalscope.llm.exact import drop_exact_duplicates
from refusalscope.llm.rows import ROW, numbered, without
from refusalscope.llm.simhash import drop_near_duplicates

#: How Spark cuts the same files into tasks on a small and on a large cluster.
SMALL = {"spark.sql.leafNodeDefaultParallelism": "2", "spark.sql.files.openCostInBytes": "16"}
LARGE = {"spark.sql.leafNodeDefaultParallelism": "13", "spark.sql.files.openCostInBytes": "16"}


@pytest.fixture()
def resized(spark):
    """Switch between the sizes; the session is as before afterwards."""

    def switch(size):
        for key, value in size.items():
            spark.conf.set(key, value)

    yield switch
    for key in SMALL:
        spark.conf.unset(key)


@pytest.fixture()
def texts(spark, scratch_dir):
    """200 rows in files of several sizes; each text is held twice."""
    rows = spark.range(200).select(
        F.col("id").alias("doc_id"), F.concat_ws(" ", *[F.sha2((F.col("id") % 100 * 31 + k).cast("string"), 256) for k in range(9)]).alias("text")
    )
    rows.repartition(5, "doc_id").write.option("parquet.block.size", "2048").parquet(f"{scratch_dir}/a b.parquet")
    return spark.read.parquet(f"{scratch_dir}/a b.parquet")


def test_numbers_do_not_depend_on_the_tasks(texts, resized):
    resized(SMALL)
    before = {r.doc_id: r[ROW] for r in numbered(texts).select("doc_id", ROW).collect()}
    few = texts.select("*").rdd.getNumPartitions()
    resized(LARGE)
    assert texts.select("*").rdd.getNumPartitions() > few
    after = {r.doc_id: r[ROW] for r in numbered(texts.select("doc_id")).collect()}
    assert before == after and len(set(before.values())) == 200


@pytest.mark.parametrize("drop", [drop_exact_duplicates, drop_near_duplicates])
def test_one_copy_stays_when_the_cluster_grows(texts, resized, drop, monkeypatch):
    module = __import__(drop.__module__, fromlist=["without"])

    def grown(rows, dropped):
        found = dropped.select(ROW).collect()
        resized(LARGE)
        return without(rows, rows.sparkSession.createDataFrame(found, f"{ROW} long"))

    monkeypatch.setattr(module, "without", grown)
    resized(SMALL)
    left = [r.text for r in drop(texts).collect()]
    assert len(left) == 100 and len(set(left)) == 100


def test_leaks_go_when_the_cluster_grows(spark, texts, resized, monkeypatch):
    import refusalscope.llm.decontamination as module

    def grown(rows, dropped):
        found = dropped.select(ROW).collect()
        resized(LARGE)
        return without(rows, spark.createDataFrame(found, f"{ROW} long"))

    monkeypatch.setattr(module, "without", grown)
    resized(SMALL)
    items = texts.where("doc_id < 10").select(F.col("doc_id").alias("item_id"), "text")
    left = sorted(r.doc_id for r in drop_contaminated(texts, items).collect())
    assert left == [i for i in range(200) if i % 100 >= 10]


def test_rows_of_no_table_are_refused(spark):
    with pytest.raises(ValueError, match="stored table"):
        numbered(spark.range(3))
