"""Jobs over a folder of tables: each applies one operator to a whole table."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from refusalscope.llm.decontamination import contained_items
from refusalscope.llm.exact import exact_duplicates
from refusalscope.llm.html_text import html_main_text
from refusalscope.llm.mixing import mix
from refusalscope.llm.phrases import collocations
from refusalscope.llm.repeats import remove_repeats
from refusalscope.llm.sharding import even_layout, extended, in_shards
from refusalscope.llm.simhash import near_duplicates
from refusalscope.llm.toxicity import ToxicityModel, fit_toxicity
from refusalscope.llm.urls import judge_urls
from refusalscope.llm.warc import read_archives, write_archives
from refusalscope.llm.whitening import fit_whitening
from refusalscope.sources.tables import read_table
from refusalscope.sources.workspace import fresh_dir

#: Documents from this score on are toxic.
TOXIC_SCORE = 0.3

#: Host, path and verdict of the site rules.
SITE_RULES = [
    ("net", "/", "block"),
    ("example.net", "/en/", "allow"),
    ("example.com", "/de/", "block"),
    ("org", "/fr/", "allow"),
]


def page_url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which pages the site rules block, and the rule that decides."""
    rules = spark.createDataFrame(SITE_RULES, "host string, path string, verdict string")
    judged = judge_urls(read_table(spark, data_dir, "pages").select("page_id", "url"), rules)
    return judged.select("page.page_id", "host", "path", "rule", "verdict")


def document_exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every document, the identical text that stays: the one with the largest ``doc_id``."""
    groups = exact_duplicates(read_table(spark, data_dir, "documents"), keep="largest")
    return groups.select(
        F.col("id").alias("doc_id"), "keep_id", "group_size", "kept", F.col("sha256").alias("text_sha256")
    )


def document_simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint of every document and the group of near duplicates it belongs to."""
    groups = near_duplicates(read_table(spark, data_dir, "documents"), words=4, max_distance=4)
    code = F.lower(F.lpad(F.hex("code"), 16, "0"))
    return groups.select(F.col("id").alias("doc_id"), code.alias("fingerprint"), "component_id")


def document_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words that a mix of one and a half times the corpus takes from each document."""
    return mix(read_table(spark, data_dir, "documents")).select(
        F.col("id").alias("doc_id"), "size", "source_size", "target", "taken"
    )


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents that hold at least four fifths of a benchmark item's five-word shingles."""
    pairs = contained_items(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))
    return pairs.select(F.col("id").alias("doc_id"), "item_id", "n_shingles", "n_found", "containment")


def page_main_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of every page and its length in characters."""
    pages = read_table(spark, data_dir, "pages")
    return pages.select("page_id", "url", html_main_text(F.col("html")).alias("text")).withColumn("n_chars", F.length("text"))


def in_test_fold(doc_id: Column) -> Column:
    """Documents whose labels are kept for testing: a quarter, by the checksum of their id."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % 4 == 2, F.lit(False))


def toxicity_model(documents: DataFrame, labels: DataFrame) -> ToxicityModel:
    """A model fitted on the labelled documents outside the test fold."""
    known = labels.where(~in_test_fold(F.col("doc_id"))).select("doc_id", "toxic")
    return fit_toxicity(documents.select("doc_id", "text").join(known, "doc_id"))


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity score of every document, and whether its label was kept for testing."""
    documents = read_table(spark, data_dir, "documents")
    model = toxicity_model(documents, read_table(spark, data_dir, "labels"))
    return model.score(documents.select("doc_id", "text")).select(
        "doc_id",
        in_test_fold(F.col("doc_id")).alias("held_out"),
        "score",
        (F.col("score") >= TOXIC_SCORE).cast("int").alias("predicted"),
    )


def document_repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of every document without the 200-byte passages that occur more than once."""
    cut = remove_repeats(read_table(spark, data_dir, "documents"), length=200, keep_first=False)
    return cut.select(
        F.col("id").alias("doc_id"), "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256")
    )


def page_archive_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive all pages as WARC files, then read the archives back, one row per page."""
    folder = fresh_dir(spark, "warc")
    write_archives(read_table(spark, data_dir, "pages"), folder)
    records = read_archives(spark, folder, with_payload=False)
    message = F.concat(F.lit("damage in a new archive: "), F.col("damage"), F.lit(" in "), F.col("path"))
    records = records.where(F.when(F.col("damage").isNull(), True).otherwise(F.raise_error(message).cast("boolean")))

    def page(urn: str) -> Column:
        return F.regexp_extract(urn, "^<urn:page:(.*)>$", 1).try_cast("long")

    return records.select(
        page("record_id").alias("page_id"), "payload_bytes", "payload_digest", "record_type", page("refers_to").alias("refers_to")
    )


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """The shard of every document among eight, and where it goes once a ninth is added."""
    layout = even_layout(8)
    placed = in_shards(read_table(spark, data_dir, "documents"), layout, extended(layout, "region2", "rack4"))
    return placed.select(
        F.col("id").alias("doc_id"), "size", "text_crc32", F.lit("key").alias("law"), "shard", "slot", "grown_shard"
    )


def document_phrases(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 2,000 phrases of two or three words of each language whose words belong together most."""
    return collocations(read_table(spark, data_dir, "documents"), max_words=3, min_count=10, absorbed_percent=50, top=2000)


def whitened_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every embedding in terms of the 16 strongest components, one row per component."""
    embeddings = read_table(spark, data_dir, "embeddings")
    model = fit_whitening(embeddings, components=16, scale=64)
    shares = F.array(*[F.lit(float(share)) for share in model.explained]).cast("array<double>")
    each = model.apply(embeddings).select("id", "deviation", F.posexplode("whitened").alias("at", "whitened"))
    return each.select(
        F.col("id").alias("vec_id"),
        (F.col("at") + 1).alias("component"),
        F.lit(model.n).cast("long").alias("n"),
        "deviation",
        "whitened",
        F.get(shares, F.col("at")).alias("explained"),
        F.lit(model.identity_error).alias("identity_error"),
    )
