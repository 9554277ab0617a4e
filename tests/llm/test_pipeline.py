"""The five stages on a small made-up corpus, and every operator on empty tables."""

from __future__ import annotations

import random

import pytest

import corpus_pipeline
from refusalscope.llm import jobs

DOCUMENTS = "doc_id long, text string, lang string, source string, n_chars long"


@pytest.fixture(scope="module")
def corpus():
    """Clean texts, and for each kind of fault a few documents; the insults are made up."""
    rng = random.Random(11)
    syllables = [a + b for a in "bdfgklmnprst" for b in "aeiou"]
    words = ["".join(rng.choice(syllables) for _ in range(rng.randint(1, 3))) for _ in range(3000)]

    def text(n=150):
        return " ".join(rng.choice(words) for _ in range(n))

    rows, kinds = [], {}

    def add(kind, body):
        kinds[len(rows)] = kind
        rows.append((len(rows), body, "xx", rng.choice(["a", "b", None]), len(body or "")))

    items = [(i, text(40)) for i in range(5)]
    for _ in range(200):
        add("clean", text())
    for _ in range(80):
        body = text().split()
        body[rng.randrange(150)] = rng.choice(["zorwick", "zorwicks", "quambler"])
        add("toxic", " ".join(body))
    for i in range(10):
        add("copy", rows[i][1])
        add("near", rows[i + 20][1] + " " + text(1))
        add("leak", text(60) + " " + items[i % 5][1] + " " + text(60))
    add("empty", None)
    labels = [(i, 1, int(kind == "toxic")) for i, kind in kinds.items()]
    return rows, kinds, labels, items


def save(spark, folder, rows, labels, items):
    spark.createDataFrame(rows, DOCUMENTS).coalesce(2).write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    spark.createDataFrame(items, "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")
    spark.createDataFrame([], "page_id long, url string, html string").write.parquet(f"{folder}/pages.parquet")


def test_each_stage_removes_its_faults_and_keeps_the_rest(spark, scratch_dir, corpus):
    rows, kinds, labels, items = corpus
    save(spark, scratch_dir, rows, labels, items)
    mixed = {r.doc_id: r for r in corpus_pipeline.run(spark, scratch_dir).collect()}
    left = [kinds[i] for i in mixed]
    assert "toxic" not in left and "leak" not in left
    # Of two copies the later one stays, of near copies the earlier.
    assert set(mixed) & set(range(10)) == set() and left.count("copy") == 10
    assert left.count("near") <= 2 and left.count("clean") >= 188 and left.count("empty") == 1
    assert sum(r.taken for r in mixed.values()) == pytest.approx(1.5 * sum(r.n_words for r in mixed.values()), abs=3)


def test_stages_keep_the_columns(spark, scratch_dir, corpus):
    rows, _, labels, items = corpus
    save(spark, scratch_dir, [*rows[:30], rows[0], (None, None, None, None, None)], labels, items)
    docs = spark.read.parquet(f"{scratch_dir}/documents.parquet")
    for _, stage in corpus_pipeline.STAGES[:-1]:
        assert stage(spark, docs, scratch_dir).schema == docs.schema


def test_empty_tables_give_empty_results(spark, scratch_dir):
    save(spark, scratch_dir, [], [], [])
    for job in (
        jobs.page_main_text, jobs.page_url_verdicts, jobs.page_archive_records, jobs.document_toxicity, jobs.document_mix,
        jobs.document_simhash_groups, jobs.document_exact_duplicates, jobs.document_repeated_passages, jobs.benchmark_leaks,
        corpus_pipeline.run,
    ):
        assert job(spark, scratch_dir).count() == 0
