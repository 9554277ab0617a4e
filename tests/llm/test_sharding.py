"""Shards by a weighted hash tree."""

from __future__ import annotations

import zlib
from collections import Counter

import pytest
from pyspark.sql import functions as F

import refusalscope.llm.sharding as sharding
from refusalscope.llm.sharding import Shard, even_layout, extended, in_shards, shard_of


def placed(spark, layout, n=20_000):
    return [r.s for r in spark.range(n).select(shard_of(F.col("id"), layout).alias("s"), "id").orderBy("id").collect()]


def test_keys_follow_the_weights(spark):
    layout = [Shard(0, "a", "x", 1.0), Shard(1, "a", "x", 3.0), Shard(2, "a", "y", 2.0), Shard(3, "b", "z", 2.0), Shard(4, "b", "z", 0.0)]
    found = Counter(placed(spark, layout))
    assert found[4] == 0
    assert all(abs(found[s.shard] - 20_000 * s.weight / 8) < 400 for s in layout)


@pytest.mark.parametrize("where", [("region0", "rack0"), ("region1", "new rack"), ("new region", "new rack")])
def test_a_new_shard_takes_keys_only_into_itself(spark, where):
    layout = even_layout(8)
    larger = extended(layout, *where)
    moved = Counter((a, b) for a, b in zip(placed(spark, layout), placed(spark, larger)) if a != b)
    assert {b for _, b in moved} == {8} and {a for a, _ in moved} == set(range(8))
    assert abs(sum(moved.values()) - 20_000 / 9) < 250
    # A second one leaves the first extension in place too.
    again = [(a, b) for a, b in zip(placed(spark, larger), placed(spark, extended(larger, *where))) if a != b]
    assert {b for _, b in again} == {9}


def test_a_new_weight_moves_keys_only_in_changed_subtrees(spark):
    layout = even_layout(8)
    heavier = [s._replace(weight=2.0) if s.shard == 5 else s for s in layout]
    moved = [(a, b) for a, b in zip(placed(spark, layout), placed(spark, heavier)) if a != b]
    # Shard 5 stands in rack2 (4 and 5) of region1 (4 to 7): nothing enters region0.
    assert moved and all(b >= 4 for _, b in moved)
    # Within region1 keys leave rack3 only for rack2.
    assert all(b in (4, 5) for a, b in moved if a >= 4)


@pytest.mark.parametrize("layout", [[], [Shard(0, weight=0.0)], [Shard(0), Shard(0, "b")], [Shard(0), Shard(1, weight=-1.0)]])
def test_impossible_layouts_are_refused(layout):
    with pytest.raises(ValueError):
        shard_of(F.lit(1), layout)


def test_slots_have_no_gaps(table, monkeypatch):
    monkeypatch.setattr(sharding, "PIECE", 16)
    texts = [None, "", "é" * 1000, "a"] * 50
    rows = [(i // 2, t, "x", 7, 7) for i, t in enumerate(texts)] + [(None, "a", "x", 7, 7)] * 40
    source = table(rows, "doc_id long, text string, shard string, piece int, slot int")
    layout = even_layout(3)
    got = in_shards(source, layout, extended(layout, "r", "r")).collect()
    slots = {s: sorted(r.slot for r in got if r.shard == s) for s in range(3)}
    assert sum(map(len, slots.values())) == len(rows) and all(v == list(range(len(v))) for v in slots.values())
    want = Counter((i, len((t or "").encode()) + 1, zlib.crc32((t or "").encode())) for i, t, *_ in rows)
    assert Counter((r.id, r.size, r.text_crc32) for r in got) == want
    assert all(r.grown_shard in (r.shard, 3) for r in got)
    assert len({r.shard for r in got if r.id is None}) == 1
    assert in_shards(source.limit(0), layout).count() == 0
