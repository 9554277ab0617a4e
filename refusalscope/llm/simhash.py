"""Near duplicates by SimHash, found with a hierarchical index in Gray order.

A document's fingerprint has 64 bits, each the majority vote of its shingles'
hashes. Documents whose fingerprints differ in few bits are near duplicates.

The distinct fingerprints are dealt to the tasks by their parts: cut into
``max_distance + 2`` blocks, two fingerprints within ``max_distance`` agree in
at least two blocks, so every pair of blocks makes one table keyed by those
bits. Fingerprints that share a key are sorted by their rank in Gray code, which
puts similar ones side by side, and every 16 neighbours become a node that holds
the bits all of them share. Nodes are grouped the same way up to one root. A
search adds up differing bits from the root down, tests at each node only the
bits that its parents left open, and drops a node with all below it once the sum
exceeds the limit.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from refusalscope.llm.components import connected_components
from refusalscope.llm.rows import ROW, numbered, stored, whole_groups, without

FAN_OUT = 16
#: Pairs of fingerprint and node that a search holds at once.
FRONTIER = 1 << 21
#: Shingles hashed at once, so that memory does not follow the text's length.
BLOCK = 1 << 16


def fingerprint(text: str | None, words: int, seed: int = 42) -> int:
    """The SimHash of a text's word shingles; 0 for a text without words."""
    tokens = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not tokens:
        return 0
    joined = b" ".join(tokens)
    ends = np.cumsum(np.fromiter(map(len, tokens), np.int64, len(tokens)) + 1) - 1
    starts = np.concatenate(([0], ends[:-1] + 1))
    size = min(words, len(tokens))
    n = len(tokens) - size + 1
    digest, votes = xxhash.xxh64_intdigest, np.zeros(64, np.int64)
    for at in range(0, n, BLOCK):
        upto = min(n, at + BLOCK)
        spans = zip(starts[at:upto].tolist(), ends[at + size - 1 : upto + size - 1].tolist())
        hashes = np.fromiter((digest(joined[s:e], seed) for s, e in spans), ">u8", upto - at)
        votes += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1).sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(votes * 2 > n).tobytes(), "big")


def fingerprints(rows: DataFrame, id_col: str, text_col: str, words: int) -> DataFrame:
    """``id``, the row's number and its ``code`` (the fingerprint as a signed 64-bit number)."""

    def of_batches(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            codes = np.array([fingerprint(t, words) for t in batch.pop("text")], np.uint64)
            yield batch.assign(code=codes.view(np.int64))

    source = numbered(rows.select(F.col(f"`{id_col}`").alias("id"), F.col(f"`{text_col}`").alias("text")))
    kind = source.schema["id"].dataType.simpleString()
    return source.select("id", ROW, "text").mapInPandas(of_batches, f"id {kind}, {ROW} long, code long")


def gray_rank(codes: np.ndarray) -> np.ndarray:
    """The position of each code in the Gray sequence, in which neighbours differ in one bit."""
    rank = codes.copy()
    for shift in (1, 2, 4, 8, 16, 32):
        rank ^= rank >> np.uint64(shift)
    return rank


def _find(root: np.ndarray, nodes: np.ndarray) -> np.ndarray:
    found = root[nodes]
    while not np.array_equal(onward := root[found], found):
        found = onward
    return found


def _unite(root: np.ndarray, a: np.ndarray, b: np.ndarray) -> None:
    while True:
        a, b = _find(root, a), _find(root, b)
        apart = a != b
        if not apart.any():
            return
        a, b = a[apart], b[apart]
        np.minimum.at(root, np.maximum(a, b), np.minimum(a, b))


def _levels(codes: np.ndarray, group: np.ndarray) -> list[tuple]:
    """The index from its leaves up: per level the nodes' patterns, shared bits, first child and number of children."""
    ones, shared = codes, np.full(len(codes), ~np.uint64(0))
    levels = [(codes, shared, None, None)]
    while len(group) > 1 and (group[1:] == group[:-1]).any():
        first_of_group = np.concatenate(([True], group[1:] != group[:-1]))
        place = np.arange(len(group)) - np.maximum.accumulate(np.where(first_of_group, np.arange(len(group)), 0))
        first = np.flatnonzero(place % FAN_OUT == 0)
        both, either = np.bitwise_and.reduceat(ones, first), np.bitwise_or.reduceat(ones, first)
        shared = np.bitwise_and.reduceat(shared, first) & ~(both ^ either)
        ones, group = both, group[first]
        levels.append((ones, shared, first, np.diff(np.append(first, len(levels[-1][0])))))
    return levels


def linked_codes(codes: np.ndarray, group: np.ndarray, max_distance: int) -> tuple[np.ndarray, np.ndarray]:
    """Links that connect all codes of a group within ``max_distance`` of each other.

    Returns the codes that are linked and, for each, the representative of its
    cluster, so a cluster of n codes gives n - 1 links and not all its pairs.
    """
    order = np.lexsort((gray_rank(codes), group))
    codes, group = codes[order], group[order]
    levels = _levels(codes, group)
    root = np.arange(len(codes))
    sizes = np.unique(group, return_counts=True)[1]
    tops = np.repeat(np.arange(len(sizes)), sizes)
    queries = np.flatnonzero(np.repeat(sizes, sizes) > 1)
    step = max(1, FRONTIER // int(sizes.max(initial=1)))
    for at in range(0, len(queries), step):
        q = queries[at : at + step]
        node, below = tops[q], None
        pattern, shared, _, _ = levels[-1]
        apart = np.bitwise_count((codes[q] ^ pattern[node]) & shared[node]).astype(np.int64)
        for (_, parent_shared, first, count), (pattern, shared, _, _) in zip(levels[:0:-1], levels[-2::-1]):
            near = apart <= max_distance
            q, node, apart = q[near], node[near], apart[near]
            n = count[node]
            below = np.repeat(first[node] - np.concatenate(([0], np.cumsum(n)[:-1])), n) + np.arange(n.sum())
            q, apart, open_bits = np.repeat(q, n), np.repeat(apart, n), np.repeat(~parent_shared[node], n)
            apart = apart + np.bitwise_count((codes[q] ^ pattern[below]) & shared[below] & open_bits)
            node = below
        near = (apart <= max_distance) & (node > q)
        _unite(root, q[near], node[near])
    root = _find(root, root)
    linked = np.flatnonzero(root != np.arange(len(root)))
    return codes[linked], codes[root[linked]]


def _links(keyed: DataFrame, max_distance: int) -> DataFrame:
    """Links between the codes of each key; ``keyed`` is dealt and sorted by key."""

    def search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in whole_groups(batches, ["place", "bits"]):
            keys = rows[["place", "bits"]].to_numpy()
            group = np.concatenate(([0], np.cumsum((keys[1:] != keys[:-1]).any(axis=1))))
            a, b = linked_codes(rows["code"].to_numpy().view(np.uint64), group, max_distance)
            yield pd.DataFrame({"a": a.view(np.int64), "b": b.view(np.int64)})

    return keyed.mapInPandas(search, "a long, b long")


def near_duplicates(
    rows: DataFrame, id_col: str = "doc_id", text_col: str = "text", words: int = 5, max_distance: int = 3
) -> DataFrame:
    """The group of near duplicates that each row belongs to.

    Returns one row per input row: ``id``, its number ``__row``, ``code`` and
    ``component_id``, the smallest identifier that links of at most
    ``max_distance`` differing bits reach.

    A NULL text counts as empty. Texts without words have fingerprint zero and
    are linked like any other. Rows that repeat each other share a group. A
    group whose identifiers are all NULL has a NULL ``component_id``. Other
    columns are ignored.
    """
    codes = stored(fingerprints(rows, id_col, text_col, words), "fingerprints")
    distinct = codes.groupBy("code").agg(F.min("id").alias("first_id"))
    count = max_distance + 2
    edges = [round(64 * i / count) for i in range(count + 1)]
    masks = [((1 << (edges[i + 1] - edges[i])) - 1) << edges[i] for i in range(count)]
    pairs = [masks[i] | masks[j] for i, j in combinations(range(count), 2)]
    signed = [m - (1 << 64) if m >> 63 else m for m in pairs]
    keyed = distinct.select(
        "code",
        F.posexplode(F.array(*[F.col("code").bitwiseAND(F.lit(m).cast("long")) for m in signed])).alias("place", "bits"),
    )
    roots = connected_components(_links(keyed.repartition("place", "bits").sortWithinPartitions("place", "bits"), max_distance))
    of_code = distinct.join(roots.withColumnRenamed("node", "code"), "code", "left").withColumn("root", F.coalesce("root", "code"))
    smallest = of_code.groupBy("root").agg(F.min("first_id").alias("component_id"))
    return codes.join(of_code.join(smallest, "root").select("code", "component_id"), "code").select(
        "id", ROW, "code", "component_id"
    )


def drop_near_duplicates(
    rows: DataFrame, id_col: str = "doc_id", text_col: str = "text", words: int = 5, max_distance: int = 3
) -> DataFrame:
    """The rows of a stored table with one left of every group of near duplicates.

    The row with the smallest identifier stays; if it is repeated, the first.
    """
    groups = near_duplicates(rows, id_col, text_col, words, max_distance)
    first = groups.where(F.col("id").eqNullSafe(F.col("component_id"))).groupBy("component_id").agg(F.min(ROW).alias(ROW))
    return without(rows, groups.join(first, ROW, "left_anti"))
