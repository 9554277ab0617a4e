"""Passages that repeat within a corpus, removed to the byte.

A passage repeats if ``length`` bytes in a row also start somewhere else, in
another text or the same. Suffix order tells: of all suffixes sorted by their
bytes, the previous and the next one at a smaller position hold a suffix's longest
earlier match, its *longest previous factor*. Where that is ``length`` or more, the
passage is a later copy.

Sorting every suffix of a corpus would move each byte hundreds of times. Instead
each stretch of ``length`` bytes has an *anchor*: of the shorter strings inside
it, the one with the smallest hash. Equal stretches have equal anchors, so only
suffixes with the same anchor need sorting together, and neighbouring stretches
mostly share theirs. Such a run of stretches is one row, of which Spark sees hashes:

1. Runs whose bytes occur elsewhere in the same way repeat as a whole. That
   settles all but the edges of copied passages.
2. Of the others, only runs whose anchor also occurs among different bytes can
   still hold a repeated stretch. One run of each kind is opened, and its
   suffixes are sorted with those that share most of their bytes.
3. An anchor that occurs among very many different bytes, as in a notice that
   stands in countless texts, would make too large a group to compare in one
   place. Its runs are cut into ever smaller pieces instead, which Spark counts.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from refusalscope.llm.rows import ROW, numbered, stored, whole_groups
from refusalscope.llm.textbytes import BLOCK_BYTES, StretchHashes, joined

#: Anchors are a quarter as long as the stretches they stand for.
ANCHOR_SHARE = 4
#: Stretches around an anchor are compared in so many parts, by how far they reach to its left.
SIDES = 4
#: Stretches in a piece of a very common run, round by round.
PIECES = (32, 8, 1)
#: Parts of opened runs that a task hands on at once.
OPENED_ROWS = 4096


def _sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    covered = 1
    while 2 * covered <= width:
        values = np.minimum(values[: len(values) - covered], values[covered:])
        covered *= 2
    rest = width - covered
    return np.minimum(values[: len(values) - rest], values[rest:]) if rest else values


def _cut(data: bytes, length: int) -> Iterator[tuple[int, bytes]]:
    """A text in pieces that overlap by ``length`` - 1 bytes, with the offset of each."""
    step = BLOCK_BYTES - length
    for at in range(0, max(1, len(data) - length + 1), step):
        yield at, data[at : at + step + length - 1]


def anchored_runs(texts: list[bytes], length: int) -> Iterator[pd.DataFrame]:
    """Runs of stretches with a common anchor.

    ``text`` is the number of the text, ``at`` where the first stretch starts,
    ``n`` how many stretches follow each other, ``lead`` how far the anchor is from
    ``at``, ``anchor`` the anchor's hash and ``content`` the hash of all bytes that
    the stretches cover.
    """
    size = max(1, length // ANCHOR_SHARE)
    parts = [(i, at, piece) for i, data in enumerate(texts) if len(data) >= length for at, piece in _cut(data, length)]
    text, offset = (np.array([p[k] for p in parts], np.int64) for k in (0, 1))
    for labels, offsets, data in joined((k, p[2]) for k, p in enumerate(parts)):
        hashes = StretchHashes(data, seed=1)
        grams = hashes.every(size)
        # The smallest hash wins, the leftmost of equal ones.
        place = np.uint64((1 << 20) - 1)
        ranked = (grams & ~place) | np.arange(len(grams), dtype=np.uint64)
        anchor = (_sliding_minimum(ranked, length - size + 1) & place).astype(np.int64)
        part = np.repeat(np.arange(len(labels)), np.diff(offsets))
        n = len(anchor)
        whole = part[:n] == part[length - 1 :]
        first = np.flatnonzero(whole & np.concatenate(([True], (anchor[1:] != anchor[:-1]) | ~whole[:-1])))
        ends = np.flatnonzero(whole & np.concatenate(((anchor[1:] != anchor[:-1]) | ~whole[1:], [True]))) + 1
        label = labels[part[first]]
        yield pd.DataFrame(
            {
                "text": text[label],
                "at": offset[label] + first - offsets[part[first]],
                "n": ends - first,
                "lead": anchor[first] - first,
                "anchor": grams[anchor[first]].view(np.int64),
                "content": hashes(first, ends + length - 1).view(np.int64),
            }
        )


def _opened(text: bytes, runs: list, length: int) -> Iterator[tuple]:
    """The runs of one text, cut by how far their stretches reach to the left of the anchor.

    Yields the bytes that all stretches of a part could share, then the part's
    place, size and bytes. Equal stretches come with equal shared bytes.
    """
    size = max(1, length // ANCHOR_SHARE)
    width = -(-(length - size + 1) // SIDES)
    for run in runs:
        anchor, start, end = run["at"] + run["lead"], run["at"], run["at"] + run["n"]
        while start < end:
            latest = anchor - (anchor - start) // width * width  # the last start in this part
            stop = min(end, latest + 1)
            shared = text[latest : latest - width + 1 + length]
            yield int.from_bytes(hashlib.blake2b(shared, digest_size=8).digest(), "big", signed=True), start, stop - start, text[start : stop - 1 + length]
            start = stop


def previous_factors(positions: np.ndarray, common: np.ndarray) -> np.ndarray:
    """For each suffix, how long it matches one at an earlier position.

    ``positions`` are those of the suffixes in suffix order, and ``common`` is how
    many bytes each shares with the one before it. Positions leave the order from
    the last to the first. What then stands on both sides of one are the previous
    and the next smaller position, which hold its longest earlier match.
    """
    n = len(positions)
    before, after = list(range(-1, n - 1)), list(range(1, n + 1))
    shared, factors = [*common.tolist(), 0], [0] * n
    if n:
        shared[0] = 0
    for place in np.argsort(positions)[::-1].tolist():
        smaller, following = before[place], after[place]
        factors[place] = max(shared[place], shared[following])
        shared[following] = min(shared[place], shared[following])
        if smaller >= 0:
            after[smaller] = following
        if following < n:
            before[following] = smaller
    return np.array(factors, np.int64)


def _repeated_stretches(group: pd.DataFrame, length: int, keep_first: bool) -> pd.DataFrame:
    """The stretches of opened runs that occur elsewhere in their group, as (row, at, end).

    With ``keep_first`` only those that occur earlier. Suffixes are sorted, and their
    factors measured, by their first ``length`` bytes.
    """
    owner = np.repeat(np.arange(len(group)), group["n"])
    first = np.concatenate(([0], np.cumsum(group["n"])[:-1]))
    row, at = group[ROW].to_numpy()[owner], group["at"].to_numpy()[owner] + np.arange(len(owner)) - first[owner]
    # A view of every suffix; all are equally long, so the zeros that NumPy leaves out at the end don't matter.
    suffixes = np.concatenate(
        [np.ndarray(n, f"S{length}", data, strides=(1,)) for n, data in zip(group["n"].tolist(), group["bytes"])] or [np.zeros(0, "S1")]
    )
    order = np.argsort(suffixes, kind="stable")
    same = suffixes[order][1:] == suffixes[order][:-1]
    # Without such a neighbour a suffix has no factor of the wanted length.
    matched = np.concatenate((same, [False])) | np.concatenate(([False], same)) if len(order) else np.zeros(0, bool)
    order, common = order[matched], np.where(np.concatenate(([False], same))[matched], length, 0) if len(order) else order
    position = np.empty(len(order), np.int64)
    position[np.lexsort((at[order], row[order]))] = np.arange(len(order))
    factors = previous_factors(position, common)
    if not keep_first:
        factors = np.maximum(factors, previous_factors(-position, common))
    hit = np.sort(order[factors >= length])
    if not len(hit):
        return pd.DataFrame([], columns=[ROW, "at", "end"])
    # Neighbouring stretches of a run make one span.
    begins = np.concatenate(([True], (np.diff(hit) != 1) | (owner[hit][1:] != owner[hit][:-1])))
    ends = np.concatenate((begins[1:], [True]))
    return pd.DataFrame({ROW: row[hit[begins]], "at": at[hit[begins]], "end": at[hit[ends]] + length})


def _copies(rows: DataFrame, kinds: DataFrame, keys: list[str], keep_first: bool) -> DataFrame:
    """The rows whose kind occurs more than once, without the first of each if that is to stay."""
    copied = rows.join(kinds.where("copies > 1"), keys)
    if keep_first:
        copied = copied.where((F.col(ROW) != F.col(f"first.{ROW}")) | (F.col("at") != F.col("first.at")))
    return copied


def _pieces(runs: DataFrame, width: int, length: int) -> DataFrame:
    """Runs cut at every ``width``-th place left of the anchor, so that equal stretches are in like pieces.

    ``shared`` is a hash of the bytes that all stretches of such a piece have in common.
    """
    last = F.col("lead") - F.col("n") + 1
    lead = F.least("lead", (F.col("piece") + 1) * width - 1)
    n = lead - F.greatest(last, F.col("piece") * width) + 1
    return (
        runs.withColumn("piece", F.explode(F.sequence(F.floor(last / width), F.floor(F.col("lead") / width))))
        .select(
            ROW,
            "piece",
            (F.col("at") + F.col("lead") - lead).cast("int").alias("at"),
            n.cast("int").alias("n"),
            lead.cast("int").alias("lead"),
            F.substring("bytes", (F.col("lead") - lead + 1).cast("int"), (n - 1 + length).cast("int")).alias("bytes"),
        )
        .withColumn(
            "shared",
            F.xxhash64(F.substring("bytes", (F.col("lead") - F.col("piece") * width + 1).cast("int"), F.lit(length - width + 1))),
        )
        .drop("piece")
    )


def _common_repeats(runs: DataFrame, length: int, keep_first: bool) -> DataFrame:
    """The repeated stretches of runs given with their ``bytes``, as (row, at, end).

    Copies of a piece repeat as a whole. One piece of each kind is cut further if
    pieces of another kind share its middle.
    """
    found = []
    for width in (w for w in PIECES if w < length):
        pieces = stored(_pieces(runs, width, length), "passage-pieces")
        kinds = stored(
            pieces.groupBy("shared", "bytes").agg(
                F.count("*").alias("copies"), F.min(F.struct(ROW, "at", "n", "lead")).alias("first")
            ),
            "piece-kinds",
        )
        found.append(
            _copies(pieces, kinds, ["shared", "bytes"], keep_first).select(
                ROW, "at", (F.col("at") + F.col("n") - 1 + length).alias("end")
            )
        )
        mixed = stored(kinds.groupBy("shared").count().where("count > 1").select("shared"), "mixed-pieces")
        runs = kinds.join(mixed, "shared", "left_semi").select("first.*", "bytes")
    return reduce(DataFrame.unionByName, found)


def cut_spans(text: bytes, spans: list) -> tuple[bytes, int]:
    """The text without the spans, and how many separate stretches that removed."""
    kept, at, cuts = [], 0, 0
    last_end = -1
    for start, end in sorted((s["at"], s["end"]) for s in spans):
        if start > last_end:
            cuts += 1
            kept.append(text[at:start])
        last_end = max(last_end, end)
        at = max(at, end)
    kept.append(text[at:])
    return b"".join(kept), cuts


def remove_repeats(
    rows: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    length: int = 200,
    keep_first: bool = True,
    group_runs: int = 1000,
) -> DataFrame:
    """Every text without the passages of ``length`` bytes or more that repeat.

    With ``keep_first`` the first copy of a passage stays, in the order of the
    table's rows; otherwise every copy goes. Returns one row per input row:
    ``id``, its number ``__row``, ``n_bytes``, ``n_removed``, ``n_spans`` (separate
    removed stretches) and ``kept`` (the remaining UTF-8 bytes, which may begin or
    end inside a character).

    A NULL text counts as empty. Texts shorter than ``length`` stay whole.
    Repeated rows are copies of each other. Other columns are ignored.

    ``group_runs`` bounds what one task compares at once. The stretches of larger
    groups are counted by Spark; the result is the same for any value.
    """
    if length < 8:
        raise ValueError("passages must be at least 8 bytes long")
    source = numbered(rows.select(F.col(f"`{id_col}`").alias("id"), F.coalesce(F.col(f"`{text_col}`"), F.lit("")).cast("binary").alias("text")))
    kind = source.schema["id"].dataType.simpleString()

    def runs_of(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            numbers = batch[ROW].to_numpy()
            for runs in anchored_runs(list(batch["text"]), length):
                yield runs.assign(**{ROW: numbers[runs.pop("text")]})

    runs = source.select(ROW, "text").mapInPandas(runs_of, f"{ROW} long, at int, n int, lead int, anchor long, content long")
    # Counts are stored before they are joined, so that Spark can split the rows of a very common key.
    shared_anchors = stored(runs.groupBy("anchor").count().where("count > 1").select("anchor"), "shared-anchors")
    runs = stored(runs.join(shared_anchors, "anchor", "left_semi"), "anchored-runs")
    contents = stored(
        runs.groupBy("anchor", "content").agg(
            F.count("*").alias("copies"), F.min(F.struct(ROW, "at", "n", "lead")).alias("first")
        ),
        "run-contents",
    )
    copied = _copies(runs, contents, ["anchor", "content"], keep_first).select(
        ROW, "at", (F.col("at") + F.col("n") - 1 + length).alias("end")
    )

    mixed = stored(contents.groupBy("anchor").agg(F.count("*").alias("kinds")).where("kinds > 1"), "mixed-anchors")

    def opened(anchors: DataFrame) -> DataFrame:
        first = contents.join(anchors, "anchor", "left_semi").select("first.*")
        return first.groupBy(ROW).agg(F.collect_list(F.struct("at", "n", "lead")).alias("runs"))

    def open_runs(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        columns = ["shared", "at", "n", "bytes", ROW]
        for batch in batches:
            parts: list[tuple] = []
            for number, text, found in zip(batch[ROW], batch["text"], batch["runs"]):
                parts += [(*part, number) for part in _opened(text, found, length)]
                if len(parts) >= OPENED_ROWS:
                    yield pd.DataFrame(parts, columns=columns)
                    parts = []
            yield pd.DataFrame(parts, columns=columns)

    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for group in whole_groups(batches, ["shared"]):
            yield _repeated_stretches(group, length, keep_first)

    edges = (
        source.join(opened(mixed.where(F.col("kinds") <= group_runs)), ROW)
        .select(ROW, "id", "text", "runs")
        .mapInPandas(open_runs, f"shared long, at int, n int, bytes binary, {ROW} long")
        .repartition("shared")
        .sortWithinPartitions("shared")
        .mapInPandas(compare, f"{ROW} long, at int, end int")
    )

    # Stored, so that Spark knows how few texts they concern before it plans the join with the texts.
    common = stored(opened(mixed.where(F.col("kinds") > group_runs)), "common-runs")

    def with_bytes(run: Column) -> Column:
        return run.withField("bytes", F.substring("text", run["at"] + 1, run["n"] - 1 + length))

    common_runs = source.join(common, ROW).select(ROW, F.inline(F.transform("runs", with_bytes)))
    spans = copied.unionByName(edges).unionByName(_common_repeats(common_runs, length, keep_first)).groupBy(ROW).agg(F.collect_list(F.struct("at", "end")).alias("spans"))

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            done = [cut_spans(t, s if s is not None else []) for t, s in zip(batch["text"], batch.pop("spans"))]
            n_bytes = np.array([len(t) for t in batch.pop("text")], np.int64)
            kept = [k for k, _ in done]
            yield batch.assign(
                n_bytes=n_bytes, n_removed=n_bytes - [len(k) for k in kept], n_spans=[c for _, c in done], kept=kept
            )

    return source.join(spans, ROW, "left").select(ROW, "id", "text", "spans").mapInPandas(
        cut, f"{ROW} long, id {kind}, n_bytes long, n_removed long, n_spans long, kept binary"
    )
