"""Collocations: phrases whose words stand together more often than chance has it.

Each task reads its documents in shards of a bounded size and makes an FM-index of
each shard, over word ids instead of letters and in both directions. A phrase is
an interval of the index. From the interval of the empty phrase, one step finds
every word with its count, and further steps extend all phrases at once to the
right or to the left, up to the wanted length. Spark adds up the shards' counts.

Most phrases are rare, so they are counted twice: first by their hashes alone,
which are small, and then in full where the hash is frequent. The second count is
exact and decides.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from refusalscope.llm.rows import stored
from refusalscope.llm.textbytes import StretchHashes, mixed

#: Bytes in a shard, which bound a task's memory.
SHARD_BYTES = 6 << 20
#: Bits of the filter of frequent hashes: 16 MB, whatever the number of phrases. The
#: more of them are frequent, the more rare ones are counted in full besides.
FILTER_BITS = 1 << 27
#: Parts in which each language is ranked before the last ranking.
RANKED_PARTS = 64

#: Byte to byte: A-Z in lower case, tab to blank, and 255, which no UTF-8 text holds, for . , ; : ! ? and line breaks.
_BYTES = bytes(
    255 if b in b".,;:!?\n\x0b\x0c\r" else 32 if b == 9 else b + 32 if 65 <= b <= 90 else b for b in range(256)
)
#: A word of its own where a piece ends.
_END = b"\xff"


class Phrases(NamedTuple):
    """Phrases of one length as intervals of an index: their words, their places in both directions, their counts."""

    words: np.ndarray
    forward: np.ndarray
    backward: np.ndarray
    count: np.ndarray


class PhraseIndex:
    """FM-index of a sequence of word ids, in both directions, for phrases of up to ``depth`` words.

    Id 0 separates pieces and is part of no phrase. Suffixes are sorted by their
    first ``depth`` words only, which all intervals of such phrases need.
    """

    def __init__(self, ids: np.ndarray, depth: int):
        self.size = len(ids)
        self._forward = self._transform(ids, depth)
        self._backward = self._transform(ids[::-1], depth)

    @staticmethod
    def _transform(ids: np.ndarray, depth: int) -> tuple[np.ndarray, np.ndarray]:
        """The word before each sorted suffix (the transform), and where the suffix that begins with it is sorted."""
        n = len(ids)
        order = np.arange(n)
        bits = max(1, int(ids.max(initial=0)).bit_length())
        at_once = 63 // bits
        # So many words are compared as one number, the last ones first.
        for first in reversed(range(0, depth, at_once)):
            key = np.zeros(n, np.int64)
            for ahead in range(first, min(depth, first + at_once)):
                key = key << bits | np.roll(ids, -ahead)
            order = order[np.argsort(key[order], kind="stable")]
        before = ids[order - 1]
        step = np.empty(n, np.int64)
        step[np.argsort(before, kind="stable")] = np.arange(n)
        return before, step

    def every(self) -> Phrases:
        """The empty phrase, which stands everywhere."""
        zero = np.zeros(1, np.int64)
        return Phrases(np.zeros((1, 0), np.int64), zero, zero, zero + self.size)

    def extended(self, phrases: Phrases, left: bool) -> Phrases:
        """All phrases with one word more on the left, or on the right, that occur."""
        before, step = self._forward if left else self._backward
        here, there = (phrases.forward, phrases.backward) if left else (phrases.backward, phrases.forward)
        owner = np.repeat(np.arange(len(here)), phrases.count)
        offset = np.cumsum(phrases.count) - phrases.count
        at = np.arange(len(owner)) - offset[owner] + here[owner]
        # The same words before the same phrase become neighbours, in the order of the words.
        bits = int(before.max(initial=0)).bit_length()
        order = np.argsort(owner << bits | before[at], kind="stable")
        word = before[at[order]]
        new = np.ones(len(word), bool)
        new[1:] = (word[1:] != word[:-1]) | (owner[1:] != owner[:-1])
        first = np.flatnonzero(new)
        count = np.diff(np.append(first, len(owner)))
        # Smaller words beside the phrase come first in the other direction's interval.
        moved = there[owner[first]] + first - offset[owner[first]]
        near, real = step[at[order[first]]], word[first] > 0
        known = phrases.words[owner[first]]
        grown = np.column_stack((word[first], known) if left else (known, word[first]))
        sides = (near, moved) if left else (moved, near)
        return Phrases(grown[real], sides[0][real], sides[1][real], count[real])


def _pieces(text: str, overlap: int) -> Iterator[tuple[bytes, bytes]]:
    """A text in pieces of bounded length with blanks between all words, and what each piece repeats.

    A piece begins with the last ``overlap`` words of the one before, so that no phrase is cut.
    """
    data = text.encode("utf-8", "surrogatepass").translate(_BYTES).replace(_END, b" \xff ") + b" \xff "
    at, repeated = 0, b""
    while at < len(data):
        end = data.find(b" ", at + SHARD_BYTES)
        end = len(data) if end < 0 else end
        piece = repeated + data[at:end]
        yield piece, repeated
        at, repeated = end, b" ".join(piece.rsplit(None, overlap)[-overlap:])


def _shards(texts: Iterable[tuple[str, str]], depth: int) -> Iterator[tuple[dict[str, list[bytes]], int]]:
    """Pieces by language, and the sign with which they count: what two pieces repeat is taken off once."""
    held, size = {}, 0
    for lang, text in texts:
        for piece, repeated in _pieces(text, depth - 1):
            held.setdefault(lang, []).append(piece)
            size += len(piece)
            if repeated:
                yield {lang: [repeated]}, -1
            if size >= SHARD_BYTES:
                yield held, 1
                held, size = {}, 0
    if held:
        yield held, 1


def _indexed(pieces: dict[str, list[bytes]], depth: int) -> tuple[PhraseIndex, pa.Array, np.ndarray]:
    """The index of a shard; its words by id, and the language of each as a number."""
    parts, names, langs, start = [], [pa.array([_END], pa.binary())], [np.zeros(1, np.int64)], 0
    for number, texts in enumerate(pieces.values()):
        joined = pa.array([b" ".join([*texts, _END])], pa.binary())
        words = pc.split_pattern(joined, b" ").flatten().dictionary_encode()
        known = words.dictionary
        # Blanks side by side leave empty words; the end of a piece has id 0 in every language.
        ids = np.arange(start + 1, start + len(known) + 1)
        ids[pc.equal(known, _END).to_numpy(zero_copy_only=False)] = 0
        ids[pc.equal(known, b"").to_numpy(zero_copy_only=False)] = -1
        found = ids[words.indices.to_numpy()]
        parts.append(found[found >= 0])
        names.append(known)
        langs.append(np.full(len(known), number))
        start += len(known)
    return PhraseIndex(np.concatenate(parts), depth), pa.concat_arrays(names), np.concatenate(langs)


def _word_hashes(words: pa.Array) -> np.ndarray:
    ends = np.frombuffer(words.buffers()[1], np.int32)[words.offset :][: len(words) + 1]
    return StretchHashes(np.frombuffer(words.buffers()[2] or b"", np.uint8))(ends[:-1], ends[1:])


def _hashes(words: np.ndarray, of_word: np.ndarray) -> np.ndarray:
    found = np.zeros(len(words), np.uint64)
    for column in words.T:
        found = mixed(found * np.uint64(0x9E3779B97F4A7C15) + of_word[column])
    return found


def _counted(documents: DataFrame, depth: int, wanted=None) -> DataFrame:
    """Every shard's count of its phrases of up to ``depth`` words.

    Without ``wanted`` by ``hash``. With the filter in full, as ``lang``, ``phrase``
    and ``length``, where it holds the hash; the phrase of length 0 then counts all
    words of the language.
    """

    def of_shard(pieces: dict[str, list[bytes]], sign: int) -> Iterator[pa.RecordBatch]:
        index, names, lang_of = _indexed(pieces, depth)
        langs = pa.array(list(pieces), pa.string())
        of_word = _word_hashes(names) ^ _word_hashes(langs)[lang_of]
        phrases = index.every()
        for length in range(1, depth + 1):
            phrases = index.extended(phrases, left=length % 2 == 1)
            hashes = _hashes(phrases.words, of_word)
            if wanted is None:
                yield pa.RecordBatch.from_arrays([pa.array(hashes.view(np.int64)), pa.array(phrases.count * sign)], ["hash", "count"])
                continue
            if length == 1:
                total = np.bincount(lang_of[phrases.words[:, 0]], phrases.count, len(langs)).astype(np.int64)
                yield _batch(langs, pa.array([b""] * len(langs), pa.binary()), 0, total * sign)
            bit = hashes % np.uint64(FILTER_BITS)
            often = (wanted.value[bit >> np.uint64(6)] >> (bit & np.uint64(63))) & np.uint64(1) == 1
            # No phrase around a rare one is frequent.
            phrases = Phrases(*(part[often] for part in phrases))
            for at in range(0, len(phrases.count), 100_000):
                words = phrases.words[at : at + 100_000]
                text = pc.binary_join_element_wise(*[names.take(pa.array(column)) for column in words.T], b" ")
                yield _batch(langs.take(pa.array(lang_of[words[:, 0]])), text, length, phrases.count[at : at + 100_000] * sign)

    def of_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        texts = ((lang.as_py(), text.as_py()) for batch in batches for lang, text in zip(batch["lang"], batch["text"]))
        for pieces, sign in _shards(texts, depth):
            yield from of_shard(pieces, sign)

    return documents.mapInArrow(
        of_batches, "hash long, count long" if wanted is None else "lang string, phrase binary, length int, count long"
    )


def _batch(lang: pa.Array, phrase: pa.Array, length: int, count: np.ndarray) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays(
        [lang, phrase, pa.array(np.full(len(lang), length, np.int32)), pa.array(count)], ["lang", "phrase", "length", "count"]
    )


def _frequent_hashes(documents: DataFrame, depth: int, min_count: int) -> np.ndarray:
    """A bitmap of ``FILTER_BITS`` bits in which the hashes of all frequent phrases are set."""
    # Dealt first: few hashes repeat within a task, so adding up there would gain little.
    often = _counted(documents, depth).repartition("hash").groupBy("hash").agg(F.sum("count").alias("count")).where(F.col("count") >= min_count)
    bit = F.col("hash").bitwiseAND(F.lit(FILTER_BITS - 1))
    one = F.call_function("shiftleft", F.lit(1).cast("long"), bit.bitwiseAND(F.lit(63)).cast("int"))
    words = often.groupBy(F.shiftright(bit, 6).alias("at")).agg(F.bit_or(one).alias("bits")).toArrow()
    bitmap = np.zeros(FILTER_BITS // 64, np.uint64)
    bitmap[words["at"].to_numpy()] = words["bits"].to_numpy().view(np.uint64)
    return bitmap


def phrase_counts(documents: DataFrame, text_col: str, lang_col: str, depth: int, min_count: int) -> DataFrame:
    """``lang``, ``phrase``, its ``length`` and ``count`` for all phrases of up to ``depth`` words that occur ``min_count`` times.

    The phrase of length 0 counts all words of the language.
    """
    texts = documents.select(
        F.coalesce(F.col(f"`{lang_col}`"), F.lit("und")).alias("lang"), F.coalesce(F.col(f"`{text_col}`"), F.lit("")).alias("text")
    )
    wanted = documents.sparkSession.sparkContext.broadcast(_frequent_hashes(texts, depth, min_count))
    counts = _counted(texts, depth, wanted).groupBy("lang", "phrase", "length").agg(F.sum("count").alias("count"))
    return counts.where((F.col("length") == 0) | (F.col("count") >= min_count)).withColumn("phrase", F.col("phrase").cast("string"))


def _part(words: Column, first: int | Column, n: int | Column) -> Column:
    return F.array_join(F.slice(words, first, n), " ")


def collocations(
    documents: DataFrame,
    text_col: str = "text",
    lang_col: str = "lang",
    max_words: int = 3,
    min_count: int = 10,
    absorbed_percent: int = 50,
    top: int = 2000,
) -> DataFrame:
    """Phrases of 2 to ``max_words`` words, ranked by how much their words belong together.

    Returns ``lang``, ``rank`` (from 1), ``phrase``, ``a`` (its count), ``l`` and
    ``r`` (the counts of both sides of its weakest cut), ``n`` (all words of the
    language) and ``score``, a million times a²/(l·r), rounded down. All are exact.

    A-Z are put in lower case. Words end at blanks and tabs, phrases also at line
    breaks and . , ; : ! ?. Phrases below ``min_count`` are left out, and so are
    those of which a longer frequent phrase holds ``absorbed_percent`` or more.
    Of equal scores the more frequent phrase comes first, then the one first in
    byte order. ``top`` keeps so many per language. NULL texts count as empty, and
    NULL languages as ``und``. Repeated rows count each time. Other columns are
    ignored. Without frequent phrases the result is empty.
    """
    if max_words < 2 or min_count < 1:
        raise ValueError("phrases have two words or more and occur at least once")
    frequent = stored(phrase_counts(documents, text_col, lang_col, max_words, min_count), "frequent-phrases")
    candidates = frequent.where("length > 1").withColumn("words", F.split("phrase", " "))
    # Every part that a cut leaves, and every phrase inside a longer one, is frequent itself.
    cuts = candidates.select("lang", "phrase", "count", "words", "length", F.explode(F.sequence(F.lit(1), F.col("length") - 1)).alias("cut"))
    sides = cuts.select(
        "lang", "phrase", "count", "cut",
        _part(F.col("words"), 1, F.col("cut")).alias("first"),
        _part(F.col("words"), F.col("cut") + 1, F.col("length") - F.col("cut")).alias("rest"),
    )
    known = frequent.where(f"length between 1 and {max_words - 1}")
    of_first = known.select("lang", F.col("phrase").alias("first"), F.col("count").alias("l"))
    of_rest = known.select("lang", F.col("phrase").alias("rest"), F.col("count").alias("r"))
    a, l, r = (F.col(c).cast("decimal(19,0)") for c in ("count", "l", "r"))
    weakest = (
        sides.join(of_first, ["lang", "first"])
        .join(of_rest, ["lang", "rest"])
        .withColumn("score", F.call_function("div", a * a * F.lit(1_000_000).cast("decimal(7,0)"), l * r))
        .groupBy("lang", "phrase")
        .agg(F.min(F.struct("score", "cut", "l", "r", "count")).alias("best"))
        .select("lang", "phrase", "best.*")
    )
    inner = F.flatten(
        F.transform(
            F.sequence(F.lit(2), F.col("length") - 1),
            lambda n: F.transform(F.sequence(F.lit(1), F.col("length") - n + 1), lambda at: _part(F.col("words"), at, n)),
        )
    )
    holders = (
        candidates.where("length > 2")
        .select("lang", F.explode(inner).alias("phrase"), "count")
        .groupBy("lang", "phrase")
        .agg(F.max("count").alias("held"))
    )
    scored = (
        weakest.join(holders, ["lang", "phrase"], "left")
        .where(F.col("held").isNull() | (F.col("held") * 100 < F.col("count") * absorbed_percent))
        .select("lang", "phrase", F.col("count").alias("a"), "l", "r", "score")
    )
    best_first = [F.col("score").desc(), F.col("a").desc(), F.col("phrase")]
    # A language is ranked in parts first, so that its last ranking has few rows.
    part = F.pmod(F.xxhash64("phrase"), F.lit(RANKED_PARTS))
    for group in (["lang", part], ["lang"]):
        rank = F.row_number().over(Window.partitionBy(*group).orderBy(*best_first)).cast("long")
        scored = scored.withColumn("rank", rank).where(F.col("rank") <= top)
    totals = frequent.where("length = 0").select("lang", F.col("count").alias("n"))
    return scored.join(totals, "lang").select("lang", "rank", "phrase", "a", "l", "r", "n", "score")
