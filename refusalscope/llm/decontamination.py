"""Documents that contain test items: MinHash containment search.

Items are short and documents long, so their Jaccard similarity says little.
What counts is *containment*: the share of an item's shingles that a document
holds. The shingle with an item's smallest value under a hash function is a
random one of its shingles, so a document holds it with a probability equal to
the containment. An item is therefore sketched by its minima under many hash
functions, and a document is searched for those shingles themselves, whatever
its length.

Items are partitioned by size, as a sketch says less about a small one. An item of
up to ``SKETCH`` shingles is sketched by all of them, so the share that decides
also selects. Of a larger item a document must hold so many minima that one at
the limit is missed less than once in a million times. The shingles of the items
are counted exactly only for the pairs that the sketches select.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import comb

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from refusalscope.llm.rows import ROW, numbered, stored, without
from refusalscope.llm.textbytes import mixed, word_shingles

SKETCH = 32
#: Bits of the filter that documents are read with: 1 MB, whatever the number of items.
FILTER_BITS = 1 << 23


def least_hits(threshold: float, sketch: int = SKETCH, missed: float = 1e-6) -> int:
    """The most minima that can be asked for while items at the threshold are missed this rarely."""
    below, hits = 0.0, 0
    while True:
        below += comb(sketch, hits) * threshold**hits * (1 - threshold) ** (sketch - hits)
        if below > missed:
            return max(1, hits)
        hits += 1


def _item_shingles(items: DataFrame, id_col: str, text_col: str, words: int) -> DataFrame:
    """``item_id``, ``shingle`` and its number of ``words``, the item's number of shingles ``n_shingles``, and ``minima``.

    ``minima`` says for how many hash functions the shingle is the item's minimum;
    it is 1 for every shingle of a small item.
    """

    def of_batches(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        salts = mixed(np.arange(1, SKETCH + 1, dtype=np.uint64))
        for batch in batches:
            for item, text in zip(batch["item_id"], batch["text"]):
                # An item of fewer words is one shingle.
                length = next((k for k in range(words, 0, -1) if any(len(s) for _, s in word_shingles([text], k))), 0)
                found = [s for _, s in word_shingles([text], length)] if length else []
                shingles = np.unique(np.concatenate(found)) if found else np.array([], np.uint64)
                minima = np.full(len(shingles), int(len(shingles) <= SKETCH))
                if len(shingles) > SKETCH:
                    for salt in salts:
                        minima[np.argmin(mixed(shingles ^ salt))] += 1
                yield pd.DataFrame(
                    {"item_id": item, "shingle": shingles.view(np.int64), "n_shingles": len(shingles), "minima": minima, "words": length}
                )

    source = items.select(F.col(f"`{id_col}`").alias("item_id"), F.col(f"`{text_col}`").alias("text"))
    kind = source.schema["item_id"].dataType.simpleString()
    return source.where("item_id is not null").mapInPandas(
        of_batches, f"item_id {kind}, shingle long, n_shingles long, minima long, words int"
    ).dropDuplicates(["item_id", "shingle"])


def _filter_bits(shingles: DataFrame) -> np.ndarray:
    """A bitmap of the shingles' hashes; its size is fixed by ``FILTER_BITS``."""
    bit = F.pmod("shingle", F.lit(FILTER_BITS))
    words = shingles.groupBy(F.floor(bit / 8).cast("int").alias("at")).agg(
        F.bit_or(F.call_function("shiftleft", F.lit(1), (bit % 8).cast("int"))).alias("bits")
    ).toPandas()
    bitmap = np.zeros(FILTER_BITS // 8, np.uint8)
    bitmap[words["at"].to_numpy(np.int64)] = words["bits"].to_numpy(np.int64)
    return bitmap


def contained_items(
    documents: DataFrame,
    items: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    item_id_col: str = "item_id",
    item_text_col: str = "text",
    words: int = 5,
    threshold: float = 0.8,
    least_words: int = 1,
) -> DataFrame:
    """Pairs of a document and an item of which it holds ``threshold`` of the shingles or more.

    Returns ``id``, the document's row number ``__row``, ``item_id``,
    ``n_shingles`` (distinct shingles of the item), ``n_found`` and
    ``containment``.

    Case and punctuation are ignored. An item of fewer than ``words`` words must
    stand in the document as a whole; those of fewer than ``least_words`` are left
    out. In scripts without spaces a character is a word. NULL and empty texts have
    no shingle and no pair. Items without an
    identifier are left out; rows that repeat an item's identifier count as one
    item if their texts agree. Repeated documents each get their pairs. Other
    columns are ignored. The whole text of every document is searched.
    """
    wanted = stored(
        _item_shingles(items, item_id_col, item_text_col, words).where(F.col("words") >= least_words), "item-shingles"
    )
    bitmap = documents.sparkSession.sparkContext.broadcast(_filter_bits(wanted))
    lengths = sorted(r.words for r in wanted.select("words").distinct().collect())

    def of_batches(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        bits = bitmap.value
        for batch in batches:
            for label, shingle in (found for length in lengths for found in word_shingles(batch["text"], length)):
                bit = shingle % np.uint64(FILTER_BITS)
                hit = (bits[bit >> np.uint64(3)] >> (bit & np.uint64(7)).astype(np.uint8)) & 1 == 1
                if hit.any():
                    yield pd.DataFrame({ROW: batch[ROW].to_numpy()[label[hit]], "shingle": shingle[hit].view(np.int64)})

    source = numbered(documents.select(F.col(f"`{id_col}`").alias("id"), F.col(f"`{text_col}`").alias("text")))
    held = stored(source.select(ROW, "text").mapInPandas(of_batches, f"{ROW} long, shingle long").distinct(), "found-shingles")
    hits_needed = F.when(F.col("n_shingles") > SKETCH, least_hits(threshold)).otherwise(F.ceil(F.lit(threshold - 1e-9) * F.col("n_shingles")))
    selected = (
        held.join(wanted.where("minima > 0"), "shingle")
        .groupBy(ROW, "item_id", "n_shingles")
        .agg(F.sum("minima").alias("hits"))
        .where(F.col("hits") >= hits_needed)
        .select(ROW, "item_id", "n_shingles")
    )
    pairs = (
        selected.join(wanted.select("item_id", "shingle"), "item_id")
        .join(held, [ROW, "shingle"])
        .groupBy(ROW, "item_id", "n_shingles")
        .agg(F.count("*").alias("n_found"))
        .where(F.col("n_found") >= F.lit(threshold) * F.col("n_shingles"))
    )
    return source.select("id", ROW).join(pairs, ROW).select(
        "id", ROW, "item_id", "n_shingles", "n_found", (F.col("n_found") / F.col("n_shingles")).alias("containment")
    )


def drop_contaminated(documents: DataFrame, items: DataFrame, words: int = 5, **options) -> DataFrame:
    """The documents of a stored table that contain none of the items; options as for ``contained_items``.

    Items of fewer than ``words`` words are no reason to drop a document, as such
    phrases stand in many texts that never saw a test.
    """
    return without(documents, contained_items(documents, items, words=words, **{"least_words": words, **options}))
