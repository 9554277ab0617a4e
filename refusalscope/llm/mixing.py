"""Mixing sources to target weights by balanced sampling with the cube method.

Each document of a source has the same share of being repeated once more. The
cube method turns these shares into yes or no: it moves the shares of a few
documents at a time along a direction in which neither the number of words nor
the number of documents changes, until a share reaches 0 or 1. Two documents of
a source at most are left undecided; they are taken in part, which makes the
total right to the word.

A source is worked on in buckets of about ``BUCKET`` documents. What its buckets
leave undecided goes on to the next round, until one bucket is left.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from refusalscope.llm.rows import ROW, numbered, stored

BUCKET = 1024
WORD = r"[^\x20\x09-\x0D]+"
EPSILON = 1e-9


def flight(share: np.ndarray, size: np.ndarray, draw: np.ndarray) -> np.ndarray:
    """Move shares to 0 or 1 while the sums of shares and of share x size stay as they are.

    Two shares at most stay between 0 and 1. ``draw`` holds a number in [0, 1)
    for each document that decides which way a step goes. If it has nothing to do
    with the documents' order, every share is the document's chance of ending at 1.
    """
    share = share.astype(float).copy()
    size = size.astype(float)
    held: list[int] = []
    for nxt in np.flatnonzero((share > EPSILON) & (share < 1 - EPSILON)).tolist():
        held.append(nxt)
        if len(held) < 3:
            continue
        a, b, c = size[held]
        way = np.array([c - b, a - c, b - a])
        if not way.any():
            way = np.array([1.0, -1.0, 0.0])
        way /= np.abs(way).max()
        now = share[held]
        with np.errstate(divide="ignore", invalid="ignore"):
            forth = np.where(way > 0, (1 - now) / way, np.where(way < 0, -now / way, np.inf)).min()
            back = np.where(way > 0, now / way, np.where(way < 0, (now - 1) / way, np.inf)).min()
        now = now + way * (forth if draw[nxt] * (forth + back) < back else -back)
        share[held] = np.where(now < EPSILON, 0.0, np.where(now > 1 - EPSILON, 1.0, now))
        held = [i for i in held if 0 < share[i] < 1]
    return share


def source_targets(
    sizes: DataFrame, weights: tuple[float, ...], epochs: float, most_repeats: float
) -> DataFrame:
    """``source``, ``source_size`` and the words to take from it, ``target``.

    The sources in code-point order (NULL last) get ``weights`` in turn. They
    share ``epochs`` times all words by weight; no target exceeds
    ``most_repeats`` times its source, and the excess goes to the others by weight.
    """
    total = sizes.agg(F.sum("source_size") * F.lit(epochs)).scalar()
    order = Window.orderBy(F.col("source").asc_nulls_last())
    # One row per source from here on.
    weighed = sizes.withColumn(
        "weight", F.element_at(F.array(*[F.lit(float(w)) for w in weights]), F.pmod(F.row_number().over(order) - 1, F.lit(len(weights))) + 1)
    ).withColumn("most", F.lit(most_repeats) * F.col("source_size"))
    # Sources reach their limit in the order of limit to weight; ``level`` is the
    # words per unit of weight if exactly those before have reached it.
    filling = Window.orderBy(F.col("most") / F.col("weight"), F.col("source").asc_nulls_last())
    levels = weighed.withColumn("total", total).select(
        (F.col("most") / F.col("weight")).alias("full_at"),
        (
            (F.col("total") - F.sum("most").over(filling.rowsBetween(Window.unboundedPreceding, 0)) + F.col("most"))
            / F.sum("weight").over(filling.rowsBetween(0, Window.unboundedFollowing))
        ).alias("level"),
    )
    # From the first source that stays below its limit on, levels only fall.
    level = levels.where("full_at >= level").agg(F.max("level")).scalar()
    return weighed.withColumn("level", level).select(
        "source", "source_size", "n_docs", F.least("most", F.coalesce(F.col("weight") * F.col("level"), "most")).alias("target")
    )


def _fly(group: pd.DataFrame) -> pd.DataFrame:
    group = group.sort_values(["place", ROW])
    return group.assign(share=flight(group["share"].to_numpy(), group["size"].to_numpy(), group["draw"].to_numpy()))


def _even(*of: Column | str) -> Column:
    """A number in [0, 1) that follows from the values."""
    return F.pmod(F.xxhash64(*of), F.lit(1 << 40)) / float(1 << 40)


def mix(
    documents: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    source_col: str = "source",
    weights: tuple[float, ...] = (5, 2, 1),
    epochs: float = 1.5,
    most_repeats: float = 2,
    seed: int = 42,
) -> DataFrame:
    """How many words of each document the mix takes, repeats counted.

    Returns one row per input row: ``id``, its number ``__row``, ``size`` (words
    of the text), ``source_size``, ``target`` (of its source) and ``taken``.

    A document is taken a whole number of times; at most two per source are
    taken in part as well. NULL texts and texts without words have size 0 and
    give nothing. Documents without a source form a source of their own.
    Repeated rows are taken one by one. The same table and seed give the same
    mix again. Other columns are ignored. An empty table gives an empty mix.
    """
    sized = stored(
        numbered(
            documents.select(
                F.col(f"`{id_col}`").alias("id"),
                F.col(f"`{source_col}`").alias("source"),
                F.coalesce(F.regexp_count(F.col(f"`{text_col}`"), F.lit(WORD)), F.lit(0)).cast("long").alias("size"),
            )
        ),
        "document-sizes",
    )
    per_source = sized.groupBy("source").agg(F.sum("size").alias("source_size"), F.count("*").alias("n_docs"))
    targets = stored(source_targets(per_source, weights, epochs, most_repeats), "source-targets")
    named = targets.withColumnRenamed("source", "named")
    planned = (
        sized.join(named, sized.source.eqNullSafe(named.named))
        .withColumn("repeats", F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0))
        .withColumn("whole", F.floor(F.col("repeats") + EPSILON))
        .withColumn("share", F.greatest(F.lit(0.0), F.col("repeats") - F.col("whole")))
        .select("id", ROW, "source", "size", "source_size", "target", "n_docs", "whole", "share")
    )
    left = targets.agg(F.max("n_docs")).first()[0] or 0
    undecided = planned.select(ROW, "source", "size", "share", "n_docs")
    decided, turn = [], 0
    while left:
        buckets = F.ceil(F.col("n_docs") / BUCKET)
        dealt = undecided.withColumns(
            {
                "bucket": F.pmod(F.xxhash64(ROW, F.lit(turn)), buckets),
                "place": _even(F.lit(seed), F.lit(turn), F.lit("place"), ROW),
                "draw": _even(F.lit(seed), F.lit(turn), F.lit("draw"), ROW),
            }
        )
        flown = stored(dealt.groupBy("source", "bucket").applyInPandas(_fly, dealt.schema), "mix-shares").drop("place", "draw", "bucket")
        if left <= BUCKET:
            decided.append(flown)
            break
        # Each bucket leaves two documents at most.
        decided.append(flown.where(f"share = 0 or share = 1 or n_docs <= {BUCKET}"))
        undecided = flown.where(f"share > 0 and share < 1 and n_docs > {BUCKET}").withColumn("n_docs", 2 * buckets)
        left, turn = 2 * -(-left // BUCKET), turn + 1
    shares = planned.select(ROW, "share").limit(0)
    for part in decided:
        shares = shares.unionByName(part.select(ROW, "share"))
    taken = F.col("size") * F.col("whole") + F.round(F.col("size") * F.col("share"))
    return planned.drop("share").join(shares, ROW).select(
        "id", ROW, "size", "source_size", "target", taken.cast("long").alias("taken")
    )
