"""Shards chosen by descending a weighted hash tree.

The tree has three levels: regions, the racks of a region and the shards of a
rack. A node weighs as much as the shards below it. On each level a key draws a
number for every node from the hash of key and node, with a mean in inverse
proportion to the node's weight, and goes down where the number is smallest. So
a node gets keys by its weight, and a change of weight moves keys only into or
out of the nodes whose weight has changed.

Shards that are added later hang below a region node of their own, whatever
region they stand in. What they take therefore goes to them alone and is not
dealt anew among older neighbours.
"""

from __future__ import annotations

from itertools import groupby
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from refusalscope.llm.rows import ROW, numbered, stored

#: Rows of a table that are numbered together.
PIECE = 1 << 16


class Shard(NamedTuple):
    """A shard's place in the tree and its weight; ``added`` counts the extensions before it."""

    shard: int
    region: str = ""
    rack: str = ""
    weight: float = 1.0
    added: int = 0


def even_layout(shards: int, per_rack: int = 2, per_region: int = 4) -> list[Shard]:
    """``shards`` shards of equal weight in racks and regions of the given numbers of shards."""
    return [Shard(i, f"region{i // per_region}", f"rack{i // per_rack}") for i in range(shards)]


def extended(layout: list[Shard], region: str, rack: str, weight: float = 1.0) -> list[Shard]:
    """The layout with one more shard, which takes keys from all others and leaves the rest in place."""
    return [*layout, Shard(max(s.shard for s in layout) + 1, region, rack, weight, max(s.added for s in layout) + 1)]


def _tree(layout: list[Shard], path: tuple[str, ...] = ()) -> Column:
    """The nodes below ``path`` as an array of structs: name, weight, and the nodes below or the shard."""

    def step(shard: Shard) -> str:
        return (f"{shard.added}/{shard.region}", shard.rack, str(shard.shard))[len(path)]

    nodes = []
    for name, below in groupby(sorted(layout, key=step), step):
        shards = list(below)
        inner = F.lit(shards[0].shard) if len(path) == 2 else _tree(shards, (*path, name))
        weight = F.lit(float(sum(s.weight for s in shards)))
        nodes.append(F.struct(F.lit("/".join((*path, name))).alias("name"), weight.alias("weight"), inner.alias("below")))
    return F.array(*nodes)


def shard_of(key: Column, layout: list[Shard], seed: int = 42) -> Column:
    """The shard of a key; it depends on the key, the layout and the seed alone.

    Shards of weight 0 get nothing. NULL keys share a shard.
    """
    weighty = [s for s in layout if s.weight > 0]
    if not weighty or len({s.shard for s in layout}) < len(layout) or any(s.weight < 0 for s in layout):
        raise ValueError("a layout needs distinct shards, no negative weight and one above 0")

    def draw(node: Column) -> Column:
        even = (F.shiftrightunsigned(F.xxhash64(F.lit(seed), key, node["name"]), 11) + 0.5) / float(1 << 53)
        return F.struct((-F.ln(even) / node["weight"]).alias("draw"), node["below"].alias("below"))

    below = _tree(weighty)
    for _ in range(3):
        below = F.array_min(F.transform(below, draw))["below"]
    return below


def in_shards(
    rows: DataFrame, layout: list[Shard], grown: list[Shard] | None = None, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """The shard of every row of a stored table, and its place in the shard.

    Returns one row per input row: ``id``, its number ``__row``, ``size`` (UTF-8
    bytes of the text, and 1), ``text_crc32``, ``shard``, ``slot`` (from 0 without
    gaps, in the table's order) and ``grown_shard``, the shard in the layout
    ``grown`` (NULL without one).

    The identifier alone decides, so rows that share one, or have none, share a
    shard. A NULL text counts as empty. Other columns are ignored, so their names
    do not matter. An empty table gives an empty result.
    """
    source = rows.select(F.col(f"`{id_col}`").alias("id"), F.coalesce(F.col(f"`{text_col}`"), F.lit("")).alias("text"))
    placed = stored(
        numbered(source).select(
            "id",
            ROW,
            (F.octet_length("text") + F.lit(1).cast("long")).alias("size"),
            F.crc32(F.col("text").cast("binary")).alias("text_crc32"),
            shard_of(F.col("id"), layout).alias("shard"),
            (shard_of(F.col("id"), grown) if grown else F.lit(None).cast("int")).alias("grown_shard"),
        ),
        "shards",
    )
    # Each piece of the table is numbered by itself, from where the pieces before it end.
    piece = F.floor(F.col(ROW) / PIECE).alias("piece")
    before = Window.partitionBy("shard").orderBy("piece").rowsBetween(Window.unboundedPreceding, -1)
    starts = (
        placed.groupBy("shard", piece)
        .agg(F.count("*").alias("n"))
        .select("shard", "piece", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("start"))
    )
    inside = F.row_number().over(Window.partitionBy("shard", "piece").orderBy(ROW)) - 1
    return (
        placed.withColumn("piece", piece)
        .withColumn("inside", inside)
        .join(starts, ["shard", "piece"])
        .select("id", ROW, "size", "text_crc32", "shard", (F.col("start") + F.col("inside")).alias("slot"), "grown_shard")
    )
