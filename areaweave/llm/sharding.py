"""Stable shards from a weighted tree of regions, racks and shards.

A row descends the tree: at each level every branch draws a hash-based number scaled
by its weight, and the smallest draw wins, so a branch gets rows in proportion to its
weight. A draw depends only on the key and the branch, so changing a weight moves rows
only into or out of the subtrees whose weight changed. A shard that is added later
stands as a branch of its own beside the regions: it takes rows only into itself.
"""

from __future__ import annotations

from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Parts of a shard that are numbered side by side.
SLOT_PARTS = 1024


class Branch(NamedTuple):
    """A part of the tree: a shard with its number, or a region or rack with branches."""

    name: str
    weight: float
    shard: int | None = None
    branches: tuple[Branch, ...] = ()


def group(name: str, branches: list[Branch]) -> Branch:
    return Branch(name, sum(b.weight for b in branches), None, tuple(branches))


def balanced_tree(regions: int, racks: int, shards: int) -> Branch:
    """Equal shards, numbered from 0: ``shards`` in each of ``racks`` racks of each region."""
    number = lambda region, rack, k: (region * racks + rack) * shards + k
    return group("root", [
        group(f"region-{r}", [
            group(f"region-{r}/rack-{c}", [Branch(f"shard-{number(r, c, k)}", 1.0, number(r, c, k))
                                           for k in range(shards)])
            for c in range(racks)])
        for r in range(regions)])


def with_shard(tree: Branch, number: int, weight: float = 1.0) -> Branch:
    """The tree with one more shard as a branch of its own."""
    return group(tree.name, [*tree.branches, Branch(f"shard-{number}", weight, number)])


def shard_of(key: Column, tree: Branch) -> Column:
    """The shard of a key. A null key is a key like any other."""
    if tree.shard is not None:
        return F.lit(tree.shard)
    if len(tree.branches) == 1:
        return shard_of(key, tree.branches[0])
    draws = [_draw(key, branch) for branch in tree.branches]
    lowest = F.least(*draws)
    # Two equal draws fall to the earlier branch.
    choices = list(zip(draws, tree.branches))
    return reduce(lambda rest, choice: F.when(choice[0] == lowest, shard_of(key, choice[1])).otherwise(rest),
                  reversed(choices[:-1]), shard_of(key, choices[-1][1]))


def _draw(key: Column, branch: Branch) -> Column:
    """An exponential draw with the branch's weight as its rate, from 52 bits of a hash."""
    bits = F.shiftrightunsigned(F.xxhash64(key, F.lit(branch.name)), 12)
    return -F.log((bits + F.lit(0.5)) / F.lit(2.0 ** 52)) / F.lit(branch.weight)


def assign_slots(rows: DataFrame, shard_column: str, order_columns: list[str]) -> DataFrame:
    """Add ``slot``: 0, 1, 2, ... within each shard, without gaps.

    Each shard is cut into parts by hash; the parts are numbered side by side, each from
    where the one before it ends. Equal rows are numbered together, so rows that repeat
    often do not meet in one task. Returns the shard and order columns and ``slot``.
    ``rows`` is read twice.
    """
    columns = [shard_column, *order_columns]
    counted = (rows.groupBy(*columns).agg(F.count("*").alias("copies"))
               .withColumn("part", F.pmod(F.xxhash64(*order_columns), F.lit(SLOT_PARTS))))
    part = Window.partitionBy(shard_column, "part")
    # At most shards x SLOT_PARTS rows, whatever the size of the input.
    offsets = (counted.groupBy(shard_column, "part").agg(F.sum("copies").alias("size"))
               .withColumn("offset", F.sum("size").over(Window.partitionBy(shard_column).orderBy("part")) - F.col("size"))
               .select(F.col(shard_column).alias("of_shard"), F.col("part").alias("of_part"), "offset"))
    numbered = counted.withColumn("before", F.sum("copies").over(part.orderBy(*order_columns)) - F.col("copies"))
    first = F.col("offset") + F.col("before")
    return (numbered.join(F.broadcast(offsets), F.col(shard_column).eqNullSafe(F.col("of_shard"))
                         & (F.col("part") == F.col("of_part")))
            .select(*columns, F.explode(F.sequence(first, first + F.col("copies") - 1)).alias("slot")))


def shard_documents(documents: DataFrame, tree: Branch, grown: Branch) -> DataFrame:
    """Place every document by its ``doc_id``.

    Returns ``doc_id``, ``size`` (bytes of the text, nothing for null, plus 8), ``text_crc32`` (0 for
    a null or empty text), ``law`` (``key``), ``shard``, ``slot`` and ``grown_shard``, the shard under
    the tree ``grown``. Repeated rows share a shard and get a slot each.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    rows = documents.select("doc_id", (F.octet_length(text) + 8).cast("bigint").alias("size"),
                            F.crc32(text).alias("text_crc32"), shard_of(F.col("doc_id"), tree).alias("shard"))
    return assign_slots(rows, "shard", ["doc_id", "size", "text_crc32"]).select(
        "doc_id", "size", "text_crc32", F.lit("key").alias("law"), "shard", "slot",
        shard_of(F.col("doc_id"), grown).alias("grown_shard"))
