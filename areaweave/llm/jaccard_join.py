"""Near-duplicate documents by the exact Jaccard similarity of their word n-grams.

All n-grams have one global order, that of their hashes, and the order is cut into
fragments. The first fragment finds who can be similar at all: a document whose low
n-grams mostly occur nowhere else has no partner. The others fall into clusters that
share their rarest low n-grams; large clusters are split by small sketches of the whole
sets, which tell most documents apart without moving a text. Within a
cluster, documents are compared in blocks:
each fragment of the order adds its partial overlap for every pair, and the sum over
the fragments decides. A block reports only as many links as hold its groups together.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from areaweave.llm.components import connected_components
from areaweave.llm.tables import likely_in, lots, stored
from areaweave.llm.words import WordHashes, shingles

#: Two documents link from this similarity, in per cent.
SIMILARITY = 80
#: Documents side by side in a block, and different n-grams counted at once.
BLOCK, FRAGMENT = 256, 4096
#: An n-gram in at most so many documents is rare enough to pair them all.
FEW = 16
#: Bits of a document's sketch, and sketches side by side in a block.
SKETCH_BITS, SKETCHES = 1024, 4096


def shared_least(size: int) -> int:
    """How many of a document's low n-grams a similar one has at least, by the smaller of the two sizes."""
    return max(1, size // 10)


def low_size(size: int) -> int:
    """How many of the lowest n-grams to look at.

    A similar document lacks at most a fifth of them, so so many must leave ``shared_least`` in common.
    """
    return min(size, size * (100 - SIMILARITY) // 100 + shared_least(size))


def sketch(grams: np.ndarray) -> bytes:
    """For each bit, whether an odd number of the n-grams fall on it.

    Two sets differ in at least as many n-grams as their sketches do in bits.
    """
    return np.packbits(np.bincount((grams % np.uint64(SKETCH_BITS)).astype(np.int64), minlength=SKETCH_BITS) % 2 == 1).tobytes()


def ngram_sets(documents: DataFrame, width: int = 5) -> DataFrame:
    """For every document its number of different n-grams, a digest and a sketch of the set, and the lowest ones."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes = WordHashes()
        for batch, texts in lots(batches):
            sets = [np.unique(shingles(hashes.of(text), width)) for text in texts]
            digests = [xxhash.xxh3_128_digest(s.tobytes()) for s in sets]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array([len(s) for s in sets], pa.int64()), pa.array(digests, pa.binary()),
                 pa.array(map(sketch, sets), pa.binary()),
                 pa.array([s[:low_size(len(s))].view(np.int64) for s in sets], pa.list_(pa.int64()))],
                names=["doc_id", "size", "digest", "sketch", "low"])

    kind = documents.schema["doc_id"].dataType.simpleString()
    return documents.select("doc_id", "text").mapInArrow(run, f"doc_id {kind}, size bigint, digest binary, sketch binary, low array<bigint>")


def candidate_clusters(grams: DataFrame, least: DataFrame, counted: int) -> DataFrame:
    """Clusters (``node``, ``cluster``) of the nodes in ``least``, outside which none has a similar one.

    Similar documents have at least ``least`` of their ``grams`` (``node``, ``gram``) in common. Each leaves out
    the most frequent of so many, all but one in ``counted``, which loses at most these for any pair. The
    rest counts: either one of them occurs in many documents, which all hang on one of these,
    or all are rare, and then the pair itself has enough of them in common.
    """
    # The n-grams are moved once: those that come together are counted in place.
    shared = grams.withColumn("frequency", F.count("*").over(Window.partitionBy("gram"))).filter("frequency > 1")
    own = (shared.groupBy("node").agg(F.sort_array(F.collect_list(F.struct("frequency", "gram"))).alias("grams"))
           .join(least, "node").filter(F.size("grams") >= F.col("least")))
    rarer = F.slice("grams", F.lit(1), (F.size("grams") - F.col("least") + F.ceil(F.col("least") / counted)).cast("int"))
    keys = stored(own.select("node", "least", F.inline(rarer)), "shared-ngrams")
    often = keys.filter(F.col("frequency") > FEW)
    stars = often.join(often.groupBy("gram").agg(F.min("node").alias("b")), "gram").select(F.col("node").alias("a"), "b")
    seldom = keys.filter(F.col("frequency") <= FEW).select("gram", "node", "least")
    other = seldom.select("gram", F.col("node").alias("b"), F.col("least").alias("least_b"))
    pairs = (seldom.withColumnRenamed("node", "a").join(other, "gram").filter("a > b").groupBy("a", "b")
             .agg(F.count("*").alias("common"), F.max(F.greatest("least", "least_b")).alias("least"))
             .filter(F.col("common") * counted >= F.col("least")).select("a", "b"))
    return connected_components(stars.unionByName(pairs)).withColumnRenamed("component", "cluster")


def low_clusters(sets: DataFrame, standing: DataFrame) -> DataFrame:
    """Clusters of the ``standing`` nodes by their low n-grams, of which similar documents share at least a tenth of all they have."""
    # Most exact copies are left out before their n-grams are moved.
    low = likely_in(sets.filter("size > 0").select("node", "low"), "node", standing.select("node")).select("node", F.explode("low").alias("gram"))
    return candidate_clusters(low, standing.select("node", F.greatest(F.lit(1), F.floor(_common_least() / 10)).cast("int").alias("least")), 2)


def split_clusters(sets: DataFrame, members: DataFrame) -> DataFrame:
    """The members with new clusters in place of the large ones.

    Documents with the same frequent passages can hang together by their low n-grams although hardly any
    two are similar. Their sketches tell them apart: what differs in too many bits is not similar.
    """
    sized = stored(members.join(members.groupBy("cluster").agg(F.count("*").alias("members")), "cluster"), "low-clusters")
    small, large = sized.filter(F.col("members") <= BLOCK).drop("members"), sized.filter(F.col("members") > BLOCK).drop("members")
    if large.isEmpty():
        return small
    sketches = likely_in(sets.select("node", "sketch"), "node", large.select("node"))
    links = (_in_blocks(large, SKETCHES).join(sketches, "node").select("node", "size", "sketch", "of", "i", "j")
             .groupBy("of", "i", "j").applyInPandas(_sketch_links, "a bigint, b bigint"))
    clusters = connected_components(links).withColumnRenamed("component", "cluster")
    return small.unionByName(large.drop("cluster").join(clusters, "node").select(*small.columns))


def _common_least() -> Column:
    """How many n-grams a document has at least in common with a similar one, which may be smaller by a fifth."""
    return F.ceil(F.col("size") * SIMILARITY / 100)


def _with_texts(documents: DataFrame, members: DataFrame) -> DataFrame:
    texts = likely_in(documents.select(F.col("doc_id").alias("id"), "text"), "id", members.select("doc_id"))
    return members.join(texts, members["doc_id"].eqNullSafe(texts["id"]))


def _overlaps(sets: list[np.ndarray]) -> np.ndarray:
    """Common n-grams of every two sets, summed over fragments of the global order."""
    owner = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    grams, place, times = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    common = np.flatnonzero(times > 1)
    column = np.full(len(grams), -1)
    column[common] = np.arange(len(common))
    column = column[place]
    order = np.argsort(column, kind="stable")
    owner, column = owner[order], column[order]
    total = np.zeros((len(sets), len(sets)), dtype=np.float32)
    for start in range(0, len(common), FRAGMENT):
        a, b = np.searchsorted(column, (start, start + FRAGMENT))
        part = np.zeros((len(sets), min(FRAGMENT, len(common) - start)), dtype=np.float32)
        part[owner[a:b], column[a:b] - start] = 1
        total += part @ part.T
    return total


def _holding_links(nodes: np.ndarray, similar: np.ndarray) -> pd.DataFrame:
    """Links that hold together what is similar: for each group, all members to one."""
    links, left = [], np.ones(len(nodes), dtype=bool)
    for k in range(len(nodes)):
        if left[k]:
            left[k], reached = False, similar[k] & left
            members = reached.copy()
            while reached.any():
                left &= ~members
                reached = similar[reached].any(axis=0) & left
                members |= reached
            links.extend((nodes[m], nodes[k]) for m in np.flatnonzero(members) if m != k)
    return pd.DataFrame(links, columns=["a", "b"], dtype="int64")


def _sketch_links(block: pd.DataFrame) -> pd.DataFrame:
    """Links between the documents of the block that can be similar by their sizes and sketches."""
    block = block.sort_values("node", ignore_index=True)
    sizes = block["size"].to_numpy()
    bits = np.unpackbits(np.frombuffer(b"".join(block["sketch"]), dtype=np.uint8)).reshape(len(block), SKETCH_BITS)
    signs = 1 - 2 * bits.astype(np.float32)
    similar = np.empty((len(block), len(block)), dtype=bool)
    for start in range(0, len(block), BLOCK):
        rows = slice(start, start + BLOCK)
        differ = np.maximum((SKETCH_BITS - signs[rows] @ signs.T) / 2, np.abs(sizes[rows, None] - sizes[None, :]))
        similar[rows] = (100 + SIMILARITY) * differ <= (100 - SIMILARITY) * (sizes[rows, None] + sizes[None, :])
    return _holding_links(block["node"].to_numpy(), similar)


def _block_links(width: int):
    def run(block: pd.DataFrame) -> pd.DataFrame:
        hashes = WordHashes()
        block = block.sort_values("node", ignore_index=True)
        sets = [np.unique(shingles(hashes.of(text.encode()), width)) for text in block["text"]]
        # Another text under the same doc_id is not the one that stands for this set.
        own = [k for k, s in enumerate(sets) if xxhash.xxh3_128_digest(s.tobytes()) == block["digest"][k]]
        block, sets = block.iloc[own].reset_index(drop=True), [sets[k] for k in own]
        if not sets:
            return pd.DataFrame({"a": [], "b": []}, dtype="int64")
        sizes, overlap = np.array([len(s) for s in sets]), _overlaps(sets)
        return _holding_links(block["node"].to_numpy(), 100 * overlap >= SIMILARITY * (sizes[:, None] + sizes[None, :] - overlap))
    return run


def similar_documents(documents: DataFrame, width: int = 5) -> DataFrame:
    """Group the documents that are linked, directly or through others, by similar n-gram sets.

    Returns ``doc_id``, ``n_shingles`` (size of the set) and ``component_id`` (the smallest ``doc_id`` of the
    group). Two documents link if 100 times the n-grams in common are at least 80 times those of
    both. A text with fewer than ``width`` words is one n-gram; a null text or one without words has
    none and stays alone. Repeated rows are documents of their own with the same set.
    """
    sets = stored(ngram_sets(documents, width).withColumn("node", F.monotonically_increasing_id()), "ngram-sets")
    # One document stands for all with the same set.
    firsts = sets.filter("size > 0").groupBy("digest").agg(F.min("node").alias("first_node"))
    named = stored(sets.select("doc_id", "size", "digest", "node").join(firsts, "digest", "left")
                   .withColumn("set_node", F.coalesce("first_node", "node")).drop("first_node"), "ngram-set-names")
    standing = named.filter("node = set_node and size > 0").select("doc_id", "node", "size", "digest")
    members = split_clusters(sets, standing.join(low_clusters(sets, standing), "node"))
    links = stored(compare_clusters(documents, members, width), "similar-documents")
    groups = connected_components(links)
    joined = (named.select("doc_id", "size", "set_node").join(groups, F.col("set_node") == F.col("node"), "left")
              .select("doc_id", "size", F.coalesce("component", "set_node").alias("group")))
    least = joined.groupBy("group").agg(F.min("doc_id").alias("component_id"))
    return joined.join(least, "group").select("doc_id", F.col("size").alias("n_shingles"), "component_id")


def _in_blocks(members: DataFrame, size: int) -> DataFrame:
    """The members, once for every block (``of``, ``i``, ``j``) in which they are compared.

    A cluster of more than ``size`` members is cut into parts, and every two parts make a block; small
    clusters share blocks.
    """
    parts = F.ceil(F.col("members") / size).cast("int")
    sized = stored(members.join(members.groupBy("cluster").agg(F.count("*").alias("members")), "cluster")
                   .withColumn("parts", parts), "cluster-members")
    packs = sized.filter("parts = 1").count() // max(size // 2, 1) + 1
    part = F.pmod(F.xxhash64("node"), F.col("parts")).cast("int")
    block = F.when(F.col("parts") == 1, F.array(F.struct(F.pmod(F.xxhash64("cluster"), F.lit(packs)).alias("of"),
                                                         F.lit(-1).alias("i"), F.lit(-1).alias("j")))).otherwise(
        F.transform(F.sequence(F.lit(0), F.col("parts") - 1), lambda k: F.struct(
            F.col("cluster").alias("of"), F.least(k, part).alias("i"), F.greatest(k, part).alias("j"))))
    return sized.select(*members.columns, F.inline(block))


def compare_clusters(documents: DataFrame, members: DataFrame, width: int) -> DataFrame:
    """Links (``a``, ``b``) that join all similar documents of each cluster.

    A task holds at most some hundred texts, whatever the size of a cluster.
    """
    return (_with_texts(documents, _in_blocks(members, BLOCK)).select("node", "digest", "text", "of", "i", "j")
            .groupBy("of", "i", "j").applyInPandas(_block_links(width), "a bigint, b bigint"))


def without_similar(documents: DataFrame) -> DataFrame:
    """One document of each group of similar ones, that with the smallest id, with all its columns.

    Of rows with the same id and text, one stays. Rows without an id have no order and all stay.
    """
    later = stored(similar_documents(documents).filter("component_id < doc_id").select(F.col("doc_id").alias("later")).distinct(),
                   "later-copies")
    kept = documents.join(later, documents["doc_id"] == later["later"], "left_anti")
    return kept.dropDuplicates(["doc_id", "text"])
