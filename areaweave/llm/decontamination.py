"""Benchmark passages in training texts, found by spaced-seed hashing.

A fixed mask lays over every run of words and hashes only the words at its marked
places, so a changed word at an unmarked place leaves the hash the same. Items too short
for these masks have shorter ones. The hashes of
training texts and benchmark items are joined; around each hit the two texts are laid
side by side and compared word by word, which tolerates substitutions.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from areaweave.llm.tables import lots, stored
from areaweave.llm.words import PlainWordHashes, mix

MASKS = ("111011001011", "110101110011", "101110100111")
SPAN = len(MASKS[0])
#: Masks of items with fewer words than that: the first one that fits.
SHORT_MASKS = ("1" * 8, "1" * 5)
#: Characters of scripts that put no spaces between words: Thai to Burmese, Khmer, Chinese and Japanese. Each counts as a word.
UNSPACED = re.compile("[\u0e00-\u0eff\u1000-\u109f\u1780-\u17ff\u2e80-\u9fff\uf900-\ufaff\U00020000-\U0003ffff]")
#: Words that must lie side by side (all of a shorter item), and the share of them that must be equal.
STRETCH, SHARE = 30, 0.8
#: Words kept on both sides of a hit for the comparison.
MARGIN = 64
#: Bits of the filter that keeps most training hashes out of the join; its size is fixed.
FILTER_BITS = 24


def text_words(text: bytes, hashes: PlainWordHashes) -> np.ndarray:
    """Hashes of the words of a text, in order."""
    if not text.isascii():
        text = UNSPACED.sub(r" \g<0> ", text.decode("utf-8", "replace")).encode()
    return hashes.of(text)


def masks_for(size: int) -> tuple[str, ...]:
    """The masks of an item with so many words."""
    return MASKS if size >= SPAN else tuple(mask for mask in SHORT_MASKS if len(mask) <= size)[:1]


def seeds(words: np.ndarray, mask: str) -> np.ndarray:
    """Hash of the marked words for every place where the mask fits."""
    size = max(0, len(words) - len(mask) + 1)
    total = np.full(size, int(mask, 2), dtype=np.uint64)
    for place in (k for k, mark in enumerate(mask) if mark == "1"):
        total = total * np.uint64(0x9E3779B97F4A7C15) + words[place:place + size]
    return mix(total)


def _benchmark_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    hashes = PlainWordHashes()
    for batch, texts in lots(batches):
        words = [text_words(text, hashes) for text in texts]
        hits = [[{"seed": int(seed), "at": at} for mask in masks_for(len(w)) for at, seed in enumerate(seeds(w, mask).view(np.int64))]
                for w in words]
        yield pa.RecordBatch.from_arrays(
            [batch.column(0), pa.array([w.view(np.int64) for w in words], pa.list_(pa.int64())),
             pa.array(hits, pa.list_(pa.struct([("seed", pa.int64()), ("at", pa.int32())])))], names=["item", "words", "hits"])


def _masks_used(items: DataFrame) -> list[str]:
    """The masks that some item has, so that documents are not searched for others."""
    sizes = items.select(F.least(F.size("words"), F.lit(SPAN)).alias("size")).distinct().collect()
    return sorted({mask for row in sizes for mask in masks_for(row["size"])})


def _filter_words(seed_rows: DataFrame) -> np.ndarray:
    """A bit for every benchmark hash, in 64-bit words: at most 2 ** (FILTER_BITS - 6) of them."""
    bits = F.explode(F.array(*(F.shiftrightunsigned("seed", shift).bitwiseAND(F.lit(2 ** FILTER_BITS - 1))
                               for shift in (0, 64 - FILTER_BITS))))
    found = (seed_rows.select(bits.alias("bit"))
             .groupBy(F.shiftright("bit", 6).alias("word"))
             .agg(F.bit_or(F.expr("shiftleft(1L, cast(bit & 63 as int))")).alias("bits")).toPandas())
    words = np.zeros(2 ** (FILTER_BITS - 6), dtype=np.int64)
    words[found["word"].to_numpy(dtype=np.int64)] = found["bits"].to_numpy(dtype=np.int64)
    return words.view(np.uint64)


def _candidates(filter_words: np.ndarray, masks: list[str]):
    """For each text the stretches around possible hits: their words, and the hashes to join."""
    low, six, one = np.uint64(2 ** FILTER_BITS - 1), np.uint64(6), np.uint64(1)

    def listed(bits: np.ndarray) -> np.ndarray:
        return (filter_words[bits >> six] >> (bits & np.uint64(63))) & one

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes = PlainWordHashes()
        for batch, texts in lots(batches):
            each = [text_words(text, hashes) for text in texts]
            ends = np.cumsum([len(w) for w in each])
            words = np.concatenate(each)
            places, values, reaches = [np.zeros(0, np.int64)], [np.zeros(0, np.uint64)], [np.zeros(0, np.int64)]
            for mask in masks:
                found = seeds(words, mask)
                at = np.flatnonzero(listed(found & low))
                at = at[listed(found[at] >> np.uint64(64 - FILTER_BITS)) == 1]
                places.append(at)
                values.append(found[at])
                reaches.append(at + len(mask))
            at, value, reach = (np.concatenate(parts) for parts in (places, values, reaches))
            owner = np.searchsorted(ends, at, "right")
            inside = reach <= ends[np.minimum(owner, len(ends) - 1)]
            order = np.argsort(at[inside], kind="stable")
            at, value, owner = at[inside][order], value[inside][order], owner[inside][order]
            cuts = np.flatnonzero((np.diff(at) > 2 * MARGIN) | (np.diff(owner) > 0)) + 1
            rows, parts, hits = [], [], []
            for a, v, o in zip(np.split(at, cuts), np.split(value, cuts), np.split(owner, cuts)):
                if not len(a):
                    continue
                begin = ends[o[0]] - len(each[o[0]])
                start = max(begin, a[0] - MARGIN)
                rows.append(o[0])
                parts.append(words[start:min(ends[o[0]], a[-1] + SPAN + MARGIN)].view(np.int64))
                hits.append([{"seed": s, "at": p} for s, p in zip(v.view(np.int64).tolist(), (a - start).tolist())])
            if rows:
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).take(pa.array(rows)), pa.array(parts, pa.list_(pa.int64())),
                     pa.array(hits, pa.list_(pa.struct([("seed", pa.int64()), ("at", pa.int32())])))],
                    names=["doc", "words", "hits"])
    return run


def _verified(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Lay item and text side by side and keep the pairs with a stretch of mostly equal words."""
    for batch in batches:
        keep, shares = [], []
        text, item, shift = (batch.column(k) for k in (2, 3, 4))
        for k in range(batch.num_rows):
            a, b, d = np.array(text[k].as_py()), np.array(item[k].as_py()), shift[k].as_py()
            size = min(STRETCH, len(b))
            first, last = max(0, -d), min(len(b), len(a) - d)
            equal = np.concatenate(([0], np.cumsum(a[first + d:last + d] == b[first:last])))
            if len(equal) > size and (best := (equal[size:] - equal[:-size]).max()) >= SHARE * size:
                keep.append(k)
                shares.append(best / size)
        yield pa.RecordBatch.from_arrays([batch.column(0).take(pa.array(keep, pa.int64())),
                                          batch.column(1).take(pa.array(keep, pa.int64())), pa.array(shares, pa.float64())],
                                         names=["doc_id", "item_id", "share"])


def benchmark_overlaps(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Pairs of documents and benchmark items that share a passage.

    Returns ``doc_id``, ``item_id`` and ``share`` (of equal words in the best stretch), one row for
    each pair. Items with the same text count once, under the smallest id. Items of 12 words
    and more are found by spaced masks, shorter ones by eight or five equal words in a row. An item of
    fewer than five words is no passage and matches nothing, like null and empty texts. In scripts
    without spaces every character counts as a word.
    Repeated documents give one row.
    """
    id_type, item_type = documents.schema["doc_id"].dataType, benchmark.schema["item_id"].dataType
    hits = "words array<bigint>, hits array<struct<seed:bigint,at:int>>"
    items = stored(benchmark.groupBy("text").agg(F.min("item_id").alias("item")).select("item", "text")
                   .mapInArrow(_benchmark_words, f"item {item_type.simpleString()}, {hits}"), "benchmark-words")
    item_seeds = items.select("item", F.inline("hits")).select("item", "seed", F.col("at").alias("item_at"))
    stretches = stored(
        documents.select("doc_id", "text")
        .mapInArrow(_candidates(_filter_words(item_seeds), _masks_used(items)), f"doc {id_type.simpleString()}, {hits}")
        .withColumn("stretch", F.monotonically_increasing_id()), "benchmark-candidates")
    aligned = (stretches.select("stretch", F.inline("hits")).join(item_seeds, "seed")
               .select("stretch", "item", (F.col("at") - F.col("item_at")).alias("shift")).distinct())
    compared = (aligned.join(stretches.select("stretch", "doc", "words"), "stretch")
                .join(items.select("item", F.col("words").alias("item_words")), "item")
                .select("doc", "item", "words", "item_words", "shift"))
    return (compared.mapInArrow(_verified, f"doc_id {id_type.simpleString()}, item_id {item_type.simpleString()}, share double")
            .groupBy("doc_id", "item_id").agg(F.max("share").alias("share")))


def without_benchmark(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents that share no passage with the benchmark, with all their columns."""
    found = stored(benchmark_overlaps(documents, benchmark).select(F.col("doc_id").alias("found")).distinct(),
                   "benchmark-documents")
    return documents.join(found, documents["doc_id"].eqNullSafe(found["found"]), "left_anti")
