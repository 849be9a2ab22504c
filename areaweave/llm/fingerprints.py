"""Document fingerprints from a locally consistent parsing.

Deterministic coin tossing turns neighbouring symbols into small labels that differ, and
phrases begin where a label is higher than both neighbours. A phrase's name is a hash of
its symbols; the names are parsed again, so phrases of phrases grow about threefold at
each level. Where a phrase begins depends only on a few symbols around it, so equal
passages get equal names inside, wherever they stand. A fingerprint keeps the smallest
name in each of 64 bins, and the likeness of two fingerprints is their share of equal bins.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from areaweave.llm.tables import LOT_BYTES
from areaweave.llm.words import mix

LEVELS, TOSSES, BINS = 3, 3, 64
EMPTY = np.uint32(0xFFFFFFFF)
#: Powers that tell the places in a phrase apart; phrases are far shorter.
POWERS = np.cumprod(np.full(256, 0x9E3779B97F4A7C15, dtype=np.uint64))


def _parse(symbols: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """One level: names of the phrases, and which of them begin a text. ``first`` marks the symbols that do."""
    # A run of one symbol counts as one symbol, so that neighbours differ.
    runs = np.flatnonzero(first | np.concatenate(([True], symbols[1:] != symbols[:-1])))
    sizes = np.diff(np.append(runs, len(symbols))).astype(np.uint64)
    symbols, first = mix(symbols[runs] * POWERS[1] + sizes), first[runs]
    labels = symbols
    for _ in range(TOSSES):
        before = np.concatenate((labels[:1], labels[:-1]))
        differ = labels ^ before
        differ[first] = 1
        # The lowest bit that differs from the symbol before, and its value here.
        at = np.bitwise_count((differ & (~differ + differ.dtype.type(1))) - differ.dtype.type(1))
        labels = (2 * at + ((labels >> at.astype(labels.dtype)) & labels.dtype.type(1)).astype(np.uint8)).astype(np.uint8)
    higher = labels[1:] > labels[:-1]
    begins = first.copy()
    begins[1:-1] |= higher[:-1] & ~higher[1:] & (labels[1:-1] != labels[2:]) & ~first[2:]
    starts = np.flatnonzero(begins)
    places = np.arange(len(symbols)) - np.repeat(starts, np.diff(np.append(starts, len(symbols))))
    names = np.add.reduceat(symbols * POWERS[places % len(POWERS)], starts) if len(starts) else symbols[:0]
    return mix(names), first[starts]


def fingerprints(texts: list[str]) -> np.ndarray:
    """A row of 64 numbers for each text; an empty text has only empty bins."""
    points = [np.frombuffer(text.encode("utf-32-le", "surrogatepass"), dtype="<u4") for text in texts]
    sizes = np.array([len(p) for p in points])
    filled = np.flatnonzero(sizes)
    bins = np.full((len(texts), BINS), EMPTY, dtype=np.uint32)
    if not len(filled):
        return bins
    symbols = np.concatenate(points).astype(np.uint64)
    first = np.zeros(len(symbols), dtype=bool)
    first[np.concatenate(([0], np.cumsum(sizes[filled])[:-1]))] = True
    for _ in range(LEVELS):
        symbols, first = _parse(symbols, first)
    owners = filled[np.cumsum(first) - 1]
    values = np.minimum(symbols & np.uint64(0xFFFFFFFF), np.uint64(EMPTY - 1)).astype(np.uint32)
    np.minimum.at(bins, (owners, (symbols >> np.uint64(58)).astype(np.int64)), values)
    return bins


def likeness(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Share of equal bins among those that either row fills; 1 for two empty rows."""
    filled = ((a != EMPTY) | (b != EMPTY)).sum(axis=1)
    equal = ((a == b) & (a != EMPTY)).sum(axis=1)
    return np.where(filled, equal / np.maximum(filled, 1), 1.0)


def _ranges(documents: DataFrame) -> tuple[DataFrame, int]:
    """The documents with ``range``, even ranges of ascending ``doc_id``, and their number."""
    count = int(documents.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    number = F.coalesce(F.col("doc_id").cast("double"), F.lit(float("-inf")))
    ids = documents.select(number.alias("number")).filter(number > float("-inf"))
    splits = sorted(set(ids.approxQuantile("number", [k / count for k in range(1, count)], 0.1 / count)))
    bucketizer = Bucketizer(splits=[float("-inf"), *splits, float("inf")], inputCol="number", outputCol="range")
    return bucketizer.transform(documents.select("doc_id", "text", number.alias("number"))).drop("number"), count


def with_next(documents: DataFrame) -> tuple[DataFrame, int]:
    """Sorted ranges in which every document is followed by the next one.

    Each range also holds the first document of the next range, marked ``extra``; after the last
    range comes the first. Only one row per range is copied, and the texts move once.
    """
    ranged, count = _ranges(documents)
    order = F.struct("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    firsts = [(row["range"], row["first"]) for row in
              ranged.groupBy("range").agg(F.min("doc_id").alias("first")).orderBy("range").collect()]
    before = [(first, firsts[k - 1][0]) for k, (_, first) in enumerate(firsts)]
    kind = documents.schema["doc_id"].dataType.simpleString()
    starts = F.broadcast(documents.sparkSession.createDataFrame(before, f"first {kind}, before double"))
    extra = (documents.select("doc_id", "text").join(starts, F.col("doc_id").eqNullSafe(F.col("first")))
             .groupBy("before").agg(F.min(order).alias("row")).select("row.doc_id", "row.text", F.col("before").alias("range")))
    rows = ranged.withColumn("extra", F.lit(False)).unionByName(extra.withColumn("extra", F.lit(True)))
    return rows.repartition(count, "range").sortWithinPartitions("range", "extra", "doc_id", "text"), count


def _edited_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Work through the sorted rows in lots; the last row of a lot waits for the one after it."""
    ids, texts, extras, size = [], [], [], 0

    def done() -> pa.RecordBatch:
        halves = [len(text) // 2 for text in texts[:-1]]
        edited = [text[:len(text) - half] + after[:half] for text, after, half in zip(texts, texts[1:], halves)]
        own, other = fingerprints(texts), fingerprints(edited)
        near_edited, near_next = likeness(own[:-1], other), likeness(own[:-1], own[1:])
        keep = [k for k in range(len(edited)) if not extras[k]]
        print_of = lambda row: row.astype(">u4").tobytes().hex()
        return pa.RecordBatch.from_arrays(
            [pa.array([ids[k] for k in keep], id_type), pa.array([len(texts[k]) for k in keep], pa.int64()),
             pa.array([hashlib.sha256(edited[k].encode("utf-8", "surrogatepass")).hexdigest() for k in keep], pa.string()),
             pa.array([print_of(own[k]) for k in keep], pa.string()), pa.array([print_of(other[k]) for k in keep], pa.string()),
             pa.array(near_edited[keep], pa.float64()), pa.array(near_next[keep], pa.float64())],
            names=["doc_id", "n_chars", "edited_sha256", "fingerprint", "edited_fingerprint", "near_edited", "near_next"])

    for batch in batches:
        id_type = batch.schema.field(0).type
        for doc_id, text, extra in zip(*(batch.column(k).to_pylist() for k in range(3))):
            ids.append(doc_id)
            texts.append(text or "")
            extras.append(extra)
            size += len(texts[-1])
            if size > LOT_BYTES and len(texts) > 1:
                yield done()
                ids, texts, extras = ids[-1:], texts[-1:], extras[-1:]
                size = len(texts[0])
    if len(texts) > 1:
        yield done()


def compare_with_edited(documents: DataFrame) -> DataFrame:
    """Fingerprint every document and an edited text, whose second half comes from the next document.

    Returns ``doc_id``, ``n_chars`` (code points), ``edited_sha256``, ``fingerprint``, ``edited_fingerprint``,
    ``near_edited`` and ``near_next``: the likeness to the edited text and to the next document. Documents
    follow each other by ``doc_id``, then text; a null id comes first, and after the last document comes the
    first. A null text counts as empty. Every row gives a row.
    """
    if documents.isEmpty():
        rows = documents.select("doc_id", "text", F.lit(False).alias("extra"))
    else:
        rows = with_next(documents)[0].select("doc_id", "text", "extra")
    kind = documents.schema["doc_id"].dataType.simpleString()
    return rows.mapInArrow(_edited_rows, f"doc_id {kind}, n_chars bigint, edited_sha256 string, fingerprint string, "
                                         "edited_fingerprint string, near_edited double, near_next double")
