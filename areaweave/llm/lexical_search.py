"""Ranked lexical search for a stated set of items, with the documents streamed through the items' index.

The search is turned round: not the documents are indexed but the items' terms. That index is small and
goes to every task, where each document's term counts pass through it. A task keeps a heap of the
best documents for each item, and the heaps are merged at the end. So no document is compared with another
document, and what leaves a task does not grow with the number of its documents.

Weights are whole numbers, so the scores do not depend on the order in which they are summed.
"""

from __future__ import annotations

import heapq
import math
from collections import Counter
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from areaweave.llm.tables import lots, stored

#: Bytes of item texts that are searched for together; more items take further passes over the documents.
BLOCK_BYTES = 8_000_000
#: Scores that a task holds at once.
SCORES_AT_ONCE = 2_000_000
#: ASCII letters and digits make terms, with A to Z lower-cased, as do all other characters from U+0080 on.
FOLD = bytes(b if b >= 0x80 or chr(b).isalnum() else 0x20 for b in bytes(range(256)).lower())


def terms(text: bytes) -> list[bytes]:
    return text.translate(FOLD).split()


class ItemIndex:
    """For each term of the items, in which items it stands and how often."""

    def __init__(self, texts: list[str | None]):
        self.size = len(texts)
        postings: dict[bytes, list[tuple[int, int]]] = {}
        for item, text in enumerate(texts):
            for term, times in Counter(terms((text or "").encode())).items():
                postings.setdefault(term, []).append((item, times))
        self.place = {term: k for k, term in enumerate(postings)}
        self.postings = [tuple(np.array(x, dtype=np.int64) for x in zip(*found)) for found in postings.values()]


class BestDocuments:
    """A heap of the ``limit`` best documents for each item: highest score first, then lowest id."""

    def __init__(self, items: int, limit: int):
        self.limit = limit
        self.heaps: list[list[tuple[int, int]]] = [[] for _ in range(items)]
        # Score and negated id of each full heap's last document; anything above 0 enters one that is not full.
        self.score, self.id = np.zeros(items, np.int64), np.full(items, np.iinfo(np.int64).max)

    def add(self, ids: np.ndarray, scores: np.ndarray) -> None:
        """Take in documents, with a row of scores each."""
        turned = -ids
        floor = self.score
        if len(ids) > self.limit:  # what is not among the best of these documents cannot be among the best of all
            floor = np.maximum(floor, np.partition(scores, -self.limit, axis=0)[-self.limit])
        better = (scores >= floor) & (scores > 0) & ((scores > self.score) | (turned[:, None] > self.id))
        for item, row in zip(*(x.tolist() for x in np.nonzero(better.T))):
            heap, found = self.heaps[item], (int(scores[row, item]), int(turned[row]))
            if len(heap) < self.limit:
                heapq.heappush(heap, found)
            elif found > heap[0]:
                heapq.heapreplace(heap, found)
        for item, heap in enumerate(self.heaps):
            if len(heap) == self.limit:
                self.score[item], self.id[item] = heap[0]


def search(documents: DataFrame, items: DataFrame, limit: int = 20) -> DataFrame:
    """The ``limit`` best documents for each item: ``item_id``, ``rank`` (from 1), ``doc_id`` and ``score``.

    Terms are runs of ASCII letters and digits and of characters beyond ASCII, in lower case. Rare terms weigh more, and
    repeats in a long document count less. Documents without a term of the item are not ranked; equal scores
    go by ascending ``doc_id``, which must be a number (null first). A null text has no terms. Repeated documents are
    ranked one by one; so is every row of ``items``, also if it repeats an id. Other columns are left out.
    """
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = 1 + size // BLOCK_BYTES
    block_of = F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks))
    found = (_search_block(documents, items.filter(block_of == k), limit) for k in range(blocks))
    return reduce(DataFrame.unionByName, found)


def _search_block(documents: DataFrame, items: DataFrame, limit: int) -> DataFrame:
    rows = items.select("item_id", "text").collect()
    spark = documents.sparkSession
    index = spark.sparkContext.broadcast(ItemIndex([row.text for row in rows]))
    counts = stored(_term_counts(documents, index), "term-counts")
    n, total = counts.filter("n_terms > 0").agg(F.count("*"), F.sum("n_terms")).first()
    holders = counts.select(F.explode("terms").alias("term")).groupBy("term").count()
    weights = np.zeros(len(index.value.postings), np.int64)
    for term, documents_with in holders.collect():  # a row for each term of the items at most
        weights[term] = math.floor(1000 * math.log((2 * n + 2) / (2 * documents_with + 1)))
    names = spark.createDataFrame([(k, row.item_id) for k, row in enumerate(rows)],
                                  T.StructType([T.StructField("item", T.IntegerType()), items.schema["item_id"]]))
    best = _best_documents(counts, index, weights, int(n), int(total or 0), limit)
    order = Window.partitionBy("item").orderBy(F.desc("score"), F.asc_nulls_first("doc_id"))
    ranked = best.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= limit)
    return ranked.join(F.broadcast(names), "item").select("item_id", "rank", "doc_id", "score")


def _term_counts(documents: DataFrame, index) -> DataFrame:
    """Each document's number of terms, and those that the items have, with their counts."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        place = index.value.place
        for batch, texts in lots(batches):
            sizes, found, times, bounds = [], [], [], [0]
            for text in texts:
                words = terms(text)
                sizes.append(len(words))
                for word, count in Counter(words).items():
                    if word in place:
                        found.append(place[word])
                        times.append(count)
                bounds.append(len(found))
            lists = [pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), pa.array(x, pa.int32())) for x in (found, times)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(sizes, pa.int64()), *lists], ["0", "1", "2", "3"])

    return documents.select(F.col("doc_id").cast("bigint"), "text").mapInArrow(
        run, "doc_id bigint, n_terms bigint, terms array<int>, times array<int>")


def _best_documents(counts: DataFrame, index, weights: np.ndarray, n: int, total: int, limit: int) -> DataFrame:
    """The best documents of each task for each item."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        items = index.value
        best = BestDocuments(items.size, limit)
        at_once = max(1, SCORES_AT_ONCE // max(1, items.size))
        for whole in batches:
            for start in range(0, len(whole), at_once):
                batch = whole.slice(start, at_once)
                best.add(_ids(batch.column(0)), _scores(batch, items, weights, n, total))
        found = [(item, None if turned == NULL_ID else -turned, score) for item, heap in enumerate(best.heaps) for score, turned in heap]
        yield pa.RecordBatch.from_arrays([pa.array(x, kind) for x, kind in zip(
            zip(*found) if found else ([], [], []), (pa.int32(), pa.int64(), pa.int64()))], ["0", "1", "2"])

    return counts.mapInArrow(run, "item int, doc_id bigint, score bigint")


#: A null id comes before all others; negated, it is the highest number.
NULL_ID = np.iinfo(np.int64).max


def _ids(column: pa.Array) -> np.ndarray:
    return column.fill_null(-NULL_ID).to_numpy()


def _scores(batch: pa.RecordBatch, items: ItemIndex, weights: np.ndarray, n: int, total: int) -> np.ndarray:
    """A row of scores for each document, one score for each item."""
    sizes = batch.column(1).to_numpy()
    found, times = (batch.column(k).flatten().to_numpy().astype(np.int64) for k in (2, 3))
    document = np.repeat(np.arange(len(batch)), batch.column(2).value_lengths().to_numpy())
    length = 100 - 25 + (25 * sizes * n) // max(1, total)
    values = weights[found] * ((1_000_000_000 * times) // (1000 * times + 12 * length[document]))
    order = np.argsort(found, kind="stable")
    starts = np.flatnonzero(np.diff(found[order], prepend=-1))
    scores = np.zeros((len(batch), items.size), np.int64)
    for places in np.split(order, starts[1:]) if len(order) else []:
        holding, repeats = items.postings[found[places[0]]]
        scores[document[places][:, None], holding] += values[places][:, None] * repeats
    return scores
