"""Document quality, learned by co-training on two views.

One classifier sees what a text says (its words, the stems it dwells on and the mix of its
characters), the other what is known about it (source, language, length, layout). Both start
from the labelled documents. In each round, either one labels every unlabelled document of the
corpus that it is sure of, and the other learns from the features of these. Labelled documents
held back from the training calibrate the two views and weigh them against each other; the sum
scores every document.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from areaweave.llm.tables import lots, stored
from areaweave.llm.words import WordHashes

#: At most so many labelled documents train the classifiers; the unlabelled ones all take part.
LABELLED = 8_000
ROUNDS = 3
#: A view labels a document for the other one beyond this probability, for either label.
CONFIDENT = 0.98
#: A document stays from this probability on: to lose a good one is worse than to keep a bad one.
KEEP_FROM = 0.3
#: What such a label counts beside a given one, and the most that all of them together count for one
#: feature: given labels prevail wherever there are some, however large the corpus.
PSEUDO_WEIGHT, PSEUDO_MOST = 0.1, 10.0
#: Features of fewer documents only mark single texts.
LEAST_DOCUMENTS = 10
WORD_BITS, STEM_BITS, META_BITS = 16, 15, 10
STEM_LETTERS = 4
STEMS, BYTES = 2 ** WORD_BITS, 2 ** WORD_BITS + 2 ** STEM_BITS
SIZES = (BYTES + 256, 2 ** META_BITS)
#: Scales the joint score of the rare features to the size of the others.
RARE_SCALE = 8.0
FEATURES = "doc_id {}, a array<int>, x array<float>, b array<int>"
#: Rows of features that a task works on at once.
BLOCK = 500


class WordAndStemHashes(WordHashes):
    """For each word without case and punctuation 32 bits of its hash, then 32 bits for its first letters; 0 where nothing is left."""

    def hash(self, word: bytes) -> int:
        letters = "".join(filter(str.isalnum, word.decode("utf-8", "replace").lower()))
        if not letters:
            return 0
        return super().hash(letters.encode()) >> 32 << 32 | super().hash(letters[:STEM_LETTERS].encode()) >> 32


def text_view(text: bytes, hashes: WordAndStemHashes) -> tuple[np.ndarray, np.ndarray]:
    """Which words occur, by hash; the share of each stem, up to a fortieth; the share of each byte value (as a root, to lift rare ones)."""
    found = hashes.of(text)
    found = found[found != 0]
    words = np.unique(found >> np.uint64(64 - WORD_BITS)).astype(np.int64)
    stems, counts = np.unique((found & np.uint64(2 ** 32 - 1)) >> np.uint64(32 - STEM_BITS), return_counts=True)
    shares = np.sqrt(np.bincount(np.frombuffer(text, dtype=np.uint8), minlength=256) / max(len(text), 1))
    used = np.flatnonzero(shares)
    return (np.concatenate((words, stems.astype(np.int64) + STEMS, used + BYTES)),
            # Multiples of 1/1024, whose sums are the same in any order.
            np.round(1024 * np.concatenate((np.ones(len(words)), np.minimum(1, 40 * counts / max(len(found), 1)), 4 * shares[used]))) / 1024)


def metadata_view(text: bytes, source: str | None, language: str | None) -> np.ndarray:
    """Source, language and steps of length and layout, each as one hashed feature."""
    lines, words = text.count(b"\n") + 1, text.split()
    known = [f"source {source}", f"language {language}", f"length {len(text).bit_length()}",
             f"words in a line {(len(words) // lines).bit_length()}", f"letters in a word {len(text) // (len(words) + 1)}",
             f"different words {round(20 * len(set(words)) / (len(words) + 1))}"]
    return np.array([xxhash.xxh64_intdigest(x) % SIZES[1] for x in known], dtype=np.int64)


class Rows(NamedTuple):
    """Features of several documents, one after the other."""

    row: np.ndarray
    column: np.ndarray
    value: np.ndarray
    size: int

    @classmethod
    def of(cls, columns: pa.Array, values: pa.Array | None = None) -> Rows:
        lengths = np.diff(columns.offsets.to_numpy())
        flat = columns.flatten().to_numpy()
        return cls(np.repeat(np.arange(len(lengths)), lengths), flat, np.ones(len(flat)) if values is None else values.flatten().to_numpy(), len(lengths))

    def scores(self, weights: np.ndarray) -> np.ndarray:
        """The weighted sum for each document; the last weight is the constant."""
        return np.bincount(self.row, weights[self.column] * self.value, minlength=self.size) + weights[-1]

    def sums(self, share: np.ndarray, size: int) -> np.ndarray:
        """For each feature its values summed over the documents, each by its share."""
        return np.bincount(self.column, share[self.row] * self.value, minlength=size)

    def documents(self, among: np.ndarray, size: int) -> np.ndarray:
        return np.bincount(self.column[among[self.row]], minlength=size)

    def where(self, kept: np.ndarray) -> Rows:
        used = kept[self.row]
        return Rows((np.cumsum(kept) - 1)[self.row[used]], self.column[used], self.value[used], int(kept.sum()))


class Taught(NamedTuple):
    """What one view's confident labels tell about each feature of the other view; the last place counts the documents."""

    good: np.ndarray
    bad: np.ndarray
    documents: np.ndarray

    @classmethod
    def nothing(cls, size: int) -> Taught:
        return cls(*(np.zeros(size + 1) for _ in range(3)))


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -40, 40)))


def fit(rows: Rows, labels: np.ndarray, size: int, steps: int = 120, penalty: float = 1e-3, rate: float = 0.05) -> np.ndarray:
    """Logistic regression by Adam steps over all rows; the last weight is the constant."""
    weights, first, second = (np.zeros(size + 1) for _ in range(3))
    for step in range(1, steps + 1):
        error = (_sigmoid(rows.scores(weights)) - labels) / max(len(labels), 1)
        slope = rows.sums(error, size + 1) + penalty * weights
        slope[-1] = error.sum()
        first, second = 0.9 * first + 0.1 * slope, 0.99 * second + 0.01 * slope ** 2
        weights -= rate * (first / (1 - 0.9 ** step)) / (np.sqrt(second / (1 - 0.99 ** step)) + 1e-8)
    return weights


def fit_view(rows: Rows, labels: np.ndarray, taught: Taught, size: int) -> np.ndarray:
    """Fit the labelled documents, with the help of what the other view taught.

    A feature of enough labelled documents has a weight of its own, scaled by how unevenly it falls on
    the two labels, given and taught. Features rare among these but not in the corpus only have taught
    labels: their log odds add up to one joint feature, whose weight the labelled documents decide.
    """
    own = [rows.sums(share, size) for share in (labels, 1.0 - labels)]
    totals = [max(labels.sum(), 1), max((1 - labels).sum(), 1)]
    # Taught labels in the proportion of the given ones, as one kind is often easier to be sure of.
    everyone = taught.good[-1] + taught.bad[-1]
    others = [side[:-1] / max(side[-1], 1) * everyone * total / sum(totals) for side, total in zip((taught.good, taught.bad), totals)]
    weight = np.minimum(PSEUDO_WEIGHT, PSEUDO_MOST / np.maximum(others[0] + others[1], 1e-9))

    def log_odds(good: np.ndarray, bad: np.ndarray) -> np.ndarray:
        few = 2 / sum(totals)
        return np.log(good / totals[0] + few) - np.log(bad / totals[1] + few)

    common = rows.documents(np.ones(rows.size, dtype=bool), size) >= LEAST_DOCUMENTS
    scale = np.where(common, np.abs(log_odds(own[0] + weight * others[0], own[1] + weight * others[1])), 0)
    rare = np.where(~common & (taught.documents[:-1] >= LEAST_DOCUMENTS), log_odds(weight * others[0], weight * others[1]), 0) / RARE_SCALE
    if min(taught.good[-1], taught.bad[-1]) < LEAST_DOCUMENTS:
        rare[:] = 0
    used = common[rows.column]
    joint = rows.scores(np.append(rare, 0))
    scaled = Rows(np.concatenate((rows.row[used], np.arange(rows.size))),
                  np.concatenate((rows.column[used], np.full(rows.size, size))),
                  np.concatenate(((rows.value * scale[rows.column])[used], joint)), rows.size)
    weights = fit(scaled, labels, size + 1)
    return np.append(weights[:size] * scale + weights[size] * rare, weights[-1])


class QualityModel(NamedTuple):
    text: np.ndarray
    metadata: np.ndarray
    #: Factors of the two views' scores, and the constant.
    blend: np.ndarray

    def probabilities(self, views: tuple[Rows, Rows]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Of the text view, the metadata view and both together, for each document."""
        a, b = views[0].scores(self.text), views[1].scores(self.metadata)
        return _sigmoid(a), _sigmoid(b), _sigmoid(self.blend[0] * a + self.blend[1] * b + self.blend[2])


def _feature_columns(texts: list[bytes], sources: list, languages: list, hashes: WordAndStemHashes) -> list[pa.Array]:
    content = [text_view(text, hashes) for text in texts]
    layout = [metadata_view(*row) for row in zip(texts, sources, languages)]
    return [pa.array([c for c, _ in content], pa.list_(pa.int32())), pa.array([v.astype(np.float32) for _, v in content], pa.list_(pa.float32())),
            pa.array(layout, pa.list_(pa.int32()))]


def _views(a: pa.Array, x: pa.Array, b: pa.Array) -> tuple[Rows, Rows]:
    return Rows.of(a, x), Rows.of(b)


def quality_features(documents: DataFrame) -> DataFrame:
    """Store the features of both views for every document, as each round of the training reads them.

    A null text counts as an empty one; a null source or language is a value like any other.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes = WordAndStemHashes()
        for batch, texts in lots(batches):
            columns = _feature_columns(texts, batch.column(2).to_pylist(), batch.column(3).to_pylist(), hashes)
            yield pa.RecordBatch.from_arrays([batch.column(0), *columns], names=["doc_id", "a", "x", "b"])

    kind = documents.schema["doc_id"].dataType.simpleString()
    return stored(documents.select("doc_id", "text", "source", "lang").mapInArrow(run, FEATURES.format(kind)), "quality-features")


def exchange_labels(unlabelled: DataFrame, weights: list[np.ndarray]) -> tuple[Taught, Taught]:
    """Let each view label all documents that it is sure of, and sum up the features that the other view sees in these.

    Only these sums, of a fixed number of features, come back.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = [np.zeros((3, size + 1)) for size in SIZES]
        for batch in batches:
            for start in range(0, batch.num_rows, BLOCK):
                views = _views(*batch.slice(start, BLOCK).columns)
                for learner, teacher in ((0, 1), (1, 0)):
                    sure = _sigmoid(views[teacher].scores(weights[teacher]))
                    good, bad = sure >= CONFIDENT, sure <= 1 - CONFIDENT
                    rows, size = views[learner], SIZES[learner]
                    sums[learner][:, :-1] += (rows.sums(good, size), rows.sums(bad, size), rows.documents(good | bad, size))
                    sums[learner][:, -1] += (good.sum(), bad.sum(), (good | bad).sum())
        for view, found in enumerate(sums):
            used = np.flatnonzero(found[2])
            yield pa.RecordBatch.from_arrays([pa.array(np.full(len(used), view)), pa.array(used), *(pa.array(side[used]) for side in found)],
                                             names=["view", "feature", "good", "bad", "documents"])

    found = (unlabelled.select("a", "x", "b").mapInArrow(run, "view bigint, feature bigint, good double, bad double, documents double")
             .groupBy("view", "feature").agg(F.sum("good").alias("good"), F.sum("bad").alias("bad"), F.sum("documents").alias("documents")).toPandas())
    taught = (Taught.nothing(SIZES[0]), Taught.nothing(SIZES[1]))
    for view, rows in found.groupby("view"):
        for name in Taught._fields:
            getattr(taught[view], name)[rows["feature"].to_numpy()] = rows[name].to_numpy()
    return taught


def train_quality(features: DataFrame, labels: DataFrame) -> QualityModel:
    """Learn which documents are good: of high quality and not toxic.

    Takes the result of ``quality_features``. At most ``LABELLED`` labelled documents are fitted, those
    with the lowest hash of their id; all other documents take part in the exchange of labels. Every fifth
    labelled document is held back for the calibration. Labels with a null count as missing. Without
    enough labels of both kinds the model has only constants, and keeps everything unless most labels are bad.
    """
    good = ((F.col("quality") == 1) & (F.col("toxic") == 0)).cast("int")
    draw = F.xxhash64("doc_id")
    chosen = (labels.groupBy("doc_id").agg(F.min(good).alias("good")).filter("doc_id is not null and good is not null")
              .orderBy(draw, "doc_id").limit(LABELLED))
    chosen = stored(chosen, "quality-labels")
    # Repeated rows of one document count once.
    table = (features.join(F.broadcast(chosen), "doc_id").groupBy("doc_id", "good").agg(F.min(F.struct("a", "x", "b")).alias("f"))
             .select(draw.alias("draw"), F.col("good").cast("double"), "f.a", "f.x", "f.b").toArrow().sort_by("draw").combine_chunks())
    labelled = np.asarray(table["good"], dtype=np.float64)
    if len(labelled) < 10 or len(set(labelled.tolist())) < 2:
        constant = 5.0 if not len(labelled) or labelled.mean() >= 0.5 else -5.0
        return QualityModel(*(np.zeros(size + 1) for size in SIZES), np.array([0.0, 0.0, constant]))
    views = _views(*(pa.concat_arrays(table[name].chunks) for name in ("a", "x", "b")))
    held = np.arange(len(labelled)) % 5 == 0
    train = [view.where(~held) for view in views]
    unlabelled = features.join(F.broadcast(chosen), "doc_id", "left_anti")
    taught = (Taught.nothing(SIZES[0]), Taught.nothing(SIZES[1]))
    for turn in range(ROUNDS):
        weights = [fit_view(rows, labelled[~held], known, size) for rows, known, size in zip(train, taught, SIZES)]
        if turn < ROUNDS - 1:
            taught = exchange_labels(unlabelled, weights)
    scores = np.stack([view.where(held).scores(w) for view, w in zip(views, weights)], axis=1)
    pairs = Rows(np.repeat(np.arange(len(scores)), 2), np.tile([0, 1], len(scores)), scores.ravel(), len(scores))
    return QualityModel(*weights, fit(pairs, labelled[held], 2, 800))


def score_quality(features: DataFrame, model: QualityModel) -> DataFrame:
    """Score every document: ``doc_id``, ``text_quality``, ``metadata_quality``, ``quality`` and ``keep`` (from ``KEEP_FROM``).

    Takes the result of ``quality_features``; repeated rows give repeated results.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, BLOCK):
                part = batch.slice(start, BLOCK)
                found = model.probabilities(_views(*part.columns[1:]))
                yield pa.RecordBatch.from_arrays([part.column(0), *map(pa.array, found), pa.array(found[2] >= KEEP_FROM)],
                                                 names=["doc_id", "text_quality", "metadata_quality", "quality", "keep"])

    kind = features.schema["doc_id"].dataType.simpleString()
    return features.select("doc_id", "a", "x", "b").mapInArrow(
        run, f"doc_id {kind}, text_quality double, metadata_quality double, quality double, keep boolean")


def good_documents(documents: DataFrame, model: QualityModel) -> DataFrame:
    """The documents that the model keeps, with all their columns."""
    places = [documents.columns.index(name) for name in ("text", "source", "lang")]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes = WordAndStemHashes()
        for batch, texts in lots(batches, places[0]):
            columns = _feature_columns(texts, *(batch.column(k).to_pylist() for k in places[1:]), hashes)
            yield batch.filter(pa.array(model.probabilities(_views(*columns))[2] >= KEEP_FROM))

    return documents.mapInArrow(run, documents.schema)
