"""Alignment of two tokenizers over the same texts, and how often their tokens end together.

Both token sequences of a text cover the same bytes. A place where a token of each ends is a
shared cut. The cuts are found by halving: a shared cut near the middle of an interval, located
by bisection in the other sequence's ends, splits it in two, and an interval without a shared
cut is a group of tokens that belong together. All texts of a lot are halved side by side.

The tokens that end at a cut are linked. Links are counted over the whole corpus: each block of
texts brings its own list of distinct pairs, which alone is shuffled, never one row for each link.
"""

from __future__ import annotations

import hashlib
import json
import os
import re
from collections.abc import Iterator, Sequence
from functools import lru_cache
from itertools import chain
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from areaweave.llm.pieces import SPACE
from areaweave.llm.tables import lots, stored
from areaweave.llm.word_merges import WHITE_SPACE

#: Links of texts that share one list of distinct pairs; a longer text has a block of its own.
BLOCK_LINKS = 1_000_000
#: Characters of text parts whose groups a Python worker remembers; a full memory keeps the parts in use.
REMEMBERED_CHARACTERS = 2_000_000
#: New parts that are aligned side by side, as each takes much more memory until its groups are written.
ALIGNED_TOGETHER = 10_000


class TokenPair:
    """The two tokenizers: a byte-level vocabulary (A, its JSON text) and a SentencePiece model that puts a space in front (B)."""

    def __init__(self, vocabulary: str, model: bytes):
        spec = json.loads(vocabulary)
        if spec["normalizer"] or spec["pre_tokenizer"]["type"] != "ByteLevel" or spec["pre_tokenizer"]["add_prefix_space"]:
            raise ValueError("only byte-level vocabularies without normalisation are supported")
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")  # a task has one core
        self.a = Tokenizer.from_str(vocabulary)
        self.a.encode_special_tokens = True
        self.b = SentencePieceProcessor(model_proto=model)
        # Bytes that print in Latin-1 stand for themselves, the others for the characters from 256 on.
        printed = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
        others = [b for b in range(256) if b not in printed]
        byte_of = {chr(b): b for b in printed} | {chr(256 + k): b for k, b in enumerate(others)}
        a_bytes = [b""] * self.a.get_vocab_size()
        for token, i in spec["model"]["vocab"].items():
            a_bytes[i] = bytes(map(byte_of.__getitem__, token))
        if not {bytes([b]) for b in range(256)}.issubset(a_bytes):
            raise ValueError("a token for each byte is needed, so that no text is changed")
        self.b_bytes = [bytes([int(piece[3:5], 16)]) if self.b.is_byte(i) else piece.replace(SPACE, " ").encode()
                        for i, piece in enumerate(map(self.b.id_to_piece, range(self.b.get_piece_size())))]
        if any(b" " in piece.lstrip(b" ") for piece in self.b_bytes):
            raise ValueError("only models whose pieces have no space after another character are supported")
        self.lengths = [np.array(list(map(len, surface))) for surface in (a_bytes, self.b_bytes)]
        # Each id as text with what may follow it: another token, the other side or the next group, the end.
        self.written = [str(i) + end for surface, ends in ((a_bytes, ",|"), (self.b_bytes, (",", ";", "")))
                        for i in range(len(surface)) for end in ends]

    def encode(self, texts: Sequence[str]) -> tuple[list[list[int]], list[list[int]]]:
        """Ids by A of a space and each text, and by B of the text; none for texts that B does not keep byte by byte."""
        found_a = [found.ids for found in self.a.encode_batch_fast([" " + text for text in texts], add_special_tokens=False)]
        found_b = self.b.encode(list(texts), num_threads=1)
        sources = [b" " + text.encode() if text else b"" for text in texts]
        bounds = np.cumsum([0, *map(len, found_b)])
        covered = np.append(0, np.cumsum(self.lengths[1][np.fromiter(chain.from_iterable(found_b), np.int64, bounds[-1])]))[bounds]
        all_kept = b"".join(map(self.b_bytes.__getitem__, chain.from_iterable(found_b))) == b"".join(sources)
        if not all_kept or (covered[1:] != np.cumsum(list(map(len, sources)))).any():
            for k, source in enumerate(sources):
                if b"".join(map(self.b_bytes.__getitem__, found_b[k])) != source:
                    found_b[k] = []
        for k, ids in enumerate(found_b):
            if not ids:
                found_a[k] = []
        return found_a, found_b


class Alignment(NamedTuple):
    """Tokens of several texts in a row, and the numbers of the last A and B token of each group."""

    a: np.ndarray
    b: np.ndarray
    a_last: np.ndarray
    b_last: np.ndarray


def shared_cuts(a_ends: np.ndarray, b_ends: np.ndarray, known: np.ndarray) -> np.ndarray:
    """Numbers of all ``a_ends`` that are also in ``b_ends``; both ascend, and ``known`` are such numbers, the last one included."""
    cuts = [known]
    low, high = np.concatenate(([0], known[:-1] + 1)), known
    while len(low := low[keep := low < high]):
        high = high[keep]
        middle, cut = (low + high) // 2, np.full(len(low), -1)
        open_, reach = np.arange(len(low)), 1
        while len(open_):
            # Nearest first: half of the reach after the middle, then the half before it.
            steps = np.arange(2 * reach)
            near = middle[open_, None] + np.where(steps % 2, -(steps + 1) // 2, steps // 2)
            inside = (near >= low[open_, None]) & (near < high[open_, None])
            ends = a_ends[np.where(inside, near, 0)]
            hit = inside & (b_ends[np.searchsorted(b_ends, ends)] == ends)
            first = hit.argmax(axis=1)
            found = hit[np.arange(len(open_)), first]
            cut[open_[found]] = near[found, first[found]]
            all_seen = (middle[open_] - reach <= low[open_]) & (middle[open_] + reach >= high[open_])
            open_, reach = open_[~found & ~all_seen], reach * 2
        # Without a shared cut an interval is a whole group; others are halved at theirs.
        split = cut >= 0
        low, high, cut = low[split], high[split], cut[split]
        cuts.append(cut)
        low, high = np.concatenate((low, cut + 1)), np.concatenate((cut, high))
    return np.sort(np.concatenate(cuts))


def align(pair: TokenPair, found_a: list[list[int]], found_b: list[list[int]]) -> Alignment:
    """Align the tokens of several texts at once; a text's end is a cut by itself."""
    a, b = (np.fromiter(chain.from_iterable(found), np.int64) for found in (found_a, found_b))
    a_ends, b_ends = np.cumsum(pair.lengths[0][a]), np.cumsum(pair.lengths[1][b])
    ends = np.cumsum([len(ids) for ids in found_a if ids], dtype=np.int64) - 1
    a_last = shared_cuts(a_ends, b_ends, ends) if len(ends) else ends
    return Alignment(a, b, a_last, np.searchsorted(b_ends, a_ends[a_last]))


def written_groups(pair: TokenPair, found: Alignment, text_ends: np.ndarray) -> tuple[list[str], np.ndarray]:
    """Every token as text in the order ``a1,a2|b1;a3|b2,b3``, and the place of each text's end (``text_ends``: its last group)."""
    a_sizes, b_sizes = np.diff(found.a_last, prepend=-1), np.diff(found.b_last, prepend=-1)
    order = np.empty(len(found.a) + len(found.b), dtype=np.int64)
    a_ends, b_ends = np.zeros(len(found.a), np.int64), np.zeros(len(found.b), np.int64)
    a_ends[found.a_last], b_ends[found.b_last] = 1, 1
    b_ends[found.b_last[text_ends]] = 2
    order[np.arange(len(found.a)) + np.repeat(np.cumsum(b_sizes) - b_sizes, a_sizes)] = found.a * 2 + a_ends
    order[np.arange(len(found.b)) + np.repeat(np.cumsum(a_sizes), b_sizes)] = len(pair.lengths[0]) * 2 + found.b * 3 + b_ends
    return list(map(pair.written.__getitem__, order.tolist())), found.a_last[text_ends] + found.b_last[text_ends] + 2


class Part(NamedTuple):
    """What a part of a text adds to it; without groups, a tokenizer changes the part."""

    groups: str
    links: bytes
    n_a: int
    n_b: int


class PartMemory:
    """Groups of the parts of texts, each distinct part aligned once.

    A part begins with a space after another character. No token of either side crosses such a place, so
    every part ends at a shared cut.
    """

    PARTS = re.compile(f"(?s)(?<=[^{WHITE_SPACE}])(?= .)")
    #: Other texts can be cut at every space.
    UNEVEN = re.compile(f"(?:\\A|[{WHITE_SPACE}]) | \\Z")

    def __init__(self, pair: TokenPair):
        self.pair = pair
        self.known: dict[str, Part] = {}
        self.remembered = 0

    def parts(self, text: str) -> list[str]:
        """The parts of the text with a space in front, each without its first space."""
        return [part[1:] for part in self.PARTS.split(" " + text)] if self.UNEVEN.search(text) else text.split(" ")

    def clear(self) -> None:
        self.known, self.remembered = {}, 0

    def of(self, texts: list[str]) -> list[list[Part]]:
        """The parts of each text."""
        cut = [self.parts(text) for text in texts]
        used = set(chain.from_iterable(cut))
        if self.remembered > REMEMBERED_CHARACTERS:
            self.known = {part: self.known[part] for part in used.intersection(self.known)}
            self.remembered = sum(map(len, self.known))
        new = list(used.difference(self.known))
        self.remembered += sum(map(len, new))
        for start in range(0, len(new), ALIGNED_TOGETHER):
            some = new[start:start + ALIGNED_TOGETHER]
            self.known.update(zip(some, self._align(some)))
        return [list(map(self.known.__getitem__, parts)) for parts in cut]

    def _align(self, texts: list[str]) -> Iterator[Part]:
        found_a, found_b = self.pair.encode(texts)
        found = align(self.pair, found_a, found_b)
        sizes = _groups_of_each(found, found_a)
        written, ends = written_groups(self.pair, found, np.cumsum(sizes)[sizes > 0] - 1)
        links = (found.a[found.a_last] << 32 | found.b[found.b_last]).tobytes()
        start = link = 0
        each_end = iter(ends.tolist())
        for a, b, size in zip(found_a, found_b, sizes.tolist()):
            end = next(each_end) if size else start
            yield Part("".join(written[start:end]), links[link:link + 8 * size], len(a), len(b))
            start, link = end, link + 8 * size


def _groups_of_each(found: Alignment, found_a: list[list[int]]) -> np.ndarray:
    return np.diff(np.searchsorted(found.a_last, np.cumsum([len(ids) for ids in found_a])), prepend=0)


@lru_cache(maxsize=1)
def parts_of(vocabulary: str, model: bytes) -> PartMemory:
    """The tokenizers, which a Python worker keeps from one task to the next."""
    return PartMemory(TokenPair(vocabulary, model))


def _read(vocabulary_path: str, model_path: str) -> tuple[str, bytes]:
    with open(vocabulary_path, encoding="utf-8") as vocabulary, open(model_path, "rb") as model:
        return vocabulary.read(), model.read()


def align_tokens(documents: DataFrame, vocabulary_path: str, model_path: str) -> DataFrame:
    """The aligned groups of every document: ``doc_id`` and ``groups``, an array of ``a`` ids, ``b`` ids and the
    byte ``end`` in the text with a space in front.

    Texts that are null or empty, or that one of the tokenizers changes, have no groups. Repeated rows
    give repeated results; other columns are left out.
    """
    files = _read(vocabulary_path, model_path)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pair = parts_of(*files).pair
        for batch, raw in lots(batches):
            found_a, found_b = pair.encode([text.decode("utf-8", "replace") for text in raw])
            found = align(pair, found_a, found_b)
            lists = [pa.ListArray.from_arrays(pa.array(np.append(0, last + 1), pa.int32()), pa.array(ids, pa.int32()))
                     for ids, last in ((found.a, found.a_last), (found.b, found.b_last))]
            sizes = _groups_of_each(found, found_a)
            ends = np.cumsum(pair.lengths[0][found.a])[found.a_last]
            text_ends = np.cumsum([len(text) + 1 if size else 0 for text, size in zip(raw, sizes)])
            ends -= np.repeat(np.append(0, text_ends[:-1]), sizes)
            groups = pa.StructArray.from_arrays([*lists, pa.array(ends, pa.int64())], ["a", "b", "end"])
            bounds = pa.array(np.append(0, np.cumsum(sizes)), pa.int32())
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.ListArray.from_arrays(bounds, groups)], ["0", "1"])

    kind = documents.schema["doc_id"].dataType.simpleString()
    return documents.select("doc_id", "text").mapInArrow(run, f"doc_id {kind}, groups array<struct<a array<int>, b array<int>, end bigint>>")


def link_statistics(documents: DataFrame, vocabulary_path: str, model_path: str) -> DataFrame:
    """How well the two tokenizers agree in each document, judged by the links of the whole corpus.

    Returns ``doc_id``, the numbers of tokens ``n_a`` and ``n_b``, of groups and of links, ``n_best`` (links whose pair
    is the most frequent of its B id, ties included), ``count_sum`` (the corpus-wide count of each link's pair, summed) and
    ``groups_sha256`` of the groups written as ``a1,a2|b1;a3|b2,b3``. Documents as ``align_tokens`` leaves without groups
    have zeros and an empty digest.
    """
    blocks = stored(_blocks(documents, _read(vocabulary_path, model_path)), "token-links")
    pairs = blocks.select("block", F.posexplode(F.arrays_zip("pairs", "totals")).alias("place", "of")).select("block", "place", "of.*")
    counts = pairs.groupBy("pairs").agg(F.sum("totals").alias("n"))
    b_id = F.col("pairs").bitwiseAND(F.lit(0xFFFFFFFF))
    best = counts.groupBy(b_id.alias("b_id")).agg(F.max("n").alias("most"))
    judged = counts.join(best, b_id == F.col("b_id")).select("pairs", "n", (F.col("n") == F.col("most")).cast("bigint").alias("best"))
    # A block has a bounded number of pairs, each with one row here.
    in_order = F.array_sort(F.collect_list(F.struct("place", "n", "best")))
    values = pairs.join(judged, "pairs").groupBy("block").agg(in_order["n"].alias("n"), in_order["best"].alias("best"))
    kind = documents.schema["doc_id"].dataType.simpleString()
    return (blocks.join(values, "block", "left").select("documents", "links", "n", "best").mapInArrow(
        _sums, f"doc_id {kind}, n_a bigint, n_b bigint, n_groups bigint, n_links bigint, n_best bigint, count_sum bigint, groups_sha256 string"))


def _sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Documents of blocks, with the sums over their links of what is known of each pair."""
    for batch in batches:
        for k in range(len(batch)):
            documents, links, *values = (column.slice(k, 1).flatten() for column in batch.columns)
            doc_id, n_a, n_b, size, digest = documents.flatten()
            ends = np.cumsum(size.to_numpy())
            count_sum, n_best = (np.diff(np.append(0, np.cumsum(value.to_numpy()[links.to_numpy()]))[ends], prepend=0) for value in values)
            yield pa.RecordBatch.from_arrays([doc_id, n_a, n_b, size, size, pa.array(n_best), pa.array(count_sum), digest], list("01234567"))


def _blocks(documents: DataFrame, files: tuple[str, bytes]) -> DataFrame:
    """Blocks of documents with their links, as numbers in the block's list of distinct pairs (A id times 2 ** 32, plus B id)."""
    kind = documents.schema["doc_id"].dataType.simpleString()
    schema = (f"block bigint, documents array<struct<doc_id {kind}, n_a bigint, n_b bigint, n_groups bigint, groups_sha256 string>>, "
              "links array<int>, pairs array<bigint>, totals array<bigint>")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        memory = parts_of(*files)
        number = TaskContext.get().partitionId() << 32
        rows: list[list[pa.Array]] = []
        links: list[np.ndarray] = []

        def block() -> pa.RecordBatch:
            nonlocal number
            distinct, places, totals = np.unique(np.concatenate(links), return_inverse=True, return_counts=True)
            columns = [pa.concat_arrays(parts) for parts in zip(*rows)]
            documents = pa.StructArray.from_arrays(columns, ["doc_id", "n_a", "n_b", "n_groups", "groups_sha256"])
            number += 1
            one = lambda values: pa.ListArray.from_arrays(pa.array([0, len(values)], pa.int32()), values)
            return pa.RecordBatch.from_arrays([pa.array([number], pa.int64()), one(documents), one(pa.array(places, pa.int32())),
                                               one(pa.array(distinct, pa.int64())), one(pa.array(totals, pa.int64()))],
                                              ["block", "documents", "links", "pairs", "totals"])

        for batch, raw in lots(batches):
            found = memory.of([text.decode("utf-8", "replace") for text in raw])
            each_links = [[part.links for part in parts] for parts in found]
            for k, of_parts in enumerate(each_links):
                if b"" in of_parts:  # a tokenizer changes the text
                    found[k], each_links[k] = [], []
            groups = [";".join([part.groups for part in parts]) for parts in found]
            each = [np.frombuffer(b"".join(of_parts), np.int64) for of_parts in each_links]
            rows.append([batch.column(0), *(pa.array(column, pa.int64()) for column in (
                (sum([part.n_a for part in parts]) for parts in found), (sum([part.n_b for part in parts]) for parts in found), map(len, each))),
                pa.array([hashlib.sha256(text.encode()).hexdigest() if text else "" for text in groups], pa.string())])
            links += each
            if sum(map(len, links)) >= BLOCK_LINKS:
                yield block()
                rows, links = [], []
        if rows:
            yield block()
        memory.clear()  # a worker that waits should hold little

    return documents.select("doc_id", "text").mapInArrow(run, schema)
