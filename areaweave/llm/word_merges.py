"""Byte-pair encoding of whole texts by an index from each symbol pair to its places, and decoding.

The new distinct words of a partition are merged together. The index holds, for every pair that
has a merge rule, all places where the pair stands. The rules are applied in ascending rank; each
merge updates only the lists of the pairs beside it. Texts are cut at spaces first, so a word
that occurs again costs one look-up.
"""

from __future__ import annotations

import hashlib
import json
import re
from collections import Counter
from collections.abc import Callable, Iterable, Iterator, Sequence
from contextlib import contextmanager
from functools import lru_cache
from heapq import heapify, heappop, heappush
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

from areaweave.llm.tables import lots

#: Characters of text whose ids are remembered by a Python worker; a full memory is emptied.
REMEMBERED_CHARACTERS = 12_000_000
#: New parts of texts that are merged together at most.
LEARNED_TOGETHER = 500_000
#: Pairs at fewer places are merged one by one.
FEW_PLACES = 24
MERGED_AWAY = -1
#: These control characters part words for ``str.split``, but are no white space in Unicode.
SEPARATORS = re.compile("[\x1c-\x1f]")
WHITE_SPACE = r"\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
GAPS = re.compile(f"[{WHITE_SPACE}]+")


def _between_gaps(text: str) -> list[str]:
    return list(filter(None, GAPS.split(text))) if SEPARATORS.search(text) else text.split()


class PairMerges:
    """Merge rules ``(first, second, merged)`` of symbol numbers below ``size``, in order of rank."""

    def __init__(self, rules: Sequence[tuple[int, int, int]], size: int):
        self.rules, self.gap = rules, size
        self.width = size + 1
        self.ranks = {first * self.width + second: rank for rank, (first, second, _) in enumerate(rules)}
        last_made: dict[int, int] = {}
        for rank, (_, _, merged) in enumerate(rules):
            last_made[merged] = rank
        if any(last_made.get(part, -1) >= rank for rank, rule in enumerate(rules) for part in rule[:2]):
            raise ValueError("a merge rule comes before a rule that makes one of its parts")
        keys = np.fromiter(self.ranks, dtype=np.int64, count=len(self.ranks))
        order = np.argsort(keys)
        self.keys, self.key_ranks = keys[order], np.fromiter(self.ranks.values(), np.int64, len(keys))[order]

    def _note(self, index: dict[int, list[int]], pairs: np.ndarray, places: np.ndarray) -> None:
        """Put the places of pairs that have a rule into the index, by the rule's rank."""
        at = np.minimum(np.searchsorted(self.keys, pairs), len(self.keys) - 1)
        known = np.flatnonzero(self.keys[at] == pairs)
        ranks = self.key_ranks[at[known]]
        order = np.argsort(ranks, kind="stable")
        ranks, found = ranks[order], places[known[order]].tolist()
        starts = np.flatnonzero(np.diff(ranks, prepend=-1))
        for rank, a, b in zip(ranks[starts].tolist(), starts.tolist(), [*starts[1:].tolist(), len(found)]):
            index.setdefault(rank, []).extend(found[a:b])

    def merge(self, symbols: np.ndarray) -> list[bytes]:
        """The symbols of each word after all merges, as 32-bit numbers; ``symbols`` has a gap before and after each word."""
        index: dict[int, list[int]] = {}
        numbers = np.arange(len(symbols))
        before, after = numbers - 1, numbers + 1
        self._note(index, symbols[:-1] * self.width + symbols[1:], numbers)
        # The same numbers, for single reads and writes.
        views = memoryview(symbols), memoryview(before), memoryview(after)
        active = list(index)
        heapify(active)
        while active:
            first, second, merged = self.rules[rank := heappop(active)]
            places, made = index.pop(rank), {}
            if len(places) < FEW_PLACES or first == second:
                self._merge_each(made, sorted(places), first, second, merged, *views)
            else:
                places = np.unique(places)
                others = after[places]
                still = (symbols[places] == first) & (symbols[others] == second)
                places, others = places[still], others[still]
                symbols[places], symbols[others] = merged, MERGED_AWAY
                following = after[others]
                after[places], before[following] = following, places
                preceding = before[places]
                self._note(made, np.concatenate((symbols[preceding] * self.width + merged, merged * self.width + symbols[following])),
                           np.concatenate((preceding, places)))
            for rank, places in made.items():
                if rank in index:
                    index[rank] += places
                else:
                    index[rank] = places
                    heappush(active, rank)
        left = symbols[symbols != MERGED_AWAY].astype(np.int32)
        bounds = (np.flatnonzero(left == self.gap) * 4).tolist()
        data = left.tobytes()
        return [data[a + 4:b] for a, b in zip(bounds, bounds[1:])]

    def _merge_each(self, made: dict[int, list[int]], places: list[int], first: int, second: int, merged: int,
                    symbols: memoryview, before: memoryview, after: memoryview) -> None:
        """Merge one place after the other, so that of pairs that overlap the leftmost is merged."""
        for place in places:
            other = after[place]
            if symbols[place] != first or symbols[other] != second:
                continue  # an earlier merge took one of the two
            symbols[place], symbols[other] = merged, MERGED_AWAY
            following, preceding = after[other], before[place]
            after[place], before[following] = following, place
            for pair, start in ((symbols[preceding] * self.width + merged, preceding), (merged * self.width + symbols[following], place)):
                if (rank := self.ranks.get(pair)) is not None:
                    made.setdefault(rank, []).append(start)


class WordCodec:
    """Encoder and decoder for a byte-pair vocabulary that drops white space, given as its JSON text."""

    def __init__(self, vocabulary: str):
        spec = json.loads(vocabulary)
        model, added = spec["model"], spec["added_tokens"]
        spec["truncation"] = spec["padding"] = None
        self.library = Tokenizer.from_str(json.dumps(spec))
        plain = not any(t["single_word"] or t["lstrip"] or t["rstrip"] or t["normalized"] for t in added)
        if (model["type"] != "BPE" or model.get("unk_token") or model.get("dropout") or model.get("continuing_subword_prefix")
                or model.get("ignore_merges") or spec["decoder"] or not plain or self.words(" ")):
            raise ValueError("only plain byte-pair vocabularies that drop white space are supported")
        self.ids: dict[str, int] = model["vocab"]
        self.word_end: str = model.get("end_of_word_suffix") or ""
        self.tokens = {i: token for token, i in self.ids.items()} | {t["id"]: t["content"] for t in added}
        pairs = [m.split(" ") if isinstance(m, str) else m for m in model["merges"]]
        self.merges = PairMerges([(self.ids[a], self.ids[b], self.ids[a + b]) for a, b in pairs], max(self.tokens) + 1)
        self.added = {t["content"]: np.int32(t["id"]).tobytes() for t in added}
        longest_first = sorted(self.added, key=len, reverse=True)
        self.cut = re.compile("(" + "|".join(map(re.escape, longest_first)) + ")") if added else None
        # Words are in an alphabet of 256 characters, one for each byte; a space marks the gaps.
        self.first_symbols, self.last_symbols = np.full((2, 1 << 16), self.merges.gap, dtype=np.int64)
        for character in filter(lambda token: len(token) == 1, self.ids):
            self.first_symbols[ord(character)] = self.ids[character]
            self.last_symbols[ord(character)] = self.ids[character + self.word_end]
        self.numbers = {i: str(i) for i in self.tokens}
        self.known = dict(self.added)
        self.remembered = 0

    def words(self, text: str) -> list[tuple[str, tuple[int, int]]]:
        """The words of a normalised text in the vocabulary's characters, with their places."""
        return self.library.pre_tokenizer.pre_tokenize_str(text)

    def _parts(self, text: str) -> list[str]:
        """The text cut at white space and around added tokens."""
        if self.cut and self.cut.search(text):
            return [part for k, piece in enumerate(self.cut.split(text)) for part in ([piece] if k % 2 else _between_gaps(piece))]
        return _between_gaps(text)

    def _symbols(self, words: list[str]) -> np.ndarray:
        """The first symbols of the words, one for each character, with a gap around each word."""
        characters = np.frombuffer(" ".join(["", *words, ""]).encode("utf-16-le"), dtype="<u2")
        last = np.append(characters[1:] == ord(" "), False)
        return np.where(last, self.last_symbols[characters], self.first_symbols[characters])

    def _learn(self, parts: list[str]) -> None:
        """Encode parts of texts that are not remembered yet, all their new words at once."""
        # White space is neither made nor lost in the parts, so they can be normalised as one text.
        normal = self.library.normalizer.normalize_str(" ".join(parts))
        ends = np.cumsum([len(part) + 1 for part in normal.split(" ")])
        found = self.words(normal)
        words = [word for word, _ in found]
        distinct = list(set(words))
        merged = dict(zip(distinct, self.merges.merge(self._symbols(distinct))))
        bounds = np.searchsorted([at for _, (at, _) in found], ends).tolist()
        ids = list(map(merged.__getitem__, words))
        self.known.update((part, ids[a] if b - a == 1 else b"".join(ids[a:b]))
                          for part, a, b in zip(parts, [0, *bounds[:-1]], bounds, strict=True))
        self.remembered += len(normal)

    @contextmanager
    def prepared(self, texts: Iterable[str]) -> Iterator[None]:
        """Learn the parts of many texts together, which costs less than learning them text by text.

        Afterwards the parts that occurred only once are forgotten, as most of them will not come again.
        """
        times: Counter[str] = Counter()
        for text in texts:
            times.update(self._parts(text))
        new = list(set(times).difference(self.known))
        for start in range(0, len(new), LEARNED_TOGETHER):
            self._learn(new[start:start + LEARNED_TOGETHER])
        yield
        for part in new:
            if times[part] == 1 and self.known.pop(part, None) is not None:
                self.remembered -= len(part) + 1

    def encode(self, texts: Sequence[str]) -> list[np.ndarray]:
        """The ids of each text. Words hold no white space, so no merge crosses any."""
        parts = [self._parts(text) for text in texts]
        new = list(set(chain.from_iterable(parts)).difference(self.known))
        if new:
            self._learn(new)
        ids = [np.frombuffer(b"".join(map(self.known.__getitem__, found)), dtype=np.int32) for found in parts]
        if self.remembered > REMEMBERED_CHARACTERS:
            self.known, self.remembered = dict(self.added), 0
        return ids

    def decode(self, ids: Sequence[int]) -> str:
        """The tokens of the ids with a space between them, as the vocabulary names no other way."""
        return " ".join(map(self.tokens.__getitem__, ids))


@lru_cache(maxsize=1)
def codec_of(vocabulary: str) -> WordCodec:
    """The codec, which a Python worker keeps from one task to the next with the words that it knows."""
    return WordCodec(vocabulary)


def encode_words(documents: DataFrame, vocabulary_path: str) -> DataFrame:
    """Encode the whole ``text`` of every document and decode it again.

    Returns ``doc_id``, ``ids`` and ``decoded``. Added tokens in a text count as such, and none are put
    around it. A null text counts as empty and has no ids; repeated rows give repeated results. Other
    columns are left out.
    """
    def columns(codec: WordCodec, ids: list[np.ndarray]) -> list[pa.Array]:
        bounds = pa.array(np.cumsum([0, *map(len, ids)]), pa.int32())
        return [pa.ListArray.from_arrays(bounds, pa.array(np.concatenate(ids), pa.int32())),
                pa.array([codec.decode(i.tolist()) for i in ids], pa.string())]

    return _over_texts(documents, vocabulary_path, columns, "ids array<int>, decoded string")


def digest_words(documents: DataFrame, vocabulary_path: str) -> DataFrame:
    """As ``encode_words``, with ``n_tokens`` and SHA-256 digests in place of the long columns: of the ids
    in decimal with a space between them, and of the decoded text."""
    def columns(codec: WordCodec, ids: list[np.ndarray]) -> list[pa.Array]:
        lists = [i.tolist() for i in ids]
        sha256 = lambda texts: pa.array([hashlib.sha256(x.encode()).hexdigest() for x in texts], pa.string())
        return [pa.array(map(len, lists), pa.int64()), sha256(" ".join(map(codec.numbers.__getitem__, i)) for i in lists),
                sha256(map(codec.decode, lists))]

    return _over_texts(documents, vocabulary_path, columns, "n_tokens bigint, ids_sha256 string, decoded_sha256 string")


def _over_texts(documents: DataFrame, vocabulary_path: str, columns: Callable[..., list[pa.Array]], schema: str) -> DataFrame:
    """Encode in lots; the vocabulary travels with the function, so executors need no file."""
    with open(vocabulary_path, encoding="utf-8") as file:
        vocabulary = file.read()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = codec_of(vocabulary)
        for whole in batches:
            with codec.prepared(text.as_py() or "" for text in whole.column(1)):
                for batch, raw in lots([whole]):
                    made = columns(codec, codec.encode([text.decode("utf-8", "replace") for text in raw]))
                    yield pa.RecordBatch.from_arrays([batch.column(0), *made], names=[str(k) for k in range(1 + len(made))])

    kind = documents.schema["doc_id"].dataType.simpleString()
    return documents.select("doc_id", "text").mapInArrow(run, f"doc_id {kind}, {schema}")
