"""Word ids against the library, aligned tokenizers and ranked search against brute force."""

from __future__ import annotations

import hashlib
import math
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from areaweave.llm import lexical_search, queries, token_alignment, word_merges
from tests.llm.corpus import ODD, documents, sentence

TEXTS = ["", " ", "  a", "a<|endoftext|>b <|startoftext|>", "it's we'll '", "\x1c a\x1fb", "日本語 text🙂", "a" * 5000, "É é é ΣΑΣ İ",
         "x\n\ny  \n z\x85w", "12 345 ½ ™ ﬁ", "\0", "<|ENDOFTEXT|>", "á ́b", "ab-" * 3000, "▁x ▁", "<s></s><0x41><unk>", " lead  and trail  "]


def words_vocabulary() -> str:
    with open(queries.vocabulary_file(queries.WORD_VOCABULARY), encoding="utf-8") as file:
        return file.read()


def rows() -> list[tuple[int | None, str | None]]:
    rng = random.Random(3)
    return [*enumerate(TEXTS), *((100 + k, sentence(rng, rng.randint(1, 300))) for k in range(20)), *ODD]


@pytest.mark.parametrize("few", [0, 10 ** 9])
def test_words_equal_the_library(monkeypatch, few):
    monkeypatch.setattr(word_merges, "FEW_PLACES", few)  # all pairs in bulk, or all one by one
    library, codec = Tokenizer.from_str(words_vocabulary()), word_merges.WordCodec(words_vocabulary())
    texts = [text or "" for _, text in rows()]
    with codec.prepared(texts[::2]):
        found = codec.encode(texts)
    for text, ids in zip(texts, found):
        expected = library.encode(text, add_special_tokens=False).ids
        assert ids.tolist() == expected, text[:50]
        assert codec.decode(expected) == library.decode(expected, skip_special_tokens=False)


def test_a_full_memory_changes_no_ids(monkeypatch):
    texts = [text or "" for _, text in rows()]
    expected = [ids.tolist() for ids in word_merges.WordCodec(words_vocabulary()).encode(texts)]
    monkeypatch.setattr(word_merges, "REMEMBERED_CHARACTERS", 50)
    codec = word_merges.WordCodec(words_vocabulary())
    assert [codec.encode([text])[0].tolist() for text in texts] == expected


def test_rules_out_of_order_are_refused():
    with pytest.raises(ValueError, match="merge rule"):
        word_merges.PairMerges([(3, 2, 4), (0, 1, 3)], 5)  # the first rule needs what the second one makes


def test_vocabularies_that_keep_white_space_are_refused():
    with open(queries.vocabulary_file(queries.BYTE_VOCABULARY), encoding="utf-8") as file, pytest.raises(ValueError, match="white space"):
        word_merges.WordCodec(file.read())


def test_whole_texts_become_words(spark):
    path = queries.vocabulary_file(queries.WORD_VOCABULARY)
    library = Tokenizer.from_file(path)
    order = lambda row: (-1 if row[0] is None else row[0], row[1:])
    ids = {text: library.encode(text or "", add_special_tokens=False).ids for _, text in rows()}
    whole = [(i, ids[t], library.decode(ids[t], skip_special_tokens=False)) for i, t in rows()]
    assert sorted(map(tuple, word_merges.encode_words(documents(spark, rows()), path).collect()), key=order) == sorted(whole, key=order)
    sha256 = lambda text: hashlib.sha256(text.encode()).hexdigest()
    digests = [(i, len(x), sha256(" ".join(map(str, x))), sha256(text)) for i, x, text in whole]
    assert sorted(map(tuple, word_merges.digest_words(documents(spark, rows()), path).collect()), key=order) == sorted(digests, key=order)


def brute_groups(text: str | None, byte_level: Tokenizer, pieces: SentencePieceProcessor) -> list[tuple[list[int], list[int], int]]:
    """Groups by a walk over every byte of the text."""
    source = " " + (text or "")
    a = byte_level.encode(source, add_special_tokens=False).ids if text else []
    a_sizes = [len(byte_level.id_to_token(i)) for i in a]  # a character for each byte
    b = pieces.encode(text) if text else []
    b_bytes = [bytes([int(p[3:5], 16)]) if pieces.is_byte(i) else p.replace("▁", " ").encode() for i in b for p in [pieces.id_to_piece(i)]]
    if not text or b"".join(b_bytes) != source.encode():
        return []
    a_ends, b_ends = dict(zip(np.cumsum(a_sizes).tolist(), range(len(a)))), dict(zip(np.cumsum(list(map(len, b_bytes))).tolist(), range(len(b))))
    groups, a_from, b_from = [], 0, 0
    for end in range(1, len(source.encode()) + 1):
        if end in a_ends and end in b_ends:
            groups.append((a[a_from:a_ends[end] + 1], b[b_from:b_ends[end] + 1], end))
            a_from, b_from = a_ends[end] + 1, b_ends[end] + 1
    return groups


@pytest.mark.parametrize("block_links", [1, 2_000_000])
def test_aligned_tokens_and_their_links(spark, monkeypatch, block_links):
    monkeypatch.setattr(token_alignment, "BLOCK_LINKS", block_links)
    paths = queries.vocabulary_file(queries.BYTE_VOCABULARY), queries.piece_model()
    byte_level, pieces = Tokenizer.from_file(paths[0]), SentencePieceProcessor(model_file=paths[1])
    byte_level.encode_special_tokens = True
    groups = [(i, brute_groups(text, byte_level, pieces)) for i, text in rows()]
    order = lambda row: (-1 if row[0] is None else row[0], str(row[1:]))
    table = documents(spark, rows()).repartition(3)
    found = [(r.doc_id, [(g.a, g.b, g.end) for g in r.groups]) for r in token_alignment.align_tokens(table, *paths).collect()]
    assert sorted(found, key=order) == sorted(groups, key=order)
    count = Counter((a[-1], b[-1]) for _, each in groups for a, b, _ in each)
    most: dict[int, int] = defaultdict(int)
    for (_, b), n in count.items():
        most[b] = max(most[b], n)
    expected = []
    for i, each in groups:
        links = [(a[-1], b[-1]) for a, b, _ in each]
        written = ";".join(",".join(map(str, a)) + "|" + ",".join(map(str, b)) for a, b, _ in each)
        expected.append((i, sum(len(a) for a, _, _ in each), sum(len(b) for _, b, _ in each), len(links), len(links),
                         sum(count[x] == most[x[1]] for x in links), sum(count[x] for x in links),
                         hashlib.sha256(written.encode()).hexdigest() if each else ""))
    assert sorted(map(tuple, token_alignment.link_statistics(table, *paths).collect()), key=order) == sorted(expected, key=order)


def test_shared_cuts_of_random_ends():
    rng = np.random.default_rng(5)
    for size in (1, 2, 3, 50, 5000):
        for share in (0.01, 0.3, 0.9):
            a, b = (np.append(np.flatnonzero(rng.random(size) < share), size) for _ in range(2))
            cuts = token_alignment.shared_cuts(a, b, np.array([len(a) - 1]))
            assert a[cuts].tolist() == sorted(set(a.tolist()) & set(b.tolist()))


def brute_search(texts: list[tuple[int | None, str | None]], items: list[tuple[int, str | None]], limit: int) -> list[tuple]:
    def terms(text: str | None) -> Counter:
        lower = re.sub("[A-Z]", lambda c: c[0].lower(), text or "")
        return Counter(re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", lower))

    counts = [(i, terms(text)) for i, text in texts]
    n, total = sum(1 for _, c in counts if c), sum(sum(c.values()) for _, c in counts)
    holding = Counter(term for _, c in counts for term in c)
    out = []
    for item, text in items:
        scores = []
        for i, c in counts:
            length = 100 - 25 + 25 * sum(c.values()) * n // max(1, total)
            score = sum(times * math.floor(1000 * math.log((2 * n + 2) / (2 * holding[t] + 1))) * (10 ** 9 * c[t] // (1000 * c[t] + 12 * length))
                        for t, times in terms(text).items() if t in c)
            if score:
                scores.append((-score, -1 if i is None else i))
        out += [(item, rank, None if i < 0 else i, -score) for rank, (score, i) in enumerate(sorted(scores)[:limit], 1)]
    return sorted(out)


@pytest.mark.parametrize("block_bytes, at_once", [(8_000_000, 2_000_000), (300, 40)])
def test_search_equals_brute_force(spark, monkeypatch, block_bytes, at_once):
    monkeypatch.setattr(lexical_search, "BLOCK_BYTES", block_bytes)
    monkeypatch.setattr(lexical_search, "SCORES_AT_ONCE", at_once)
    rng = random.Random(11)
    texts = [*rows(), *((1000 + k, "Ké lo, ba-ba lo") for k in range(30)), *((2000 + k, sentence(rng, 40)) for k in range(40))]
    items = [(1, "lo ba ké LO"), (2, None), (3, ""), (4, "nothinglikethis"), (5, sentence(rng, 60)), (6, "one two"), (7, "id"), (8, "日本語")]
    table = spark.createDataFrame([(i, t, 5) for i, t in items], "item_id long, text string, rank int")
    found = lexical_search.search(documents(spark, texts).repartition(5), table, limit=7)
    assert sorted(map(tuple, found.collect())) == brute_search(texts, items, 7)


def test_empty_tables(spark):
    none, items = documents(spark, []), spark.createDataFrame([], "item_id long, text string")
    byte, word, piece = *map(queries.vocabulary_file, (queries.BYTE_VOCABULARY, queries.WORD_VOCABULARY)), queries.piece_model()
    assert word_merges.encode_words(none, word).count() == token_alignment.align_tokens(none, byte, piece).count() == 0
    assert token_alignment.link_statistics(none, byte, piece).count() == 0
    assert lexical_search.search(none, items).count() == lexical_search.search(documents(spark, [(1, "a")]), items).count() == 0
    assert lexical_search.search(none, spark.createDataFrame([(1, "a")], items.schema)).count() == 0
