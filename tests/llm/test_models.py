"""Token ids against the library, the quality classifier on held-out documents, and empty tables."""

from __future__ import annotations

import os
import random

import numpy as np
import pytest
from sentencepiece import SentencePieceNormalizer, SentencePieceProcessor, sentencepiece_model_pb2

from areaweave.llm import ( pieces, quality, queries,
                           )
from tests.llm.corpus import ODD, documents, sentence

TEXTS = ["", " ", "  a", " a  b ", "▁x ▁ y", "\n\t x", "<s></s><0x41><unk>", "日本語 text🙂", "a" * 5000, "é" * 10, "\0a", " ▁", "▁",
         "ﬁne  ① ｶﾞ é é  ", "  lead 　 x ", "½ ™", "Ké ßo 12.5 %"]


def model_bytes(rule: str | None) -> bytes:
    """The vocabulary as it is, or with the character map of one of the library's rules."""
    with open(queries.piece_model(), "rb") as file:
        model = sentencepiece_model_pb2.ModelProto.FromString(file.read())
    if rule:
        made = SentencePieceNormalizer(rule_name=rule, add_dummy_prefix=True, remove_extra_whitespaces=True)
        model.normalizer_spec.CopyFrom(sentencepiece_model_pb2.ModelProto.FromString(made.serialized_model_proto()).normalizer_spec)
        model.normalizer_spec.escape_whitespaces = True
    return model.SerializeToString()


@pytest.mark.parametrize("rule", [None, "nmt_nfkc"])
def test_pieces_equal_the_library(rule):
    model = model_bytes(rule)
    codec, library = pieces.PieceCodec(model), SentencePieceProcessor(model_proto=model)
    for text, (ids, replaced) in zip(TEXTS, codec.encode(TEXTS)):
        assert ids.tolist() == library.encode(text), text
        assert codec.decode(ids.tolist()) == library.decode(ids.tolist())
        starts, ends = codec.spans(ids, replaced)
        assert (starts <= ends).all() and (np.diff(starts) >= 0).all() and (not len(ends) or ends[-1] <= len(text.encode()))


def test_spans_cut_the_source_into_its_pieces():
    codec = pieces.PieceCodec(model_bytes(None))
    text = "Ké ▁ßo  日本 end"
    ids, replaced = codec.encode([text])[0]
    source = text.encode()
    parts = [source[a:b].replace("▁".encode(), b" ") for a, b in zip(*codec.spans(ids, replaced))]
    assert b"".join(parts).decode() == codec.decode(ids.tolist())
    assert [p for p, i in zip(parts, ids) if i != ids[0]] == [codec.surface[i] for i in ids if i != ids[0]]


def test_whole_texts_are_encoded_and_decoded(spark):
    rows = [*enumerate(TEXTS), *ODD]
    found = pieces.encode_pieces(documents(spark, rows), queries.piece_model()).collect()
    assert sorted((r.doc_id or -1, r.decoded) for r in found) == sorted(
        ((-1 if i is None else i) or -1, (t or "").replace("▁", " ")) for i, t in rows)
    assert all(r.ids[-1] == 2 and len(r.ids) == len(r.starts) for r in found)


def test_quality_of_held_out_documents(spark):
    rng = random.Random(11)
    rows, labels = [], []
    for k in range(900):
        good, rude = rng.random() < 0.7, rng.random() < 0.2
        text = sentence(rng, 60)
        text = text if good else " | ".join(text.upper().split())
        rows.append((k, f"{text} nitwit" if rude else text))
        labels.append((k, int(good), int(rude)))
    table = spark.createDataFrame([*labels[:600], (600, None, None)], "doc_id long, quality int, toxic int")
    docs = documents(spark, rows + ODD)
    features = quality.quality_features(docs)
    model = quality.train_quality(features, table)
    keep = {r.doc_id: r.keep for r in quality.score_quality(features, model).collect()}
    right = [keep[i] == (good == 1 and rude == 0) for i, good, rude in labels[601:]]
    assert sum(right) / len(right) > 0.95
    kept = quality.good_documents(docs, model)
    assert kept.columns == docs.columns and {r.doc_id for r in kept.collect()} == {i for i, k in keep.items() if k}


def test_without_labels_everything_stays(spark):
    docs = documents(spark, ODD)
    model = quality.train_quality(quality.quality_features(docs), spark.createDataFrame([], "doc_id long, quality int, toxic int"))
    assert quality.good_documents(docs, model).count() == len(ODD)
