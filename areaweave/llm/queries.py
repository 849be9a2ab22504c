"""The corpus operators applied to the tables of a folder, one function for each result.

Every function takes the session and a folder with ``documents``, ``pages``, ``benchmark`` and
``labels`` as Parquet, and works on whole tables.
"""

from __future__ import annotations

import os
import secrets

from pyspark.sql import DataFrame, SparkSession

from areaweave.llm import (decontamination, fingerprints, jaccard_join, lexical_search, pieces, pseudonyms, quality,
                           secret_scan, sharding, token_alignment, url_filter, word_merges)
from areaweave.sources.tables import read_table

#: Vocabulary files in the folder that TOKENIZER_DIR names.
PIECE_MODEL = "piece_bpe_32k.model"
WORD_VOCABULARY = "word_bpe_49k.json"
BYTE_VOCABULARY = "byte_bpe_50k.json"
#: Session setting with the secret that decides the pseudonyms.
PSEUDONYM_KEY = "spark.areaweave.pseudonymKey"
URL_RULES = [
    url_filter.UrlRule("allow", "com", "/"),
    url_filter.UrlRule("block", "example.com", "/en/"),
    url_filter.UrlRule("allow", "www.example.com", "/en/"),
    url_filter.UrlRule("block", "net", "/es/"),
    url_filter.UrlRule("block", "net", "/fr/"),
]


def vocabulary_file(name: str, folder: str | None = None) -> str:
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def pseudonym_key(spark: SparkSession) -> str:
    """The secret of the session; one that has none gets a random one, so that nobody can undo its pseudonyms."""
    if not spark.conf.get(PSEUDONYM_KEY, None):
        spark.conf.set(PSEUDONYM_KEY, secrets.token_hex(32))
    return spark.conf.get(PSEUDONYM_KEY)


def piece_model(folder: str | None = None) -> str:
    return vocabulary_file(PIECE_MODEL, folder)


def document_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    return fingerprints.compare_with_edited(read_table(spark, folder, "documents"))


def similar_document_groups(spark: SparkSession, folder: str) -> DataFrame:
    return jaccard_join.similar_documents(read_table(spark, folder, "documents"))


def pseudonymised_documents(spark: SparkSession, folder: str) -> DataFrame:
    return pseudonyms.pseudonymise(read_table(spark, folder, "documents"), pseudonym_key(spark))


def page_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    return url_filter.judge_urls(read_table(spark, folder, "pages"), URL_RULES)


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """24 shards: two regions of three racks with four shards each; the grown tree has one more."""
    tree = sharding.balanced_tree(2, 3, 4)
    return sharding.shard_documents(read_table(spark, folder, "documents"), tree, sharding.with_shard(tree, 24))


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    return decontamination.benchmark_overlaps(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    features = quality.quality_features(read_table(spark, folder, "documents"))
    return quality.score_quality(features, quality.train_quality(features, read_table(spark, folder, "labels")))


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    return secret_scan.scan_secrets(read_table(spark, folder, "documents"))


def document_pieces(spark: SparkSession, folder: str) -> DataFrame:
    return pieces.digest_pieces(read_table(spark, folder, "documents"), piece_model())


def document_words(spark: SparkSession, folder: str) -> DataFrame:
    return word_merges.digest_words(read_table(spark, folder, "documents"), vocabulary_file(WORD_VOCABULARY))


def tokenizer_agreement(spark: SparkSession, folder: str) -> DataFrame:
    return token_alignment.link_statistics(read_table(spark, folder, "documents"), vocabulary_file(BYTE_VOCABULARY), piece_model())


def documents_for_items(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 best documents for every item of the benchmark."""
    return lexical_search.search(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))
