"""Corpus reports over the tables under ``base``: one function of ``(spark, base)`` for each."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martline.llm import (classifier, collocations, fingerprints, packing, piece_model, quality_rules, secrets, simhash,
                          suffix_dedup, token_files, toxicity, warc)
from martline.llm.tokenize import tokenizer_path
from martline.session import run_dir


def documents(spark: SparkSession, base: str) -> DataFrame:
    return spark.read.parquet(f"{base}/documents.parquet")


def packed_sequences(spark: SparkSession, base: str) -> DataFrame:
    """All documents packed into sequences of at most 2048 tokens."""
    return packing.pack_documents(documents(spark, base), tokenizer_path("byte_bpe_50k.json"))


def piece_model_round_trip(spark: SparkSession, base: str) -> DataFrame:
    """Digests of every document's token ids and of what they decode to."""
    return piece_model.encode_decode(documents(spark, base), tokenizer_path("byte_bpe_50k.tiktoken"))


def near_duplicate_documents(spark: SparkSession, base: str) -> DataFrame:
    """Every document's SimHash fingerprint and near-duplicate group."""
    return simhash.near_duplicates(documents(spark, base))


def token_file_index(spark: SparkSession, base: str) -> DataFrame:
    """The corpus written as token files, and each document's place and checksum read back from them."""
    folder = run_dir(spark, "tokens")
    token_files.write_token_files(documents(spark, base), folder, tokenizer_path("byte_bpe_50k.json"))
    return token_files.read_token_files(spark, folder)


def page_archive_index(spark: SparkSession, base: str) -> DataFrame:
    """All pages written as WARC archives, and each record read back from them."""
    folder = run_dir(spark, "warc")
    warc.write_warc(spark.read.parquet(f"{base}/pages.parquet"), folder)
    return warc.read_warc(spark, folder).drop("url")


def document_secrets(spark: SparkSession, base: str) -> DataFrame:
    """Where every document holds credentials or other random strings."""
    found = secrets.scan(documents(spark, base))
    kinds = F.transform("base_list", lambda s: s["kind"])
    counts = [(F.size(kinds) - F.size(F.array_remove(kinds, kind))).cast("long").alias(f"n_{kind}")
              for kind, *_ in secrets.PATTERNS]
    return found.select("doc_id", *counts, F.sha2("base", 256).alias("base_sha256"), "spans")


def document_quality_rules(spark: SparkSession, base: str) -> DataFrame:
    """Counts that quality rules use for every document, and whether it is worth keeping."""
    return quality_rules.judge(documents(spark, base)).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "p_good")


def document_quality_scores(spark: SparkSession, base: str) -> DataFrame:
    """Every document's score by a classifier learned from the labelled documents."""
    docs = documents(spark, base)
    model = classifier.learn_quality(docs, spark.read.parquet(f"{base}/labels.parquet"))
    return classifier.score_documents(docs, model)


def document_fingerprints(spark: SparkSession, base: str) -> DataFrame:
    """Every document's fingerprint, and how like it is to an edited version and to the next document."""
    return fingerprints.compare_versions(documents(spark, base))


def repeated_passages(spark: SparkSession, base: str) -> DataFrame:
    """How much of every document is passages of 200 bytes that also stand elsewhere, and what is left."""
    return suffix_dedup.kept_digest(documents(spark, base))


def toxic_documents(spark: SparkSession, base: str) -> DataFrame:
    """Every document's chance of being toxic, and the sentences that make it so."""
    docs = documents(spark, base)
    model = toxicity.learn_toxicity(docs, spark.read.parquet(f"{base}/labels.parquet"))
    return toxicity.score_documents(docs, model)


def strongest_phrases(spark: SparkSession, base: str) -> DataFrame:
    """The 2,000 phrases of each language whose words belong together most."""
    return collocations.collocations(documents(spark, base), run_dir(spark, "collocations"))
