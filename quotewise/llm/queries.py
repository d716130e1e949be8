"""Jobs over the tables of a folder: each applies one operator to every row of its table."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quotewise.llm import (
    collocations,
    fingerprints,
    language_id,
    line_quality,
    line_runs,
    piece_sampling,
    repeated_spans,
    secret_scan,
    source_mix,
    token_counts,
    vector_forest,
)


def piece_model(folder: str | None = None) -> str:
    """The SentencePiece model in a folder of tokenizers, by default the one that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def documents(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/documents.parquet")


def token_count_report(spark: SparkSession, folder: str) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds 4,096 tokens."""
    return token_counts.count_tokens(documents(spark, folder), piece_model())


def sampled_encodings(spark: SparkSession, folder: str) -> DataFrame:
    """A sampled segmentation of every document, and whether it decodes to the very same text."""
    encoded = piece_sampling.sample_pieces(documents(spark, folder).select("doc_id", "text"), piece_model())
    restored = piece_sampling.decode_pieces("token_ids", piece_model()) == F.coalesce("text", F.lit(""))
    return encoded.select("doc_id", F.size("token_ids").cast("long").alias("n_tokens"), "token_ids", restored.alias("restored"))


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The fingerprint and near-duplicate group of every document."""
    return fingerprints.near_duplicate_groups(documents(spark, folder))


def source_mixture(spark: SparkSession, folder: str) -> DataFrame:
    """How much of every document a mix of the sources by weight takes."""
    return source_mix.words_taken(documents(spark, folder))


def near_duplicate_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Links and near-duplicate group of every embedding."""
    return vector_forest.near_duplicate_vectors(spark.read.parquet(f"{folder}/embeddings.parquet"))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality measures and verdict of every document."""
    return line_quality.assess_quality(documents(spark, folder).select("doc_id", "text")).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "n_lost")


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets in every document: counts by pattern, a digest of the patterns' matches, and all places as text."""
    found = secret_scan.scan_secrets(documents(spark, folder).select("doc_id", "text"))

    def listed(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def count(kind: str) -> Column:
        return F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    patterns = F.filter("secrets", lambda s: s["kind"] != secret_scan.TAGGED)
    return found.select("doc_id", *map(count, secret_scan.KINDS), F.sha2(listed(patterns), 256).alias("base_sha256"),
                        listed(F.col("secrets")).alias("spans"))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The predicted language of every document; a quarter of them, chosen by hash, is never learnt from."""
    docs = documents(spark, folder).select("doc_id", "text", "lang")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    judged = language_id.identify_languages(docs, docs.where(~held_out))
    return judged.select("doc_id", held_out.alias("held_out"), "lang_pred", "score", "accepted")


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of every document without passages of 50 bytes or more that an earlier one has."""
    return repeated_spans.remove_repeats(documents(spark, folder), digest=True)


def shared_lines(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of every document once lines that three or more share stay in the last of them only."""
    return line_runs.drop_shared_lines(documents(spark, folder)).select(
        "doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))


def phrase_collocations(spark: SparkSession, folder: str) -> DataFrame:
    """The 2,000 strongest collocations of each language."""
    return collocations.top_collocations(documents(spark, folder))
