"""From raw documents to token ids: clean, remove near-duplicates, mask secrets, mix the sources, encode."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quotewise.llm.fingerprints import drop_near_duplicates
from quotewise.llm.line_quality import assess_quality
from quotewise.llm.piece_sampling import sample_pieces
from quotewise.llm.queries import piece_model
from quotewise.llm.secret_scan import scan_secrets
from quotewise.llm.source_mix import mixed_documents
from quotewise.session import checkpoint_root

COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]


def with_new_size(docs: DataFrame) -> DataFrame:
    return docs.withColumn("n_chars", F.length("text").cast("long")).select(COLUMNS)


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the quality rules, and the failed lines of the rest."""
    return with_new_size(assess_quality(docs, cleaned="text").where("kept"))


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each near-duplicate group."""
    return drop_near_duplicates(docs).select(COLUMNS)


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace every secret by a mark; all documents stay."""
    return with_new_size(scan_secrets(docs, mask="[secret]"))


def mix_to_target_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Take words of each source up to its target weight."""
    return with_new_size(mixed_documents(docs))


def encode_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Add the ids of a sampled segmentation of every text."""
    return sample_pieces(docs, piece_model())


STAGES = [
    ("quality rules", keep_good_documents),
    ("near-duplicates", keep_one_of_each_group),
    ("secret scan", mask_secrets),
    ("source mix", mix_to_target_weights),
    ("encoding", encode_documents),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents; each one's result is written to the shared folder and read by the next."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    folder = f"{checkpoint_root(spark).rstrip('/')}/corpus-{uuid.uuid4().hex}"
    for number, (_, stage) in enumerate(STAGES):
        path = f"{folder}/{number}"
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
