"""The text operators applied to the whole tables of a data folder.

Each job takes the session and the folder that holds ``<table>.parquet``.
"""

from __future__ import annotations

import os
import secrets

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dateledger.llm import (
    byte_bpe, decontaminate, filter_audit, importance, line_dedup, ngram_join, phrases, quality_rules, surrogates,
    token_counts, toxicity, warc)
from dateledger.sources.tables import read_table

RANK_FILE = "byte_bpe_multi_50k.tiktoken"
VOCABULARY = "byte_bpe_50k.json"


def rank_file(folder: str | None = None) -> str:
    """Path of the multilingual rank file; the folder defaults to ``TOKENIZER_DIR``."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], RANK_FILE)


def resampled_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Draw documents by how much they look like those labelled good."""
    return importance.resample(read_table(spark, folder, "documents"), read_table(spark, folder, "labels"))


def toxic_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity score of every document, learnt from the labels outside the held-out fold."""
    return toxicity.toxicity_report(read_table(spark, folder, "documents"), read_table(spark, folder, "labels"))


def surrogate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Documents with surrogates in place of personal data.

    The key is the environment variable ``SURROGATE_KEY``.  Without it each run draws
    its own, so nobody can lead the surrogates back, and two runs don't match.
    """
    key = os.environ.get("SURROGATE_KEY") or secrets.token_hex(32)
    return surrogates.replace_personal_data(read_table(spark, folder, "documents"), key)


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Write all pages to WARC archives and read every record back."""
    return warc.archive_round_trip(read_table(spark, folder, "pages"))


def token_digests(spark: SparkSession, folder: str) -> DataFrame:
    """Encode every document and decode it again; return token counts and digests of ids and bytes."""
    return byte_bpe.round_trip(read_table(spark, folder, "documents"), rank_file()).select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def similar_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Group documents whose five-word shingles overlap by 80 percent or more."""
    return ngram_join.similar_documents(read_table(spark, folder, "documents"))


def contaminated_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Benchmark items that documents contain, up to small edits."""
    return decontaminate.find_contaminated(
        read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))


def repeated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Lines that each document loses because many documents share them."""
    return line_dedup.line_report(read_table(spark, folder, "documents"))


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Base figures and the verdict of the quality rules for every document."""
    return quality_rules.quality_report(read_table(spark, folder, "documents"))


def collocated_phrases(spark: SparkSession, folder: str) -> DataFrame:
    """The phrases of each language whose words occur together most often for their own frequency."""
    return phrases.collocations(read_table(spark, folder, "documents"))


def token_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds 512 tokens."""
    return token_counts.token_report(
        read_table(spark, folder, "documents"), os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY))


def filter_orders(spark: SparkSession, folder: str) -> DataFrame:
    """What five text filters remove from each source, in every order in which they can run."""
    return filter_audit.audit(read_table(spark, folder, "documents"), read_table(spark, folder, "labels"))
