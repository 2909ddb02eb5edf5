"""Corpus preparation: from raw documents to token ids.

``STAGES`` holds the steps in order.  Each takes the session, the documents
that the step before it kept, and the data folder; each result is written as
Parquet and read back as the next step's input.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from dateledger.llm import byte_bpe, decontaminate, line_dedup, ngram_join, quality_rules
from dateledger.llm.common import save_table
from dateledger.llm.queries import rank_file
from dateledger.sources.tables import read_table


def keep_good(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that a quality rule rejects."""
    return quality_rules.keep_good(docs)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop long lines that many documents share, but for one copy."""
    return line_dedup.drop_repeated_lines(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group of near copies."""
    return ngram_join.keep_one_of_each(docs)


def drop_contaminated(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that contain a benchmark item."""
    return decontaminate.drop_contaminated(docs, read_table(spark, folder, "benchmark"))


def encode(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token ids of every document, and the bytes they decode to."""
    return byte_bpe.round_trip(docs, rank_file())


STAGES = [
    ("quality rules", keep_good),
    ("line dedup", drop_repeated_lines),
    ("n-gram Jaccard join", drop_near_copies),
    ("benchmark decontamination", drop_contaminated),
    ("byte-level BPE", encode),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the folder's documents."""
    docs = read_table(spark, folder, "documents")
    for name, stage in STAGES[:-1]:
        docs = save_table(stage(spark, docs, folder), name.replace(" ", "-"))
    return STAGES[-1][1](spark, docs, folder)
