"""Prepares a training corpus: quality filter, near-duplicate removal, decontamination and packing.

Every stage takes the session, the documents that the stage before it kept and
the folder of source tables, and returns a DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from starforge.llm.common import source_table
from starforge.llm.decontamination import drop_contaminated
from starforge.llm.jaccard_join import drop_near_duplicates
from starforge.llm.packing import pack_documents
from starforge.llm.quality import reject_low_quality
from starforge.llm.token_counts import tokenizer_file
from starforge.session import output_root


def keep_good_text(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Documents that the quality classifier accepts."""
    return reject_low_quality(docs, source_table(spark, source_dir, "labels"))


def keep_one_of_each(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """One document of each group that shares at least 0.8 of its five-word shingles."""
    return drop_near_duplicates(docs, width=5, percent=80)


def keep_uncontaminated(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Documents without a passage of the benchmark."""
    return drop_contaminated(docs, source_table(spark, source_dir, "benchmark"))


def pack_sequences(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Where each piece of each document lies in the training sequences."""
    return pack_documents(docs, tokenizer_file())


STAGES = [
    ("quality classifier", keep_good_text),
    ("n-gram Jaccard join", keep_one_of_each),
    ("benchmark decontamination", keep_uncontaminated),
    ("best-fit packing", pack_sequences),
]


def run(spark: SparkSession, source_dir: str) -> DataFrame:
    """Apply all stages to the documents; each stage's result is written and read again by the next."""
    folder = output_root(spark, "corpus-pipeline")
    docs = source_table(spark, source_dir, "documents")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, source_dir).write.parquet(f"{folder}/stage-{number}")
        docs = spark.read.parquet(f"{folder}/stage-{number}")
    return docs
