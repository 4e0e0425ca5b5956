"""Token counts of whole documents, by a tokenizer compiled to finite-state transducers."""

from __future__ import annotations

import os
from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starforge.llm.common import source_table, text_slices
from starforge.llm.token_machine import machine


def tokenizer_file(path: str | None = None) -> str:
    """Content of a tokenizer file; by default ``byte_bpe_50k.json`` in the folder named by ``TOKENIZER_DIR``.

    The driver reads it once and tasks carry it (about 1.5 MB, whatever the
    input), so executors need no copy of the file.
    """
    return Path(path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")).read_text(encoding="utf-8")


def count_tokens(docs: DataFrame, tokenizer: str) -> DataFrame:
    """``doc_id``, ``n_bytes`` (UTF-8) and ``n_tokens`` of every row's whole text.

    One row per input row: repeated rows and repeated or null ids each keep
    their own.  Null and empty texts have no tokens.  An empty table gives an
    empty one.  Columns other than ``doc_id`` and ``text`` are not read.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = machine(tokenizer)
        for batch in batches:
            counts = [counter.count(texts) for _, texts in text_slices(batch, "text")]
            n_tokens = pa.array(np.concatenate(counts) if counts else [], pa.int64())
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), batch.column("n_bytes"), n_tokens], ["doc_id", "n_bytes", "n_tokens"])

    rows = docs.select(F.col("doc_id").cast("long"), "text",
                       F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"))
    return rows.mapInArrow(run, "doc_id long, n_bytes long, n_tokens long")


def document_token_counts(spark: SparkSession, source_dir: str, tokenizer: str | None = None,
                          limit: int = 1024) -> DataFrame:
    """Token count of every document, and whether it exceeds a context of ``limit`` tokens."""
    counts = count_tokens(source_table(spark, source_dir, "documents"), tokenizer_file(tokenizer))
    return counts.withColumn("over_limit", F.col("n_tokens") > limit)
