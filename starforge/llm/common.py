"""Small helpers shared by the corpus operators."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession


def source_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Table ``name`` of the Parquet folder ``folder``."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def text_slices(batch: pa.RecordBatch, column: str, size: int = 1_000_000) -> Iterator[tuple[int, list[str]]]:
    """Cut a batch into runs of rows holding about ``size`` bytes of text, null texts read as empty.

    Yields the first row of each run and its texts.  A text longer than
    ``size`` is a run of its own, so whole texts are always processed while
    the working arrays stay in proportion to one run.
    """
    texts = batch.column(column)
    lengths = pc.fill_null(pc.binary_length(texts), 0).to_pylist()
    first = held = 0
    for i, length in enumerate([*lengths, size]):
        if i > first and held + length > size or i == len(lengths) > first:
            yield first, [t or "" for t in texts.slice(first, i - first).to_pylist()]
            first, held = i, 0
        held += length
