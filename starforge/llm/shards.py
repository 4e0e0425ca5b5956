"""Uniformly shuffled shards of exactly equal row counts."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starforge.llm.common import source_table
from starforge.session import cut_lineage


def communication_matrix(rows: list[int], shards: int, seed: int) -> np.ndarray:
    """How many rows each partition sends to each shard, drawn as a uniform shuffle would send them.

    Shard sizes differ by one at most.  Partition after partition draws its
    counts from the places still free (a multivariate hypergeometric draw), so
    rows and columns sum exactly to partition and shard sizes.
    """
    rng = np.random.default_rng(seed)
    free = np.full(shards, sum(rows) // shards, np.int64)
    free[:sum(rows) % shards] += 1
    matrix = np.zeros((len(rows), shards), np.int64)
    for i, n in enumerate(rows):
        matrix[i] = rng.multivariate_hypergeometric(free, n, method="marginals")
        free -= matrix[i]
    return matrix


def shuffle_into_shards(df: DataFrame, shards: int, seed: int = 0, block_rows: int = 100_000) -> DataFrame:
    """Add ``shard`` (from 0) and ``slot`` (place in the shard, gapless from 0) to every row.

    Every row is equally likely to get any place.  The rows are written once to
    the checkpoint folder; each partition then shuffles its rows over the
    shards by its row of the communication matrix, and after the exchange each
    shard is shuffled again, in blocks of about ``block_rows`` rows so that a
    shard of any size spreads over many tasks.  The driver holds one row of
    counts per partition.  Repeated rows and nulls are rows like any other;
    existing columns named ``shard`` or ``slot`` are replaced.  With fewer rows
    than shards, some shards stay empty.
    """
    own = [c for c in df.columns if c not in ("shard", "slot", "_draw", "_block")]
    df = cut_lineage(df.select(*own))
    counts = {r[0]: r[1] for r in df.groupBy(F.spark_partition_id()).count().collect()}
    partitions = df.rdd.getNumPartitions()
    matrix = df.sparkSession.sparkContext.broadcast(communication_matrix([counts.get(i, 0) for i in range(partitions)], shards, seed))

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part = TaskContext.get().partitionId()
        rng = np.random.default_rng([seed, part])
        places = rng.permutation(np.repeat(np.arange(shards, dtype=np.int32), matrix.value[part]))
        at = 0
        for batch in batches:
            n = batch.num_rows
            dealt = [pa.array(places[at:at + n]), pa.array(rng.integers(0, 1 << 62, n))]
            at += n
            yield pa.RecordBatch.from_arrays([*batch.columns, *dealt], [*batch.schema.names, "shard", "_draw"])

    kinds = ", ".join(f"`{f.name.replace('`', '``')}` {f.dataType.simpleString()}" for f in df.schema.fields)
    dealt = df.mapInArrow(deal, f"{kinds}, shard int, _draw long")
    blocks = max(1, sum(counts.values()) // (shards * block_rows))
    dealt = dealt.withColumn("_block", F.pmod("_draw", F.lit(blocks)))
    sizes = dealt.groupBy("shard", "_block").count()
    before = Window.partitionBy("shard").orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    starts = sizes.select("shard", "_block", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("_start"))
    place = F.row_number().over(Window.partitionBy("shard", "_block").orderBy("_draw"))
    return dealt.withColumn("_place", place).join(starts, ["shard", "_block"]).select(
        *own, "shard", (F.col("_start") + F.col("_place") - 1).alias("slot"))


def document_shards(spark: SparkSession, source_dir: str, shards: int = 24, seed: int = 0) -> DataFrame:
    """Shard and place of every document in a uniform shuffle with equal shard row counts."""
    docs = source_table(spark, source_dir, "documents")
    text = F.coalesce("text", F.lit(""))
    rows = docs.select(F.col("doc_id").cast("long"), (F.octet_length(text) + 8).cast("long").alias("size"),
                       F.crc32(text.cast("binary")).alias("text_crc32"))
    return shuffle_into_shards(rows, shards, seed).select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))
