"""Append arriving arrival extracts to the day-partitioned fact table, exactly once.

Each batch is cleaned and filtered against the fixed dimensions, reduced to
distinct rows, and anti-joined (null-safe on every column) with the rows
already stored in the same day partitions; only the remainder is appended.
A replayed extract, a batch retried after a crash, or a record repeated in
a later extract therefore adds nothing, and a late record still lands in
its own day's partition.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starforge import schemas
from starforge.plans import arrivals as A

DAY_PARTITIONS = ["arr_year", "arr_month", "arr_day"]


def _append_batch(spark: SparkSession, batch: DataFrame, dims: tuple[DataFrame, DataFrame, DataFrame],
                  path: str) -> None:
    # The batch's distinct fact rows feed both the day list and the append,
    # so they are cached for this batch only.
    facts = A.fact_arrivals(A.clean_arrivals(batch), *dims).distinct().persist()
    try:
        days = facts.select(*DAY_PARTITIONS).distinct().collect()
        if not days:
            return
        # Only the stored partitions of the batch's days are compared: the
        # predicate is on partition columns alone, so the scan is pruned.
        in_days = None
        for day in days:
            term = None
            for c in DAY_PARTITIONS:
                eq = F.col(c).eqNullSafe(F.lit(day[c]))
                term = eq if term is None else term & eq
            in_days = term if in_days is None else in_days | term
        same_days = spark.read.schema(schemas.FACT_ARRIVALS).parquet(path).where(in_days)
        cond = None
        for c in schemas.FACT_ARRIVALS.fieldNames():
            term = facts[c].eqNullSafe(same_days[c])
            cond = term if cond is None else cond & term
        fresh = facts.join(same_days, cond, "left_anti")
        (fresh.select(*schemas.FACT_ARRIVALS.fieldNames()).write.mode("append").partitionBy(*DAY_PARTITIONS)
         .parquet(path))
    finally:
        facts.unpersist()


def run_arrivals_append(spark: SparkSession, landing: str, dims: tuple[DataFrame, DataFrame, DataFrame],
                        root: str, max_files_per_trigger: int = 4) -> str:
    """Append every not-yet-processed extract in ``landing``; returns the fact table folder.

    ``dims`` are the demographics, airports and countries dimensions.
    """
    path = f"{root.rstrip('/')}/fact_immigration"
    empty = spark.createDataFrame([], schemas.FACT_ARRIVALS)
    empty.write.mode("append").partitionBy(*DAY_PARTITIONS).parquet(path)
    stream = (spark.readStream.schema(schemas.ARRIVAL_RECORDS).option("maxFilesPerTrigger", max_files_per_trigger)
              .option("recursiveFileLookup", "true").parquet(landing))
    query = (stream.writeStream.foreachBatch(lambda df, _batch_id: _append_batch(spark, df, dims, path))
             .option("checkpointLocation", f"{root.rstrip('/')}/_stream").trigger(availableNow=True).start())
    query.awaitTermination()
    return path


def read_facts(spark: SparkSession, path: str) -> DataFrame:
    """The appended fact table, read with its declared schema."""
    return spark.read.schema(schemas.FACT_ARRIVALS).parquet(path).select(*schemas.FACT_ARRIVALS.fieldNames())
