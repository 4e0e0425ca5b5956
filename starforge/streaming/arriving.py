"""Files arriving in a folder, read as a stream, and tables that a stream adds rows to by day."""

from __future__ import annotations

import datetime
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from starforge import schemas
from starforge.sinks import TableStore

#: Day partition of stored rows.
DATE_COLUMN = "play_date"
#: Day under which rows without a time are stored.
UNDATED = datetime.date(1970, 1, 1)


def arriving_files(spark: SparkSession, landing: str, schema: StructType | None = None, file_format: str = "parquet",
                   files_per_batch: int = 32) -> DataFrame:
    """The files below ``landing``, in order of arrival, as a stream of rows (of the listening log without a ``schema``).

    ``file_format`` is ``parquet`` or ``json`` (one object a line).  A row
    without a ``source_file`` gets the path of the file it came in.
    """
    rows = (spark.readStream.schema(schema or schemas.LISTEN_LOG).format(file_format).option("maxFilesPerTrigger", files_per_batch)
            .option("recursiveFileLookup", "true").load(landing))
    return rows.withColumn("source_file", F.coalesce("source_file", F.col("_metadata.file_path")))


def process_new(stream: DataFrame, root: str, fold: Callable[[DataFrame], None]) -> None:
    """Pass every batch not yet processed to ``fold``, then stop.

    Progress lies under ``root``, beside the tables, so a later call goes on
    where the last finished batch ended, in this process or another.
    """
    query = (stream.writeStream.foreachBatch(lambda batch, _: fold(batch))
             .option("checkpointLocation", f"{root.rstrip('/')}/_stream").trigger(availableNow=True).start())
    query.awaitTermination()


def add_by_day(store: TableStore, name: str, rows: DataFrame) -> tuple[list[datetime.date], DataFrame]:
    """Append ``rows`` to the day-partitioned table ``name``; returns their days and all stored rows of these days.

    A batch repeated after a failure stores its rows twice, so what is computed
    from them must not depend on repeats.  The list of a batch's days is all
    that reaches the driver.
    """
    # Read again for each use, the batch's files would be parsed twice.
    rows = rows.persist()
    try:
        days = sorted(r[0] for r in rows.select(DATE_COLUMN).distinct().collect())
        if store.exists(name):
            store.append(name, rows.select(*store.read(name).columns))
        else:
            store.publish(name, rows, partition_by=[DATE_COLUMN])
    finally:
        rows.unpersist()
    return days, store.read(name).where(F.col(DATE_COLUMN).isin(days))
