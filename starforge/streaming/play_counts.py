"""Running play counts for each song and artist, maintained as log files arrive.

Each batch adds its plays to a stored table and counts again only the days it
falls on: an event keeps its time, so all its copies lie on one day.  A song's
count is the sum over its days.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starforge import schemas
from starforge.functions import epoch_to_timestamp
from starforge.operators.cleaning import filter_plays
from starforge.plans.music import EVENT_KEY, nulls_last
from starforge.sinks import TableStore
from starforge.streaming.arriving import DATE_COLUMN, UNDATED, add_by_day, arriving_files, process_new

PLAYS, DAY_COUNTS = "song_plays", "song_day_counts"


def count_songs(plays: DataFrame) -> DataFrame:
    """Plays and latest time of each song and artist by day.

    Of an event's copies that in the smallest source file counts, then the
    smallest song and artist, nulls last.
    """
    copy = F.struct("source_file", *[c.alias(f"o{i}") for i, c in enumerate(nulls_last("song", "artist"))])
    once = plays.groupBy(DATE_COLUMN, *EVENT_KEY).agg(F.min(copy).alias("copy"))
    return once.groupBy(DATE_COLUMN, F.col("copy.o1").alias("song"), F.col("copy.o3").alias("artist")).agg(
        F.count(F.lit(1)).alias("plays"), F.max("ts").alias("last_ts"))


def fold_counts(store: TableStore, batch: DataFrame) -> None:
    """Add a batch of log rows to the stored plays and count the songs of its days again."""
    rows = filter_plays(batch).select(F.coalesce(F.to_date(epoch_to_timestamp("ts")), F.lit(UNDATED)).alias(DATE_COLUMN),
                                      *EVENT_KEY, "source_file", "song", "artist").distinct()
    days, plays = add_by_day(store, PLAYS, rows)
    if days:
        store.replace_partitions(DAY_COUNTS, count_songs(plays), DATE_COLUMN, days)


def run_play_counts(spark: SparkSession, landing: str, root: str, files_per_batch: int = 32, file_format: str = "parquet") -> TableStore:
    """Fold every not-yet-processed log file in ``landing`` into the running counts, then stop."""
    store = TableStore(spark, root)
    process_new(arriving_files(spark, landing, file_format=file_format, files_per_batch=files_per_batch), root,
                lambda batch: fold_counts(store, batch))
    return store


def final_counts(store: TableStore) -> DataFrame:
    """Current counts: ``song, artist, plays, last_played`` (empty before the first play)."""
    counts = store.read_if_exists(DAY_COUNTS)
    if counts is None:
        return store.spark.createDataFrame([], schemas.schema("SONG_PLAY_COUNTS"))
    return counts.groupBy("song", "artist").agg(F.sum("plays").cast("bigint").alias("plays"),
                                                epoch_to_timestamp(F.max("last_ts")).alias("last_played"))
