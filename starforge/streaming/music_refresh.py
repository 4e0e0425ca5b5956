"""Incremental refresh of plays, users and time as listening-log files arrive.

Plays and time are partitioned by day, and a batch rewrites only the days it
touches; users, one row per user, are merged whole.

Every merge is commutative and idempotent: an event keeps the row from its
smallest source file, a user keeps the names of the earliest play and the
level of the latest one (both orders are stored), and time rows are inserted
when absent.  Files may therefore arrive in any order, late, or twice, and
the final tables equal a batch build over all files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starforge import schemas
from starforge.functions import epoch_to_timestamp, whole_number
from starforge.plans import music
from starforge.session import cut_lineage
from starforge.sinks import TableStore
from starforge.streaming.arriving import DATE_COLUMN, UNDATED, arriving_files, process_new


def _batch_plays(batch: DataFrame, candidates: DataFrame) -> DataFrame:
    resolved = music.resolve_plays(music.play_events(batch), candidates)
    start = epoch_to_timestamp("ts")
    return resolved.select(
        start.alias("start_time"), whole_number("userId").alias("user_id"), "level",
        "song_id", "artist_id", F.col("sessionId").alias("session_id"),
        F.col("itemInSession").alias("item_in_session"), "location", F.col("userAgent").alias("user_agent"),
        "source_file", F.coalesce(F.to_date(start), F.lit(UNDATED)).alias(DATE_COLUMN))


def merge_plays(existing: DataFrame | None, fresh: DataFrame, offset: int) -> DataFrame:
    """Merge plays by event identity; the smallest source file wins and stored ids are kept.

    ``existing`` holds the stored rows of the partitions ``fresh`` touches;
    new events are numbered above ``offset``.  ``fresh`` has one row for each
    event, so on days without stored rows there is nothing to merge it with.
    """
    key = ["start_time", "session_id", "item_in_session", DATE_COLUMN]
    values = [c for c in fresh.columns if c not in key and c != "source_file"]
    rows = fresh.withColumn("songplay_id", F.lit(None).cast("bigint"))
    stored_days = [] if existing is None else [r[0] for r in existing.select(DATE_COLUMN).distinct().collect()]
    if stored_days:
        met = F.col(DATE_COLUMN).isin(stored_days)
        both = existing.select(*rows.columns).unionByName(rows.where(met))
        merged = both.groupBy(*key).agg(F.min(F.struct("source_file", *values)).alias("r"), F.max("songplay_id").alias("songplay_id"))
        rows = merged.select(*key, "r.*", "songplay_id").unionByName(rows.where(~met))
    fresh_id = F.monotonically_increasing_id() + F.lit(offset + 1)
    return rows.select(F.coalesce(F.col("songplay_id"), fresh_id).alias("songplay_id"),
                       *[c for c in key if c != DATE_COLUMN], *values, "source_file", DATE_COLUMN)


def merge_users(existing: DataFrame | None, batch: DataFrame) -> DataFrame:
    """Per user: names and gender of the earliest play, level of the latest; orders are kept."""
    plays = music.filter_plays(batch).withColumn("user_id", whole_number("userId")).where(F.col("user_id").isNotNull())
    order = F.struct(*[F.col(c) for c in music.LOAD_ORDER])
    rows = plays.select("user_id",
                        F.struct(order.alias("o"), F.struct(F.col("firstName").alias("first_name"),
                                                            F.col("lastName").alias("last_name"),
                                                            "gender").alias("v")).alias("first"),
                        F.struct(order.alias("o"), F.col("level").alias("v")).alias("last"))
    if existing is not None:
        rows = existing.select("user_id", "first", "last").unionByName(rows)
    merged = rows.groupBy("user_id").agg(F.min("first").alias("first"), F.max("last").alias("last"))
    return merged.select("user_id", F.col("first.v.first_name").alias("first_name"),
                         F.col("first.v.last_name").alias("last_name"), F.col("first.v.gender").alias("gender"),
                         F.col("last.v").alias("level"), "first", "last")


def merge_time(existing: DataFrame | None, batch: DataFrame) -> DataFrame:
    """Calendar rows of the touched days: stored rows plus play times not yet present."""
    fresh = music.dim_time(batch).withColumn(DATE_COLUMN, F.to_date("start_time"))
    if existing is None:
        return fresh
    existing = existing.select(*fresh.columns)
    return existing.unionByName(fresh.join(existing.select("start_time"), "start_time", "left_anti"))


def _touched(table: DataFrame | None, days: list) -> DataFrame | None:
    return None if table is None else table.where(F.col(DATE_COLUMN).isin(days))


def merge_batch(store: TableStore, batch: DataFrame, candidates: DataFrame) -> None:
    """Merge one batch of raw log rows into the plays, users and time tables.

    Only the days the batch's plays fall on are read and rewritten in the
    plays and time tables; the users table (one row per user) is merged whole.
    The day list of a batch is the only thing collected to the driver.
    """
    # The resolved batch feeds the day list and the merge; it is cached for the
    # batch only (a lost block is recomputed from the batch's files).
    fresh = _batch_plays(batch, candidates).persist()
    try:
        days = sorted(r[0] for r in fresh.select(DATE_COLUMN).distinct().collect())
        if days:
            _merge_days(store, batch, fresh, days)
    finally:
        fresh.unpersist()


def _merge_days(store: TableStore, batch: DataFrame, fresh: DataFrame, days: list) -> None:
    stored = _touched(store.read_if_exists("plays"), days)
    # Largest id handed out so far: the recorded maximum, and the touched days'
    # stored ids in case a previous attempt of this batch stopped before
    # recording it.
    recorded = store.read_if_exists("plays_max_id")
    offset = recorded.first()["max_id"] if recorded is not None else 0
    if stored is not None:
        offset = max(offset, stored.agg(F.max("songplay_id")).first()[0] or 0)
    store.replace_partitions("plays", merge_plays(stored, fresh, offset), DATE_COLUMN, days)
    # Ids are assigned while writing, so the new maximum is read from what was written.
    top = _touched(store.read("plays"), days).agg(F.max("songplay_id")).first()[0] or 0
    spark = batch.sparkSession
    store.publish("plays_max_id", spark.range(1).select(F.lit(max(offset, top)).cast("bigint").alias("max_id")))
    store.publish("users", merge_users(store.read_if_exists("users"), batch))
    store.replace_partitions("time", merge_time(_touched(store.read_if_exists("time"), days), batch),
                             DATE_COLUMN, days)


def run_refresh(spark: SparkSession, landing: str, songs: DataFrame, root: str,
                files_per_batch: int = 32, file_format: str = "parquet") -> TableStore:
    """Process every log file in ``landing`` not yet loaded, then stop.

    Progress and tables lie under ``root``, so calling this again after more
    files arrive (or after a crash), also in a new process, goes on exactly
    where the last committed batch ended.
    """
    store = TableStore(spark, root)
    # Stored once for all batches of the run.
    candidates = cut_lineage(music.song_candidates(music.dim_songs(songs), music.dim_artists(songs)))
    process_new(arriving_files(spark, landing, file_format=file_format, files_per_batch=files_per_batch), root,
                lambda batch: merge_batch(store, batch, candidates))
    return store


def _final(store: TableStore, name: str, schema_name: str) -> DataFrame:
    schema = schemas.schema(schema_name)
    if not store.exists(name):
        return store.spark.createDataFrame([], schema)
    return store.read(name).select(*schema.fieldNames())


def final_plays(store: TableStore) -> DataFrame:
    """The plays table without its bookkeeping columns (empty before the first play)."""
    return _final(store, "plays", "REFRESH_PLAYS")


def final_users(store: TableStore) -> DataFrame:
    return _final(store, "users", "USERS")


def final_time(store: TableStore) -> DataFrame:
    return _final(store, "time", "TIME")
