"""A dashboard of listening days, kept current as log files arrive.

Each batch adds its plays to a stored table and counts again only the days it
falls on.  All measures are distinct counts or sums over distinct plays, so
late events, files delivered again and repeated batches change nothing that
they shouldn't.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starforge.functions import epoch_to_timestamp, whole_number
from starforge.operators.cleaning import filter_plays
from starforge.sinks import TableStore
from starforge.streaming.arriving import DATE_COLUMN, add_by_day, arriving_files, process_new

PLAYS, DASHBOARD = "day_plays", "listening_days"
_PLAY = ["ts", "session_id", "item_in_session"]
_DASHBOARD_COLUMNS = ("play_date date, plays bigint, listeners bigint, paid_listeners bigint, sessions bigint, "
                      "listened_seconds double")


def day_plays(log: DataFrame) -> DataFrame:
    """What the dashboard needs of each play as delivered; rows without a time belong to no day."""
    return filter_plays(log).where("ts IS NOT NULL").select(
        F.to_date(epoch_to_timestamp("ts")).alias(DATE_COLUMN), "ts", F.col("sessionId").alias("session_id"),
        F.col("itemInSession").alias("item_in_session"), whole_number("userId").alias("user_id"),
        F.col("level").eqNullSafe("paid").alias("paid"), "length").distinct()


def summarise_days(plays: DataFrame) -> DataFrame:
    """Plays, listeners, paying listeners, sessions and listened seconds of each day.

    A play whose copies differ in length counts with the longest.
    """
    once = plays.groupBy(DATE_COLUMN, *_PLAY).agg(F.max("length").alias("length"))
    heard = once.groupBy(DATE_COLUMN).agg(
        F.count(F.lit(1)).alias("plays"),
        F.coalesce(F.sum(F.col("length").cast("decimal(38,10)")).cast("double"), F.lit(0.0)).alias("listened_seconds"))
    who = plays.groupBy(DATE_COLUMN).agg(
        F.count_distinct("user_id").alias("listeners"), F.count_distinct(F.when(F.col("paid"), F.col("user_id"))).alias("paid_listeners"),
        F.count_distinct("session_id").alias("sessions"))
    return heard.join(who, DATE_COLUMN).select(DATE_COLUMN, "plays", "listeners", "paid_listeners", "sessions", "listened_seconds")


def fold_listening(store: TableStore, batch: DataFrame) -> None:
    """Add a batch of log rows to the stored plays and bring the days it touches up to date."""
    days, plays = add_by_day(store, PLAYS, day_plays(batch))
    fresh = summarise_days(plays)
    shown = store.read_if_exists(DASHBOARD)
    # The dashboard has one row a day, so it is replaced whole.
    store.publish(DASHBOARD, fresh if shown is None else shown.where(~F.col(DATE_COLUMN).isin(days)).unionByName(fresh))


def refresh_dashboard(spark: SparkSession, landing: str, root: str, file_format: str = "json", files_per_batch: int = 32) -> TableStore:
    """Fold every log file that arrived in ``landing`` since the last call into the tables under ``root``."""
    store = TableStore(spark, root)
    process_new(arriving_files(spark, landing, file_format=file_format, files_per_batch=files_per_batch), root,
                lambda batch: fold_listening(store, batch))
    return store


def dashboard(store: TableStore) -> DataFrame:
    """One row for each day with plays (none before the first play)."""
    shown = store.read_if_exists(DASHBOARD)
    return store.spark.createDataFrame([], _DASHBOARD_COLUMNS) if shown is None else shown
