"""Music queries over a folder of raw input tables.

Each function takes a session and the folder holding ``song_records`` and
``listen_log`` and returns the query's result as a DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starforge import schemas
from starforge.plans import erasure, history, listeners, listening, music
from starforge.operators.quality import orphan_report
from starforge.session import prepare, table_root
from starforge.sinks import TableStore
from starforge.sources import read_input


def _songs(spark: SparkSession, source_dir: str) -> DataFrame:
    prepare(spark)
    return read_input(spark, source_dir, "song_records")


def _log(spark: SparkSession, source_dir: str) -> DataFrame:
    prepare(spark)
    return read_input(spark, source_dir, "listen_log")


def stage_songs(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every catalogue record in a freshly reloaded staging table."""
    store = TableStore(spark, table_root(spark, "staging"))
    store.publish("staging_songs", music.stage_songs(_songs(spark, source_dir)), schema=schemas.STAGING_SONGS)
    return store.read("staging_songs")


def stage_events(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every log row in a freshly reloaded, typed staging table."""
    store = TableStore(spark, table_root(spark, "staging"))
    store.publish("staging_events", music.stage_events(_log(spark, source_dir)), schema=schemas.STAGING_EVENTS)
    return store.read("staging_events")


def dim_songs(spark: SparkSession, source_dir: str) -> DataFrame:
    return music.dim_songs(_songs(spark, source_dir))


def dim_songs_distinct(spark: SparkSession, source_dir: str) -> DataFrame:
    return music.dim_songs_distinct(_songs(spark, source_dir))


def dim_artists(spark: SparkSession, source_dir: str) -> DataFrame:
    return music.dim_artists(_songs(spark, source_dir))


def dim_artists_distinct(spark: SparkSession, source_dir: str) -> DataFrame:
    return music.dim_artists_distinct(_songs(spark, source_dir))


def dim_users(spark: SparkSession, source_dir: str) -> DataFrame:
    return music.dim_users(_log(spark, source_dir))


def dim_users_any(spark: SparkSession, source_dir: str) -> DataFrame:
    return music.dim_users_any(_log(spark, source_dir))


def dim_users_distinct_events(spark: SparkSession, source_dir: str) -> DataFrame:
    return music.dim_users_distinct_events(_log(spark, source_dir))


def dim_users_distinct_plays(spark: SparkSession, source_dir: str) -> DataFrame:
    return music.dim_users_distinct_plays(_log(spark, source_dir))


def dim_time(spark: SparkSession, source_dir: str) -> DataFrame:
    return music.dim_time(_log(spark, source_dir))


def dim_time_seconds(spark: SparkSession, source_dir: str) -> DataFrame:
    return music.dim_time_seconds(_log(spark, source_dir))


def dim_time_per_play(spark: SparkSession, source_dir: str) -> DataFrame:
    return music.dim_time_per_play(fact_songplays_reload(spark, source_dir))


def dim_time_lake(spark: SparkSession, source_dir: str) -> DataFrame:
    """The lake time table, written partitioned by year and month and read back."""
    from starforge.plans.music_star import write_lake_table
    rows = music.dim_time_lake(_log(spark, source_dir))
    return write_lake_table(spark, rows, table_root(spark, "lake"), "time", ["year", "month"], schemas.TIME_LAKE)


def fact_songplays(spark: SparkSession, source_dir: str) -> DataFrame:
    songs = _songs(spark, source_dir)
    return music.fact_songplays(_log(spark, source_dir), music.dim_songs(songs), music.artist_names(songs))


def fact_songplays_warehouse(spark: SparkSession, source_dir: str) -> DataFrame:
    return music.fact_songplays_warehouse(_log(spark, source_dir), _songs(spark, source_dir))


def fact_songplays_reload(spark: SparkSession, source_dir: str) -> DataFrame:
    return music.fact_songplays_reload(_log(spark, source_dir), _songs(spark, source_dir))


def fact_songplays_lake(spark: SparkSession, source_dir: str) -> DataFrame:
    """Lake play facts, written partitioned by year and month and read back."""
    from starforge.plans.music_star import write_lake_table
    rows = music.fact_songplays_lake(_log(spark, source_dir), _songs(spark, source_dir))
    return write_lake_table(spark, rows, table_root(spark, "lake"), "songplays", ["year", "month"],
                            schemas.SONGPLAYS_LAKE)


def songplay_orphan_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Fact foreign-key values that no dimension row carries (null counts as missing)."""
    songs, log = _songs(spark, source_dir), _log(spark, source_dir)
    songs_dim, artists_dim = music.dim_songs(songs), music.artist_names(songs)
    facts = music.resolved_plays(log, songs_dim, artists_dim)
    return orphan_report(facts, [
        ("user_id", music.dim_users(log), "user_id"),
        ("song_id", songs_dim, "song_id"),
        ("artist_id", artists_dim, "artist_id"),
        ("start_time", music.dim_time(log), "start_time"),
    ], as_text={"start_time": F.date_format("_v", "yyyy-MM-dd HH:mm:ss.SSS")})


def song_field_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    return listening.song_field_profile(_songs(spark, source_dir))


def log_field_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    return listening.log_field_profile(_log(spark, source_dir))


def session_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    return listening.session_summary(_log(spark, source_dir))


def user_level_history(spark: SparkSession, source_dir: str) -> DataFrame:
    return listening.user_level_history(_log(spark, source_dir))


def level_changes_by_day(spark: SparkSession, source_dir: str) -> DataFrame:
    """Free-to-paid and paid-to-free changes per day, with the number of users changing."""
    return listening.level_changes_by_day(_log(spark, source_dir))


def unmatched_play_report(spark: SparkSession, source_dir: str) -> DataFrame:
    songs = _songs(spark, source_dir)
    return listening.unmatched_play_report(_log(spark, source_dir), music.dim_songs(songs),
                                           music.artist_names(songs))


def top_songs_by_day(spark: SparkSession, source_dir: str) -> DataFrame:
    songs = _songs(spark, source_dir)
    songs_dim = music.dim_songs(songs)
    facts = music.resolved_plays(_log(spark, source_dir), songs_dim, music.artist_names(songs))
    return listening.top_songs_by_day(facts, songs_dim)


def artist_listeners(spark: SparkSession, source_dir: str) -> DataFrame:
    songs = _songs(spark, source_dir)
    artists_dim = music.artist_names(songs)
    facts = music.resolved_plays(_log(spark, source_dir), music.dim_songs(songs), artists_dim)
    return listening.artist_listeners(facts, artists_dim)


def plays_by_hour_level(spark: SparkSession, source_dir: str) -> DataFrame:
    songs = _songs(spark, source_dir)
    facts = music.resolved_plays(_log(spark, source_dir), music.dim_songs(songs), music.artist_names(songs))
    return listening.plays_by_hour_level(facts)


def approx_daily_listeners(spark: SparkSession, source_dir: str) -> DataFrame:
    return listening.approx_daily_listeners(_log(spark, source_dir))


def approx_play_length_quantiles(spark: SparkSession, source_dir: str) -> DataFrame:
    return listening.approx_play_length_quantiles(_log(spark, source_dir))


def artist_identity_clusters(spark: SparkSession, source_dir: str) -> DataFrame:
    return listening.artist_identity_clusters(_songs(spark, source_dir))


def listener_retention(spark: SparkSession, source_dir: str) -> DataFrame:
    return listeners.listener_retention(_log(spark, source_dir))


def artists_heard_together(spark: SparkSession, source_dir: str) -> DataFrame:
    return listeners.artists_heard_together(_log(spark, source_dir))


def song_match_suggestions(spark: SparkSession, source_dir: str) -> DataFrame:
    return listeners.song_match_suggestions(_log(spark, source_dir), _songs(spark, source_dir))


def artist_play_sessions(spark: SparkSession, source_dir: str) -> DataFrame:
    """Number of sessions in which each resolved artist was played."""
    songs = _songs(spark, source_dir)
    names = music.artist_names(songs)
    facts = music.resolved_plays(_log(spark, source_dir), music.dim_songs(songs), names)
    counts = facts.where("artist_id IS NOT NULL").groupBy("artist_id").agg(F.count_distinct("session_id").alias("sessions"))
    return counts.join(names, "artist_id", "left").select("artist_id", "name", "sessions")


def erase_cancelled_users(spark: SparkSession, source_dir: str) -> DataFrame:
    """Store the users, plays and history tables, erase the users who cancelled, and return the stored plays."""
    log, songs = _log(spark, source_dir), _songs(spark, source_dir)
    root = table_root(spark, "erasure")
    history.build_history_tables(spark, log, root)
    store = TableStore(spark, root)
    store.publish("users", music.dim_users(log))
    store.publish("songplays", music.fact_songplays(log, music.dim_songs(songs), music.artist_names(songs)))
    erasure.erase_users(store, erasure.cancelled_users(log))
    return store.read("songplays")
