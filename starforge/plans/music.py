"""Music star schema: songs, artists, users and time dimensions and the play facts.

Four build profiles exist, differing in how rows are chosen and matched:

* ``upsert`` -- one row per key, first record wins, each user's latest level,
  one fact per play event with at most one catalogue match and sequential ids.
* ``warehouse`` -- distinct-row dimensions and an inner match of every event
  against raw catalogue records.
* ``reload`` -- distinct rows from plays, a left match on whole-second
  durations and md5 ids of session and second.
* ``lake`` -- any one row per key and an exact inner match, partitioned output.

All builders are pure functions from DataFrames to DataFrames.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starforge import schemas
from starforge.functions import (
    calendar_parts, epoch_datetime_text, epoch_seconds_text, epoch_to_second, epoch_to_timestamp,
    whole_number,
)
from starforge.operators.cleaning import filter_plays
from starforge.operators.dedup import first_by
from starforge.operators.joins import lookup_first
from starforge.operators.keys import md5_id, sequential_ids, unique_ids

#: Columns that identify one listening event across repeated deliveries.
EVENT_KEY = ["ts", "sessionId", "itemInSession"]
#: Load order of log rows.
LOAD_ORDER = ["ts", "sessionId", "itemInSession", "source_file"]


def nulls_last(*cols: str) -> list[Column]:
    """Ordering terms for ascending order with nulls after every value."""
    out = []
    for c in cols:
        out += [F.col(c).isNull(), F.col(c)]
    return out


def user_id_of(df: DataFrame) -> Column:
    """The event's user id as BIGINT, parsing raw text and passing staged integers through."""
    if dict(df.dtypes)["userId"] == "string":
        return whole_number("userId")
    return F.col("userId").cast("bigint")


# Events ---------------------------------------------------------------------

def distinct_events(log: DataFrame) -> DataFrame:
    """One row per event ``(ts, sessionId, itemInSession)``, taken from its smallest source file."""
    return first_by(log, EVENT_KEY, ["source_file"])


def play_events(log: DataFrame) -> DataFrame:
    """Distinct play events (page exactly ``NextSong``)."""
    return distinct_events(filter_plays(log))


def with_user_id(df: DataFrame, name: str = "user_id") -> DataFrame:
    return df.withColumn(name, user_id_of(df))


# Dimensions -----------------------------------------------------------------

def dim_songs(songs: DataFrame) -> DataFrame:
    """One row per song id; the record from the smallest source file wins."""
    rows = songs.where(F.col("song_id").isNotNull()).select(
        "song_id", "title", "artist_id", F.col("year").try_cast("int").alias("year"), "duration", "source_file")
    first = first_by(rows, ["song_id"], [F.col("source_file"), *nulls_last("title", "artist_id", "year", "duration")])
    return first.select("song_id", "title", "artist_id", "year",
                        F.col("duration").try_cast("decimal(9,5)").alias("duration"))


def dim_artists(songs: DataFrame) -> DataFrame:
    """One row per artist id, from the artist's record with the smallest song id."""
    rows = songs.where(F.col("artist_id").isNotNull()).select(
        "artist_id", "song_id", "source_file",
        F.col("artist_name").alias("name"), F.col("artist_location").alias("location"),
        F.col("artist_latitude").alias("latitude"), F.col("artist_longitude").alias("longitude"))
    first = first_by(rows, ["artist_id"], [*nulls_last("song_id"), F.col("source_file")])
    return first.select("artist_id", "name", "location",
                        F.col("latitude").try_cast("decimal(8,5)").alias("latitude"),
                        F.col("longitude").try_cast("decimal(10,5)").alias("longitude"))


def artist_names(songs: DataFrame) -> DataFrame:
    """``artist_id, name`` exactly as :func:`dim_artists` chooses them, reading only those columns.

    The first record is picked by the same order; among records that tie on
    it, the name is the first value compared in both, so the name agrees.
    """
    rows = songs.where(F.col("artist_id").isNotNull()).select(
        "artist_id", "song_id", "source_file", F.col("artist_name").alias("name"))
    first = first_by(rows, ["artist_id"], [*nulls_last("song_id"), F.col("source_file")])
    return first.select("artist_id", "name")


def dim_songs_distinct(songs: DataFrame) -> DataFrame:
    """Distinct catalogue song rows with an id; differing records of one id stay separate."""
    return songs.where(F.col("song_id").isNotNull()).select(
        "song_id", "title", "artist_id", F.col("year").try_cast("int").alias("year"),
        F.col("duration").cast("double").alias("duration")).distinct()


def dim_artists_distinct(songs: DataFrame) -> DataFrame:
    """Distinct catalogue artist rows with an id."""
    return songs.where(F.col("artist_id").isNotNull()).select(
        "artist_id", F.col("artist_name").alias("name"), F.col("artist_location").alias("location"),
        F.col("artist_latitude").alias("latitude"), F.col("artist_longitude").alias("longitude")).distinct()


def _user_columns() -> list[Column]:
    return [F.col("firstName").alias("first_name"), F.col("lastName").alias("last_name"),
            F.col("gender"), F.col("level")]


def dim_users(log: DataFrame) -> DataFrame:
    """One row per user from plays: names and gender from the first play, level from the last."""
    plays = with_user_id(filter_plays(log)).where(F.col("user_id").isNotNull())
    order = F.struct(*[F.col(c) for c in LOAD_ORDER])
    first = F.min(F.struct(order.alias("o"), F.struct("firstName", "lastName", "gender").alias("v")))
    last = F.max(F.struct(order.alias("o"), F.col("level").alias("v")))
    agg = plays.groupBy("user_id").agg(first.alias("f"), last.alias("l"))
    return agg.select("user_id", F.col("f.v.firstName").alias("first_name"),
                      F.col("f.v.lastName").alias("last_name"), F.col("f.v.gender").alias("gender"),
                      F.col("l.v").alias("level"))


def dim_users_any(log: DataFrame) -> DataFrame:
    """Any one play row per user id (all four values from that row)."""
    plays = with_user_id(filter_plays(log)).where(F.col("user_id").isNotNull())
    return plays.select("user_id", *_user_columns()).dropDuplicates(["user_id"])


def dim_users_distinct_events(log: DataFrame) -> DataFrame:
    """Distinct user rows over all events with a user id."""
    rows = with_user_id(log).where(F.col("user_id").isNotNull())
    return rows.select("user_id", *_user_columns()).distinct()


def dim_users_distinct_plays(log: DataFrame) -> DataFrame:
    """Distinct user rows over plays, keeping rows without a user id."""
    return with_user_id(filter_plays(log)).select("user_id", *_user_columns()).distinct()


def _time_rows(start_time: Column, weekday_origin: str | None) -> list[Column]:
    parts = calendar_parts(start_time, weekday_origin)
    return [start_time.alias("start_time"), *[c.alias(k) for k, c in parts.items()]]


def dim_time(log: DataFrame) -> DataFrame:
    """Calendar parts of each distinct play time, to the millisecond (Monday is weekday 0)."""
    ts = filter_plays(log).where(F.col("ts").isNotNull()).select("ts").distinct()
    return ts.select(*_time_rows(epoch_to_timestamp("ts"), "monday"))


def dim_time_seconds(log: DataFrame) -> DataFrame:
    """Calendar parts of each distinct whole second of any event (Sunday is weekday 0)."""
    secs = log.where(F.col("ts").isNotNull()).select(epoch_to_second("ts").alias("t")).distinct()
    return secs.select(*_time_rows(F.col("t"), "sunday"))


def dim_time_per_play(facts: DataFrame) -> DataFrame:
    """One time row per fact row, not deduplicated; month and weekday (Sunday 0) as text."""
    t = F.col("start_time")
    parts = calendar_parts(t, "sunday")
    return facts.select(t.alias("start_time"), parts["hour"].alias("hour"), parts["day"].alias("day"),
                        parts["week"].alias("week"), parts["month"].cast("string").alias("month"),
                        parts["year"].alias("year"), parts["weekday"].cast("string").alias("weekday"))


def dim_time_lake(log: DataFrame) -> DataFrame:
    """Each distinct play time with epoch-second text, datetime text and calendar parts."""
    ts = filter_plays(log).where(F.col("ts").isNotNull()).select("ts").distinct()
    t = epoch_to_timestamp("ts")
    parts = calendar_parts(t, None)
    return ts.select(t.alias("start_time"), epoch_seconds_text("ts").alias("epoch_seconds"),
                     epoch_datetime_text("ts").alias("start_time_text"),
                     *[c.alias(k) for k, c in parts.items()])


# Facts ----------------------------------------------------------------------

def song_candidates(songs_dim: DataFrame, artists_dim: DataFrame) -> DataFrame:
    """Song dimension rows joined to their artist: the lookup for play resolution."""
    return songs_dim.join(artists_dim.select("artist_id", "name"), "artist_id").select(
        "song_id", "artist_id", "title", "name", "duration")


def resolve_plays(events: DataFrame, candidates: DataFrame) -> DataFrame:
    """Add ``song_id`` and ``artist_id`` of at most one matching candidate (smallest song id).

    A play matches on exact title, exact artist name and length rounded to
    five decimals; without a match both ids are null.
    """
    return lookup_first(
        events, candidates,
        on=[(F.col("song"), "title"), (F.col("artist"), "name"),
            (F.col("length").try_cast("decimal(9,5)"), "duration")],
        take=["song_id", "artist_id"], prefer=["song_id"])


def fact_columns(start_time: Column, user_id: Column | None = None) -> list[Column]:
    user = whole_number("userId") if user_id is None else user_id
    return [start_time.alias("start_time"), user.alias("user_id"), F.col("level"),
            F.col("song_id"), F.col("artist_id"), F.col("sessionId").alias("session_id"),
            F.col("location"), F.col("userAgent").alias("user_agent")]


def resolved_plays(log: DataFrame, songs_dim: DataFrame, artists_dim: DataFrame) -> DataFrame:
    """The play facts' columns without ``songplay_id``, for reports that do not need the numbering."""
    resolved = resolve_plays(play_events(log), song_candidates(songs_dim, artists_dim))
    return resolved.select(*fact_columns(epoch_to_timestamp("ts")))


def fact_songplays(log: DataFrame, songs_dim: DataFrame, artists_dim: DataFrame) -> DataFrame:
    """One fact per play event with at most one catalogue match, numbered from 1 in time order."""
    resolved = resolve_plays(play_events(log), song_candidates(songs_dim, artists_dim))
    # Numbering shuffles and stores its rows, so they are narrowed to the facts and their order first.
    facts = resolved.select(*fact_columns(epoch_to_timestamp("ts")), *[F.col(c).alias(f"_{c}") for c in EVENT_KEY])
    numbered = sequential_ids(facts, [f"_{c}" for c in EVENT_KEY], name="songplay_id")
    return numbered.drop(*[f"_{c}" for c in EVENT_KEY])


def _match_raw(rows: DataFrame, songs: DataFrame, how: str, whole_seconds: bool) -> DataFrame:
    catalogue = songs.select(F.col("title").alias("_title"), F.col("artist_name").alias("_name"),
                             F.col("duration").alias("_duration"), "song_id", "artist_id")
    if whole_seconds:
        length_key = rows["length"].try_cast("bigint") == catalogue["_duration"].try_cast("bigint")
    else:
        length_key = rows["length"] == catalogue["_duration"]
    cond = (rows["song"] == catalogue["_title"]) & (rows["artist"] == catalogue["_name"]) & length_key
    return rows.join(catalogue, cond, how).select(*[rows[c] for c in rows.columns],
                                                  catalogue["song_id"], catalogue["artist_id"])


def fact_songplays_warehouse(events: DataFrame, songs: DataFrame) -> DataFrame:
    """Every event (any page) paired with every exactly matching raw catalogue record."""
    matched = _match_raw(events, songs, "inner", whole_seconds=False)
    rows = matched.select(*fact_columns(epoch_to_second("ts"), user_id_of(events)))
    return unique_ids(rows, "songplay_id").select(
        "songplay_id", *[f.name for f in schemas.SONGPLAYS.fields if f.name != "songplay_id"])


def fact_songplays_reload(log: DataFrame, songs: DataFrame) -> DataFrame:
    """Every play, left-matched on whole-second durations, with md5 ids of session and second."""
    matched = _match_raw(filter_plays(log), songs, "left", whole_seconds=True)
    rows = matched.select(*fact_columns(epoch_to_second("ts"), user_id_of(log)))
    return rows.select(md5_id("session_id", "start_time").alias("songplay_id"), *rows.columns)


def fact_songplays_lake(log: DataFrame, songs: DataFrame) -> DataFrame:
    """Plays matched exactly to raw catalogue records, with year and month for partitioning."""
    matched = _match_raw(filter_plays(log), songs, "inner", whole_seconds=False)
    t = epoch_to_timestamp("ts")
    rows = matched.select(*fact_columns(t), F.year(t).cast("int").alias("year"),
                          F.month(t).cast("int").alias("month"))
    return unique_ids(rows, "songplay_id").select("songplay_id", *rows.columns)


# Staging --------------------------------------------------------------------

def stage_events(log: DataFrame) -> DataFrame:
    """Every raw log row, typed, with the user id as an integer (null when not a whole number)."""
    return log.select(*[whole_number("userId").alias("userId") if c == "userId" else F.col(c)
                        for c in schemas.STAGING_EVENTS.fieldNames()])


def stage_songs(songs: DataFrame) -> DataFrame:
    """Every raw catalogue record, typed."""
    return songs.select(*schemas.STAGING_SONGS.fieldNames())
