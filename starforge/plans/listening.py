"""Listening analytics over the play facts and the raw log."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starforge.functions import epoch_to_timestamp, normalise_name, whole_number
from starforge.operators.aggregates import profile_lengths
from starforge.operators.cleaning import filter_plays
from starforge.operators.components import connected_components
from starforge.plans.music import EVENT_KEY, distinct_events, play_events, resolve_plays, song_candidates

#: Decimal type used to add up lengths exactly.
EXACT_SUM = "decimal(38,10)"
#: Relative standard deviation of the distinct-count sketches (well inside 5%).
DISTINCT_RSD = 0.01
#: Accuracy parameter of the quantile sketches (rank error about 1/accuracy).
QUANTILE_ACCURACY = 10000


def session_summary(log: DataFrame) -> DataFrame:
    """Per session: user, first and last event, events, plays, listened seconds, distinct songs.

    Events are deduplicated first (a shuffle on the event key, which is near
    unique) and then aggregated per session with map-side combining, so a
    very long session is not gathered into one task before it is reduced.
    """
    ev = distinct_events(log).select(
        "sessionId", "ts", whole_number("userId").alias("uid"),
        (F.col("page") == F.lit("NextSong")).alias("is_play"), "length", "song", "artist")
    play = F.col("is_play")
    return ev.groupBy(F.col("sessionId").alias("session_id")).agg(
        F.min("uid").alias("user_id"),
        epoch_to_timestamp(F.min("ts")).alias("first_event"),
        epoch_to_timestamp(F.max("ts")).alias("last_event"),
        F.count(F.lit(1)).alias("events"),
        F.count_if(play).alias("plays"),
        # Summed exactly as decimals, so the total does not depend on the order rows are added in.
        F.coalesce(F.sum(F.when(play, F.col("length").cast(EXACT_SUM))).cast("double"),
                   F.lit(0.0)).alias("listened_seconds"),
        F.count_distinct(F.when(play, F.struct("song", "artist"))).alias("distinct_songs"),
    )


def user_level_history(log: DataFrame, bucket_ms: int = 3_600_000) -> DataFrame:
    """Each user's level runs as ``valid_from``/``valid_to`` intervals.

    Runs are found in two passes so that a very active user is never sorted
    in one task: first within (user, hour) chunks, then the much shorter list
    of chunk runs is stitched per user, merging neighbours of equal level.
    """
    ev = distinct_events(log).select(
        whole_number("userId").alias("user_id"), "level", *EVENT_KEY).where(
        F.col("user_id").isNotNull() & F.col("level").isNotNull())
    ev = ev.withColumn("_bucket", F.floor(F.col("ts") / F.lit(bucket_ms)))
    order = [F.col(c) for c in EVENT_KEY]
    w1 = Window.partitionBy("user_id", "_bucket").orderBy(*order)
    starts = ev.withColumn("_new", F.coalesce(F.lag("level").over(w1) != F.col("level"), F.lit(True)))
    starts = starts.withColumn("_run", F.sum(F.col("_new").cast("int")).over(
        w1.rowsBetween(Window.unboundedPreceding, 0)))
    chunks = starts.groupBy("user_id", "_bucket", "_run").agg(
        F.first("level").alias("level"),
        F.min(F.struct(*order)).alias("_first"),
        F.count(F.lit(1)).alias("events"))
    w2 = Window.partitionBy("user_id").orderBy("_first")
    chunks = chunks.withColumn("_new", F.coalesce(F.lag("level").over(w2) != F.col("level"), F.lit(True)))
    chunks = chunks.withColumn("_run", F.sum(F.col("_new").cast("int")).over(
        w2.rowsBetween(Window.unboundedPreceding, 0)))
    runs = chunks.groupBy("user_id", "_run").agg(
        F.first("level").alias("level"), F.min("_first").alias("_first"), F.sum("events").alias("events"))
    w3 = Window.partitionBy("user_id").orderBy("_first")
    return runs.select(
        "user_id", "level", epoch_to_timestamp(F.col("_first.ts")).alias("valid_from"),
        epoch_to_timestamp(F.lead(F.col("_first.ts")).over(w3)).alias("valid_to"),
        F.col("events").cast("bigint").alias("events"))


def level_changes_by_day(log: DataFrame) -> DataFrame:
    """Subscription changes per UTC day: from which level to which, how many times and by how many users.

    A change is the start of every level run but a user's first, at the run's
    first event; runs come from :func:`user_level_history`, so repeated
    deliveries of an event count once.
    """
    runs = user_level_history(log)
    w = Window.partitionBy("user_id").orderBy("valid_from", "level")
    changes = runs.withColumn("from_level", F.lag("level").over(w)).where(F.col("from_level").isNotNull())
    return changes.groupBy(F.to_date("valid_from").alias("day"), "from_level",
                           F.col("level").alias("to_level")).agg(
        F.count(F.lit(1)).alias("changes"), F.count_distinct("user_id").alias("users"))


def unmatched_play_report(log: DataFrame, songs_dim: DataFrame, artists_dim: DataFrame) -> DataFrame:
    """Unresolved plays per (song, artist), and whether title and artist exist in the catalogue."""
    candidates = song_candidates(songs_dim, artists_dim)
    resolved = resolve_plays(play_events(log), candidates)
    misses = resolved.where(F.col("song_id").isNull()).groupBy("song", "artist").agg(
        F.count(F.lit(1)).alias("plays"),
        F.count_distinct(whole_number("userId")).alias("listeners"))
    known = candidates.select(F.col("title").alias("_t"), F.col("name").alias("_n")).distinct() \
        .withColumn("_known", F.lit(True))
    joined = misses.join(known, (misses["song"] == known["_t"]) & (misses["artist"] == known["_n"]), "left")
    return joined.select("song", "artist", "plays", "listeners",
                         F.coalesce(F.col("_known"), F.lit(False)).alias("title_artist_known"))


def top_songs_by_day(facts: DataFrame, songs_dim: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` most played resolved songs of each UTC day (ties by song id).

    Counts are aggregated before ranking, and the rank filter lets Spark keep
    only the top rows of each day before the window's shuffle.
    """
    counts = facts.where(F.col("song_id").isNotNull()).groupBy(
        F.to_date("start_time").alias("play_date"), "song_id").agg(F.count(F.lit(1)).alias("plays"))
    w = Window.partitionBy("play_date").orderBy(F.col("plays").desc(), F.col("song_id").asc())
    top = counts.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)
    titles = songs_dim.select("song_id", "title")
    return top.join(titles, "song_id", "left").select(
        "play_date", F.col("rank").cast("int").alias("rank"), "song_id", "title", "plays")


def artist_listeners(facts: DataFrame, artists_dim: DataFrame) -> DataFrame:
    """Plays, distinct listeners and paid plays per resolved artist."""
    agg = facts.where(F.col("artist_id").isNotNull()).groupBy("artist_id").agg(
        F.count(F.lit(1)).alias("plays"), F.count_distinct("user_id").alias("listeners"),
        F.count_if(F.col("level") == F.lit("paid")).alias("paid_plays"))
    return agg.join(artists_dim.select("artist_id", "name"), "artist_id", "left").select(
        "artist_id", "name", "plays", "listeners", "paid_plays")


def plays_by_hour_level(facts: DataFrame) -> DataFrame:
    """Plays, active users and matched plays by UTC hour and level."""
    return facts.groupBy(F.hour("start_time").cast("int").alias("hour"), "level").agg(
        F.count(F.lit(1)).alias("plays"), F.count_distinct("user_id").alias("users"),
        F.count("song_id").alias("matched"))


def approx_daily_listeners(log: DataFrame, rsd: float = DISTINCT_RSD) -> DataFrame:
    """Estimated distinct active users per UTC day, from mergeable HyperLogLog++ sketches."""
    rows = log.select(F.to_date(epoch_to_timestamp("ts")).alias("day"), whole_number("userId").alias("uid"))
    return rows.where(F.col("uid").isNotNull()).groupBy("day").agg(
        F.approx_count_distinct("uid", rsd).cast("bigint").alias("listeners"))


def approx_play_length_quantiles(log: DataFrame, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Approximate median, 90th and 99th percentile of play length per level.

    The quantile sketches are built per task and merged, so a level holding
    most plays needs bounded memory and no single-task sort.
    """
    plays = play_events(log).where(F.col("length").isNotNull())
    q = F.percentile_approx("length", [0.5, 0.9, 0.99], accuracy)
    agg = plays.groupBy("level").agg(F.count(F.lit(1)).alias("plays"), q.alias("q"))
    return agg.select("level", "plays", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"),
                      F.col("q")[2].alias("p99"))


def artist_identity_clusters(songs: DataFrame) -> DataFrame:
    """Artist ids linked transitively through a shared normalised name, as clusters."""
    rows = songs.where(F.col("artist_id").isNotNull()).select(
        "artist_id", normalise_name("artist_name").alias("norm"))
    ids = rows.select("artist_id").distinct()
    edges = rows.where(F.col("norm").isNotNull() & (F.col("norm") != "")).select("artist_id", "norm")
    comp = connected_components(ids, edges, node="artist_id", attribute="norm")
    sizes = comp.groupBy("component").agg(F.count(F.lit(1)).alias("cluster_size"))
    names = edges.join(comp, "artist_id").groupBy("component").agg(
        F.count_distinct("norm").alias("names"))
    return comp.join(sizes, "component").join(names, "component", "left").select(
        "artist_id", F.col("component").alias("cluster_id"), F.col("cluster_size").cast("bigint"),
        F.coalesce(F.col("names"), F.lit(0)).cast("bigint").alias("names"))


#: Catalogue fields profiled, in their file order.
SONG_PROFILE_FIELDS = ["num_songs", "artist_id", "artist_latitude", "artist_longitude", "artist_location",
                       "artist_name", "song_id", "title", "duration", "year"]


def song_field_profile(songs: DataFrame) -> DataFrame:
    """Per catalogue field: total rows, present values and mean/max/min printed length."""
    year_rule = {"year": lambda c: c.isNotNull() & (F.length(c.cast("string")) == 4)}
    return profile_lengths(songs, SONG_PROFILE_FIELDS, present=year_rule)


def log_field_profile(log: DataFrame) -> DataFrame:
    """Per log field (all but the source file): total, present values and printed lengths."""
    fields = [c for c in log.columns if c != "source_file"]
    return profile_lengths(log, fields)


def play_rows(log: DataFrame) -> DataFrame:
    """Plays as delivered (repeats kept)."""
    return filter_plays(log)
