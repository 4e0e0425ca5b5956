"""What listeners have in common and whether they come back."""

from __future__ import annotations

from functools import reduce
from operator import and_

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starforge.functions import epoch_to_timestamp, normalise_name, whole_number
from starforge.operators.cleaning import filter_plays
from starforge.operators.keys import sequential_ids
from starforge.operators.nearest import nearest_value
from starforge.plans.music import EVENT_KEY

#: Artists of one session that are paired at once.
_SESSION_BLOCK = 64


def listener_retention(log: DataFrame) -> DataFrame:
    """Of the listeners who started in each week, how many played in each later week.

    Weeks begin on Monday, UTC.  Plays are first reduced to one row for each
    listener and week, so even a very active listener is a short list.
    """
    weeks = filter_plays(log).select(whole_number("userId").alias("user_id"), F.trunc(F.to_date(epoch_to_timestamp("ts")), "week").alias("week"))
    weeks = weeks.where("user_id IS NOT NULL AND week IS NOT NULL").distinct()
    weeks = weeks.withColumn("cohort_week", F.min("week").over(Window.partitionBy("user_id")))
    later = (F.date_diff("week", "cohort_week") / 7).cast("int")
    counts = weeks.groupBy("cohort_week", later.alias("weeks_later")).agg(F.count(F.lit(1)).alias("listeners"))
    # Everyone plays in their first week.
    size = F.max(F.when(F.col("weeks_later") == 0, F.col("listeners"))).over(Window.partitionBy("cohort_week"))
    return counts.withColumn("cohort_size", size).select("cohort_week", "weeks_later", "cohort_size", "listeners",
                                                         (F.col("listeners") / F.col("cohort_size")).alias("retention"))


def artists_heard_together(log: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` artists most often heard in the same sessions as each artist.

    Similarity is the share of the sessions with either artist that have both.
    A session's artists are dealt to blocks, and each pair of blocks is a row
    of its own, so the pairs of a very long session are made by many tasks.
    Artists are numbered in the order of their names: pairs are many, and two
    numbers are shorter than two names.
    """
    heard = filter_plays(log).select(F.col("sessionId").alias("session"), normalise_name("artist").alias("artist")).where("artist <> ''").distinct()
    names = sequential_ids(heard.groupBy("artist").agg(F.count(F.lit(1)).alias("sessions")), ["artist"])
    one_artist = F.struct("id", "sessions").alias("artist")
    heard = heard.join(names, "artist").select("session", one_artist)
    blocks = heard.groupBy("session").agg(F.ceil(F.count(F.lit(1)) / _SESSION_BLOCK).alias("blocks"))
    dealt = heard.join(blocks, "session").groupBy("session", "blocks", F.pmod(F.xxhash64("artist.id"), "blocks").alias("block")).agg(
        F.collect_list("artist").alias("artists"))
    one = dealt.select("session", F.col("block").alias("i"), F.explode(F.sequence("block", F.col("blocks") - 1)).alias("j"), F.col("artists").alias("xs"))
    two = dealt.select("session", F.explode(F.sequence(F.lit(0).cast("bigint"), "block")).alias("i"), F.col("block").alias("j"), F.col("artists").alias("ys"))
    pairs = one.join(two, ["session", "i", "j"]).select("i", "j", F.explode("xs").alias("x"), "ys").select("i", "j", "x", F.explode("ys").alias("y"))
    # A number decides how many sessions its artist has, so these come along and needn't be looked up for each pair.
    pairs = pairs.where("i < j OR x.id < y.id").groupBy(F.least("x", "y").alias("x"), F.greatest("x", "y").alias("y")).agg(F.count(F.lit(1)).alias("shared_sessions"))
    similarity = F.col("shared_sessions") / (F.col("x.sessions") + F.col("y.sessions") - F.col("shared_sessions"))
    both = F.explode(F.array(F.struct(F.col("x.id").alias("id"), F.col("y.id").alias("other")), F.struct(F.col("y.id").alias("id"), F.col("x.id").alias("other"))))
    both = pairs.select(both.alias("p"), "shared_sessions", similarity.alias("similarity")).select("p.*", "shared_sessions", "similarity")
    best = Window.partitionBy("id").orderBy(F.desc("similarity"), F.desc("shared_sessions"), "other")
    ranked = both.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
    ranked = ranked.join(names.select("id", "artist"), "id").join(names.select(F.col("id").alias("other"), F.col("artist").alias("partner")), "other")
    return ranked.select("artist", "rank", "partner", "shared_sessions", "similarity")


def song_match_suggestions(log: DataFrame, songs: DataFrame) -> DataFrame:
    """For played songs that no catalogue record equals, the record of the same name with the closest length.

    Names are the same when they differ only in case and white space.
    """
    played = ["song", "artist", "length"]
    asked = filter_plays(log).where("song IS NOT NULL AND artist IS NOT NULL AND length IS NOT NULL").groupBy(*played).agg(
        F.count_distinct(F.struct(*EVENT_KEY)).alias("plays"))
    exact = songs.select("title", "artist_name", "duration")
    same = reduce(and_, [asked[p] == exact[s] for p, s in zip(played, exact.columns, strict=True)])
    asked = asked.join(exact, same, "left_anti").withColumns(
        {"_title": normalise_name("song"), "_name": normalise_name("artist"), "_seconds": F.col("length")})
    known = songs.where("song_id IS NOT NULL").select(normalise_name("title").alias("_title"), normalise_name("artist_name").alias("_name"),
                                                      F.col("duration").alias("_seconds"), "song_id")
    found = nearest_value(asked, known, ["_title", "_name"], "_seconds", "song_id", width=1.0)
    return found.select(*played, "plays", "song_id", F.col("off").alias("seconds_off"))
