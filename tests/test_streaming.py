"""Streaming jobs continued by a process that knows nothing but the files, with late, repeated and differing copies."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from starforge import schemas
from starforge.sinks import TableStore
from starforge.streaming.listening_days import dashboard, refresh_dashboard
from starforge.streaming.music_refresh import final_plays, merge_plays, run_refresh
from starforge.streaming.play_counts import final_counts, run_play_counts
from starforge.streaming.song_backfill import resolved_plays, run_backfill, store_plays

# Made-up plays: (milliseconds, session, item, user, level, song, length, source file).
DAY = 86_400_000
EARLY = [(5, 1, 0, " 7 ", "free", "a", 10.0, "f1"), (6, 1, 1, "7", "paid", "b", None, "f1"), (DAY, 2, 0, "", "free", "a", 3.5, "f1")]
LATE = [(DAY + 1, 3, 0, "8", "paid", "a", 1.0, "f2"), (7, 4, 0, "9", "free", "a", 2.0, "f2"), (5, 1, 0, "7", "free", "z", 11.0, "f0"), EARLY[1]]


def log_rows(spark, plays):
    rows = spark.createDataFrame(plays, "ts long, sessionId long, itemInSession long, userId string, level string, song string, length double, "
                                        "source_file string").withColumns({"page": F.lit("NextSong"), "artist": F.lit("x")})
    return rows.select(*[(F.col(f.name) if f.name in rows.columns else F.lit(None)).cast(f.dataType).alias(f.name) for f in schemas.LISTEN_LOG.fields])


def forget(spark, store: TableStore) -> None:
    """Leave nothing but the files, as when a process ends."""
    spark.sql(f"DROP DATABASE `{store.database}` CASCADE")


@pytest.mark.parametrize("waves", [(EARLY, LATE), (LATE, EARLY)])
def test_song_counts_and_plays_survive_the_process(spark, scratch, waves):
    songs = spark.createDataFrame([], schemas.SONG_RECORDS)
    for number, wave in enumerate(waves):
        log_rows(spark, wave).coalesce(1).write.mode("append").parquet(f"{scratch}/landing")
        counts, plays = run_play_counts(spark, f"{scratch}/landing", f"{scratch}/counts"), run_refresh(spark, f"{scratch}/landing", songs, f"{scratch}/plays")
        if number == 0:
            forget(spark, counts)
            forget(spark, plays)
    # The play at 5 ms names another song in the smaller source file.
    assert {(r.song, r.plays, r.last_played) for r in final_counts(counts).collect()} == {
        ("a", 3, dt.datetime(1970, 1, 2, 0, 0, 0, 1000)), ("b", 1, dt.datetime(1970, 1, 1, 0, 0, 0, 6000)),
        ("z", 1, dt.datetime(1970, 1, 1, 0, 0, 0, 5000))}
    found = final_plays(plays).collect()
    assert sorted((r.session_id, r.item_in_session) for r in found) == [(1, 0), (1, 1), (2, 0), (3, 0), (4, 0)]
    assert len({r.songplay_id for r in found}) == 5


def test_dashboard_reads_json_and_survives_the_process(spark, scratch):
    for number, wave in enumerate((EARLY, LATE, EARLY)):
        log_rows(spark, wave).drop("source_file").coalesce(1).write.mode("append").json(f"{scratch}/landing")
        store = refresh_dashboard(spark, f"{scratch}/landing", f"{scratch}/tables")
        if number == 0:
            forget(spark, store)
    first, second = dt.date(1970, 1, 1), dt.date(1970, 1, 2)
    assert sorted(map(tuple, dashboard(store).collect())) == [(first, 3, 2, 1, 2, 13.0), (second, 2, 1, 1, 2, 4.5)]
    assert dashboard(TableStore(spark, f"{scratch}/none")).count() == 0


def test_the_first_delivery_of_a_song_counts(spark, scratch):
    def songs(*rows):
        made = spark.createDataFrame([(i, a, t, d, f) for i, a, t, d, f in rows], "song_id string, artist_id string, title string, duration double, source_file string")
        made = made.withColumn("artist_name", F.lit("x"))
        return made.select(*[(F.col(f.name) if f.name in made.columns else F.lit(None)).cast(f.dataType).alias(f.name) for f in schemas.SONG_RECORDS.fields])

    store = TableStore(spark, f"{scratch}/tables")
    store_plays(store, log_rows(spark, EARLY + LATE))
    none = resolved_plays(store)
    assert none.count() == 5 and none.where("song_id IS NOT NULL").count() == 0
    waves = [songs(("S2", "A", "a", 10.0, "d/B/1"), ("S1", "A", "a", 10.0, "d/B/2"), ("S0", None, "a", 10.0, "d/B/2"), ("S5", "A", "a", 3.5, "d/B/1")),
             songs(("S0", "A", "a", 10.0, "d/C/1"), ("S9", "A", "z", 11.0, "d/A/1"), ("S3", "A", "a", 2.0, "d/C/1")),
             songs(("S0", "A", "a", 3.5, "d/B/1"), ("S3", "A", "a", 2.0, "d/C/1"))]
    for number, wave in enumerate(waves):
        wave.coalesce(1).write.mode("append").parquet(f"{scratch}/landing")
        store = run_backfill(spark, f"{scratch}/landing", f"{scratch}/tables")
        if number == 0:
            assert {(r.session_id, r.song_id) for r in resolved_plays(store).where("song_id IS NOT NULL").collect()} == {(1, "S1"), (2, "S5")}
            forget(spark, store)
    # The play at 5 ms also matches a delivery that sorts first but came later.
    assert {(r.session_id, r.item_in_session): (r.song_id, r.delivery) for r in resolved_plays(store).collect()} == {
        (1, 0): ("S9", "A"), (1, 1): (None, None), (2, 0): ("S5", "B"), (3, 0): (None, None), (4, 0): ("S3", "C")}


def test_only_days_with_stored_plays_are_merged(spark):
    # Made-up plays: (start, session, item, level, source file, day).
    kinds = "start_time timestamp, session_id long, item_in_session long, level string, source_file string, play_date date"
    first, second = dt.datetime(2024, 1, 1, 8), dt.datetime(2024, 1, 2, 8)
    stored = merge_plays(None, spark.createDataFrame([(first, 1, 0, "free", "f2", first.date())], kinds), 0)
    assert "Exchange" not in stored._jdf.queryExecution().toString()
    fresh = [(first, 1, 0, "paid", "f1", first.date()), (first, 1, 1, "free", "f3", first.date()), (second, 2, 0, "free", "f3", second.date())]
    merged = merge_plays(stored, spark.createDataFrame(fresh, kinds), 1 << 40).collect()
    kept = stored.first()["songplay_id"]
    assert sorted((r.session_id, r.item_in_session, r.level, r.source_file) for r in merged) == [(1, 0, "paid", "f1"), (1, 1, "free", "f3"), (2, 0, "free", "f3")]
    assert len({r.songplay_id for r in merged}) == 3 and {r.songplay_id for r in merged if r.level == "paid"} == {kept}
