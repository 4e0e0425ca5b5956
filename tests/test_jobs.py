"""Star-schema jobs, history tables and approximate reports checked against exact answers."""

from __future__ import annotations

import datetime as dt
from pathlib import Path

import pandas as pd
import pytest
from pyspark.sql import functions as F

from starforge import schemas
from starforge.operators.quality import QualityCheckError
from starforge.plans import listening, music, music_star
from starforge.plans.arrivals_jobs import ArrivalInputs, ArrivalStar, write_star
from starforge.sinks import TableStore
from starforge.sources import read_input


def _inputs(spark, folder):
    return read_input(spark, folder, "song_records"), read_input(spark, folder, "listen_log")


def _table_rows(store, name):
    return sorted(tuple(r) for r in store.read(name).collect())


def test_upsert_star_rerun_leaves_identical_tables(spark, sf0001, scratch):
    songs, log = _inputs(spark, sf0001)
    first = {r.table_name: r.row_count for r in music_star.build_star_upsert(spark, songs, log, scratch).collect()}
    store = TableStore(spark, scratch)
    before = {t: _table_rows(store, t) for t in music_star.STAR_TABLES}
    music_star.build_star_upsert(spark, songs, log, scratch).collect()
    after = {t: _table_rows(store, t) for t in music_star.STAR_TABLES}
    assert before == after
    assert first["songplays"] == music.play_events(log).count()
    expected = sorted(tuple(r) for r in music.fact_songplays(log, music.dim_songs(songs), music.dim_artists(songs)).collect())
    assert after["songplays"] == expected


def test_upsert_star_second_batch_updates_level_only(spark, scratch):
    # Made-up log rows for one user whose level and surname change in a later batch.
    cols = schemas.LISTEN_LOG.fieldNames()

    def row(ts, item, last, level, f):
        values = dict(artist="A", auth="Logged In", firstName="Ann", gender="F", itemInSession=item, lastName=last,
                      length=1.0, level=level, location="X", method="PUT", page="NextSong", registration=1.0,
                      sessionId=7, song="S", status=200, ts=ts, userAgent="ua", userId="5", source_file=f)
        return tuple(values[c] for c in cols)
    songs = spark.createDataFrame([], schemas.SONG_RECORDS)
    batch1 = spark.createDataFrame([row(1000, 0, "Lee", "free", "d1")], schemas.LISTEN_LOG)
    batch2 = spark.createDataFrame([row(2000, 1, "Ray", "paid", "d2")], schemas.LISTEN_LOG)
    music_star.build_star_upsert(spark, songs, batch1, scratch).collect()
    music_star.build_star_upsert(spark, songs, batch2, scratch).collect()
    store = TableStore(spark, scratch)
    assert [tuple(r) for r in store.read("users").collect()] == [(5, "Ann", "Lee", "F", "paid")]
    assert sorted(r.songplay_id for r in store.read("songplays").collect()) == [1, 2]


def _play(**given):
    """A made-up log row."""
    values = dict(artist="A", auth="Logged In", firstName="Ann", gender="F", itemInSession=0, lastName="Lee", length=1.0,
                  level="free", location="X", method="PUT", page="NextSong", registration=1.0, sessionId=7, song="S",
                  status=200, ts=1000, userAgent="ua", userId="5", source_file="d1") | given
    return tuple(values[c] for c in schemas.LISTEN_LOG.fieldNames())


def test_upsert_star_keeps_its_tables_between_runs(spark, scratch):
    # One play has no time; the second run must know it again.
    plays = [_play(), _play(ts=None, itemInSession=1), _play(ts=2000, itemInSession=2)]
    spark.createDataFrame(plays[:2], schemas.LISTEN_LOG).write.parquet(f"{scratch}/in/listen_log.parquet")
    spark.createDataFrame([], schemas.SONG_RECORDS).write.parquet(f"{scratch}/in/song_records.parquet")
    spark.conf.set("starforge.output.dir", f"{scratch}/out")
    try:
        runs = [music_star.music_star_upsert(spark, f"{scratch}/in").collect() for _ in range(2)]
        spark.createDataFrame(plays[2:], schemas.LISTEN_LOG).write.mode("append").parquet(f"{scratch}/in/listen_log.parquet")
        runs.append(music_star.music_star_upsert(spark, f"{scratch}/in").collect())
    finally:
        spark.conf.unset("starforge.output.dir")
    assert [{r.table_name: r.row_count for r in run}["songplays"] for run in runs] == [2, 2, 3]
    stored = TableStore(spark, f"{scratch}/out/music_upsert").read("songplays").collect()
    assert sorted(r.songplay_id for r in stored) == [1, 2, 3]


def test_refresh_takes_plays_without_a_time(spark, scratch):
    from starforge.streaming.music_refresh import final_plays, final_time, run_refresh
    songs = spark.createDataFrame([], schemas.SONG_RECORDS)
    for item in (1, 2):
        rows = [_play(), _play(ts=None, itemInSession=1), _play(ts=None, itemInSession=item)]
        spark.createDataFrame(rows, schemas.LISTEN_LOG).write.mode("append").parquet(f"{scratch}/landing")
        store = run_refresh(spark, f"{scratch}/landing", songs, f"{scratch}/out")
    assert sorted(((r.start_time is None, r.item_in_session) for r in final_plays(store).collect())) == [(False, 0), (True, 1), (True, 2)]
    assert final_time(store).count() == 1


def test_smaller_lake_leaves_nothing_of_the_larger_one(spark, scratch):
    log = spark.createDataFrame([_play()], schemas.LISTEN_LOG)
    songs = [(f"S{i}", 1, f"A{i}", None, None, "", "A", "S", 1.0, 2000 + i, "f") for i in range(3)]
    for n in (3, 1):
        built = music_star.build_star_lake(spark, spark.createDataFrame(songs[:n], schemas.SONG_RECORDS), log, scratch)
        assert {r.table_name: r.row_count for r in built.collect()}["songs"] == n


def test_lake_songs_of_many_artists_are_written_by_many_tasks(spark, scratch):
    songs = [(f"S{i}", 1, f"A{i}", None, None, "", "A", "S", 1.0, 2000 + i % 3, "f") for i in range(60)]
    log = spark.createDataFrame([_play()], schemas.LISTEN_LOG)
    built = music_star.build_star_lake(spark, spark.createDataFrame(songs, schemas.SONG_RECORDS), log, scratch)
    assert {r.table_name: r.row_count for r in built.collect()}["songs"] == 60
    files = list(Path(TableStore(spark, scratch).location("songs").removeprefix("file:")).glob("year=*/artist_id=*/part-*.parquet"))
    # The number after "part" is the task's.
    assert len(files) == 60 and len({f.name.split("-")[1] for f in files}) > 1


def test_reload_fails_after_writing_the_report(spark, scratch):
    # Made-up play without a user id: the users table then holds a null key.
    cols = schemas.LISTEN_LOG.fieldNames()
    values = dict(artist="A", auth="Guest", firstName=None, gender=None, itemInSession=0, lastName=None, length=1.0,
                  level="free", location=None, method="PUT", page="NextSong", registration=None, sessionId=1,
                  song="S", status=200, ts=1000, userAgent=None, userId="", source_file="d1")
    log = spark.createDataFrame([tuple(values[c] for c in cols)], schemas.LISTEN_LOG)
    songs = spark.createDataFrame([("S1", 1, "A1", None, None, "", "A", "S", 1.0, 0, "f")], schemas.SONG_RECORDS)
    with pytest.raises(QualityCheckError, match="user_id_not_null"):
        music_star.build_star_reload(spark, songs, log, scratch)
    report = {r.check_name: r.passed for r in TableStore(spark, scratch).read("quality_report").collect()}
    assert len(report) == 10 and report["user_id_not_null"] is False and report["songplays_not_empty"] is True


def test_reload_checks_pass_on_test_tables(spark, sf0001, scratch):
    songs, log = _inputs(spark, sf0001)
    counts = {r.table_name: r.row_count for r in music_star.build_star_reload(spark, songs, log, scratch).collect()}
    assert counts["songplays"] == counts["time"] == music.filter_plays(log).join(
        songs, (F.col("song") == F.col("title")) & (F.col("artist") == F.col("artist_name"))
        & (F.col("length").cast("bigint") == F.col("duration").cast("bigint")), "left").count()


def test_lake_round_trip_keeps_types(spark, sf0001, scratch):
    songs, log = _inputs(spark, sf0001)
    counts = {r.table_name: r.row_count for r in music_star.build_star_lake(spark, songs, log, scratch).collect()}
    store = TableStore(spark, scratch)
    back = store.read("songs")
    assert dict(back.dtypes)["year"] == "int" and back.count() == counts["songs"]
    folder = store.location("songplays")
    plays = spark.read.schema(schemas.SONGPLAYS_LAKE).parquet(folder)
    assert plays.select("songplay_id").distinct().count() == counts["songplays"]
    assert {r.year for r in plays.select("year").distinct().collect()} <= {2024, 2025}
    music_star.build_star_lake(spark, songs, log, scratch).collect()
    assert store.location("songplays") != folder and store.read("songplays").count() == counts["songplays"]


def _brute_last(rows: pd.DataFrame, keys, order):
    return rows.sort_values(order, kind="stable").groupby(keys, dropna=False).tail(1)


def test_approx_daily_listeners_within_five_percent(spark, sf001):
    log = read_input(spark, sf001, "listen_log")
    approx = {r.day: r.listeners for r in listening.approx_daily_listeners(log).collect()}
    pdf = log.toPandas()
    pdf["uid"] = pd.to_numeric(pdf.userId.str.strip(), errors="coerce")
    pdf = pdf[pdf.uid.notna()]
    pdf["day"] = pd.to_datetime(pdf.ts, unit="ms").dt.date
    exact = pdf.groupby("day").uid.nunique().to_dict()
    assert set(approx) == set(exact)
    assert all(abs(approx[d] - exact[d]) <= 0.05 * exact[d] for d in exact)


def test_approx_quantiles_rank_within_one_percent(spark, sf001):
    log = read_input(spark, sf001, "listen_log")
    got = listening.approx_play_length_quantiles(log).collect()
    plays = music.play_events(log).where(F.col("length").isNotNull()).select("level", "length").toPandas()
    for r in got:
        values = sorted(plays[plays.level == r.level].length) if r.level is not None else \
            sorted(plays[plays.level.isna()].length)
        n = len(values)
        assert r.plays == n
        for q, v in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            ranks = [i + 1 for i, x in enumerate(values) if x == v]
            assert ranks and min(abs(k - q * n) for k in ranks) <= max(1, 0.01 * n)


def test_artist_clusters_match_brute_force(spark, odd):
    songs = read_input(spark, odd, "song_records")
    got = {r.artist_id: (r.cluster_id, r.cluster_size, r.names) for r in listening.artist_identity_clusters(songs).collect()}
    pdf = songs.select("artist_id", "artist_name").toPandas()
    pdf = pdf[pdf.artist_id.notna()]
    norm = pdf.artist_name.map(lambda s: " ".join(s.split()).lower() if isinstance(s, str) else None)
    pdf = pdf.assign(norm=norm)
    parent = {a: a for a in pdf.artist_id}

    def find(x):
        while parent[x] != x:
            x = parent[x]
        return x
    for _, grp in pdf[pdf.norm.notna() & (pdf.norm != "")].groupby("norm"):
        ids = sorted(set(grp.artist_id))
        for other in ids[1:]:
            a, b = find(ids[0]), find(other)
            if a != b:
                parent[max(a, b)] = min(a, b)
    members = {}
    for a in parent:
        members.setdefault(find(a), set()).add(a)
    for a in parent:
        m = members[find(a)]
        names = {n for n in pdf[pdf.artist_id.isin(m)].norm if n}
        assert got[a] == (min(m), len(m), len(names))


def test_arrivals_star_written_and_checked(spark, sf0001, scratch):
    star = ArrivalStar.build(ArrivalInputs.read(spark, sf0001))
    report = {r.table_name: (r.row_count, r.passed) for r in write_star(spark, star, scratch).collect()}
    assert report["fact_immigration"] == (star.facts.count(), True)
    back = TableStore(spark, scratch).read("fact_immigration")
    assert dict(back.dtypes)["arr_month"] == "string"
    assert back.where(F.length("arr_month") != 2).count() == 0


def test_jdbc_publish_enforces_keys(spark, sf0001, scratch):
    songs, log = _inputs(spark, sf0001)
    music_star.build_star_upsert(spark, songs, log, scratch).collect()
    url = f"jdbc:derby:memory:test{dt.datetime.now().strftime('%H%M%S%f')};create=true"
    counts = {r.table_name: r.row_count for r in music_star.publish_jdbc(spark, TableStore(spark, scratch), url).collect()}
    store = TableStore(spark, scratch)
    assert counts == {t: store.read(t).count() for t in music_star.STAR_TABLES}
    with pytest.raises(Exception):
        store.read("users").limit(1).write.mode("append").jdbc(url, "star_users")
