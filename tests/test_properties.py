"""Results do not depend on how the input is split into partitions."""

from __future__ import annotations

import pytest

from starforge.plans import arrivals, listening, music
from starforge.sources import read_input


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


MUSIC = {
    "fact_songplays": lambda songs, log: music.fact_songplays(log, music.dim_songs(songs), music.dim_artists(songs)),
    "dim_users": lambda songs, log: music.dim_users(log),
    "dim_artists": lambda songs, log: music.dim_artists(songs),
    "session_summary": lambda songs, log: listening.session_summary(log),
    "user_level_history": lambda songs, log: listening.user_level_history(log),
}


@pytest.mark.parametrize("name", sorted(MUSIC))
def test_music_builders_ignore_partitioning(spark, odd, name):
    songs, log = read_input(spark, odd, "song_records"), read_input(spark, odd, "listen_log")
    one = MUSIC[name](songs.repartition(1), log.repartition(1))
    many = MUSIC[name](songs.repartition(7), log.repartition(11, "userId"))
    assert _rows(one) == _rows(many)


def test_demographics_ignore_partitioning(spark, odd):
    raw = read_input(spark, odd, "city_demographics")
    assert _rows(arrivals.dim_demographics(raw.repartition(1))) == _rows(arrivals.dim_demographics(raw.repartition(9)))


def _log_rows(spark, events):
    from starforge import schemas
    cols = schemas.LISTEN_LOG.fieldNames()
    rows = []
    for ts, session, item, user, level, source in events:
        values = dict(artist=None, auth="Logged In", firstName="F", gender="F", itemInSession=item, lastName="L",
                      length=None, level=level, location=None, method="GET", page="Home", registration=None,
                      sessionId=session, song=None, status=200, ts=ts, userAgent=None, userId=user,
                      source_file=source)
        rows.append(tuple(values[c] for c in cols))
    return spark.createDataFrame(rows, schemas.LISTEN_LOG)


def _utc(ms: int):
    import datetime as dt
    return dt.datetime.fromtimestamp(ms / 1000, dt.timezone.utc).replace(tzinfo=None)


def test_level_runs_across_chunk_boundaries_match_brute_force(spark):
    import random
    rnd = random.Random(11)
    hour = 3_600_000
    # Made-up events: one very active user over 30 hours, level flips at random
    # points including exactly on hour boundaries, plus a few repeated deliveries.
    events, level, ts = [], "free", 1_700_000_000_000 - 1_700_000_000_000 % hour
    for i in range(600):
        ts += rnd.choice([hour // 10, hour // 7, hour - (ts % hour)])
        if rnd.random() < 0.08:
            level = "paid" if level == "free" else "free"
        events.append((ts, 1, i, "42", level, f"f{ts // (24 * hour)}"))
    events += [e[:5] + ("z_replay",) for e in events[::50]]
    events += [(ts + 1, 9, 0, "7", "paid", "f0")]
    got = {(r.user_id, r.valid_from): (r.level, r.valid_to, r.events)
           for r in listening.user_level_history(_log_rows(spark, events)).collect()}
    expected = {}
    for uid in ("42", "7"):
        seq = sorted({(e[0], e[1], e[2]): e[4] for e in events if e[3] == uid}.items())
        runs = []
        for (t, _, _), lvl in seq:
            if runs and runs[-1][0] == lvl:
                runs[-1][2] += 1
            else:
                runs.append([lvl, t, 1])
        for k, (lvl, start, n) in enumerate(runs):
            end = runs[k + 1][1] if k + 1 < len(runs) else None
            expected[(int(uid), _utc(start))] = (lvl, _utc(end) if end else None, n)
    assert got == expected


@pytest.fixture(scope="module")
def empty_inputs(spark, tmp_path_factory):
    from starforge import schemas
    folder = str(tmp_path_factory.mktemp("empty-inputs"))
    for name in schemas.INPUT_NAMES:
        spark.createDataFrame([], schemas.input_schema(name)).write.parquet(f"{folder}/{name}.parquet")
    return folder


EMPTY_QUERIES = ["fact_songplays", "dim_users", "session_summary", "user_level_history", "top_songs_by_day",
                 "artist_identity_clusters", "approx_play_length_quantiles",
                 "fact_arrivals_airlines", "decode_arrival_labels"]


def test_every_race_has_a_row_without_any_state(spark, empty_inputs):
    from starforge.plans import arrivals_jobs
    rows = arrivals_jobs.visitors_correlation(spark, empty_inputs).collect()
    assert len({r.race for r in rows}) == len(rows) == 5 and all((r.states, r.correlation) == (0, None) for r in rows)


def test_profiles_on_empty_inputs(spark, empty_inputs):
    from starforge.plans import music_queries
    rows = music_queries.log_field_profile(spark, empty_inputs).collect()
    assert len(rows) == 18 and all(r["total"] == 0 and r["count"] == 0 and r["mean"] is None for r in rows)


def test_artist_names_agree_with_the_artist_dimension(spark, odd):
    songs = read_input(spark, odd, "song_records")
    assert _rows(music.artist_names(songs)) == _rows(music.dim_artists(songs).select("artist_id", "name"))
