"""Nearest places and values, common listeners, skewed lookups and erasure, against brute force on made-up rows."""

from __future__ import annotations

import math
import random
from itertools import combinations

from pyspark.sql import functions as F

from starforge.operators.joins import lookup_first
from starforge.operators.nearest import nearest_place, nearest_value
from starforge.plans.listeners import artists_heard_together


def kilometres(a: tuple[float, float], b: tuple[float, float]) -> float:
    (y, x), (v, u) = [tuple(map(math.radians, p)) for p in (a, b)]
    return 2 * 6371 * math.asin(math.sqrt(min(1, math.sin((v - y) / 2) ** 2 + math.cos(y) * math.cos(v) * math.sin((u - x) / 2) ** 2)))


def test_nearest_place_matches_brute_force(spark):
    rng = random.Random(6)
    # Most places are crowded together; points lie anywhere, also at the poles and the date line.
    places = [(round(50 + rng.random(), 2), round(5 + rng.random(), 2)) for _ in range(300)] + [(-40.0, 179.9), (89.5, 10.0), (0.0, 0.0)]
    points = [(rng.uniform(-90, 90), rng.uniform(-180, 180)) for _ in range(80)] + [(90.0, 0.0), (-90.0, 3.0), (-40.0, -179.9), (50.5, 5.5), (0.0, 180.0)]
    asked = spark.createDataFrame([(i, *p) for i, p in enumerate(points)] + [(99, None, 1.0)], "id int, latitude double, longitude double")
    known = spark.createDataFrame([*places, *places[:9], (None, 1.0)], "latitude double, longitude double")
    got = {r.id: r for r in nearest_place(asked, known, "id").collect()}
    assert set(got) == set(range(len(points)))
    for i, p in enumerate(points):
        assert math.isclose(got[i].distance_km, min(kilometres(p, q) for q in places), rel_tol=1e-9, abs_tol=1e-6)
    assert nearest_place(asked, known.limit(0), "id").count() == 0


def test_nearest_value_matches_brute_force_for_a_very_common_key(spark):
    rng = random.Random(7)
    options = [("hot", round(rng.uniform(0, 400), 1), f"s{rng.randint(0, 99):02}") for _ in range(900)] + [("far", 1000.0, "x"), ("far", 3000.0, "a"), (None, 1.0, "n")]
    asked = [("hot", round(rng.uniform(-50, 500), 1), i) for i in range(900)] + [("far", 2000.0, -1), ("far", 2000.5, -2), ("none", 1.0, -3), ("hot", None, -4)]
    got = nearest_value(spark.createDataFrame(asked, "k string, v double, i int"), spark.createDataFrame(options, "k string, v double, song string"), ["k"], "v", "song", 1.0)
    expected = {i: min((abs(o[1] - v), o[2]) for o in options if o[0] == k) for k, v, i in asked if v is not None and k != "none"}
    assert {r.i: (r.off, r.song) for r in got.collect()} == expected


def test_artists_heard_together_in_a_very_long_session(spark):
    rng = random.Random(8)
    heard = [(1, f"A{i}") for i in range(150)] + [(rng.randint(2, 30), f" a{rng.randint(0, 60)} ") for _ in range(400)] + [(5, None), (5, " ")]
    log = spark.createDataFrame(heard, "sessionId long, artist string").withColumn("page", F.lit("NextSong"))
    sessions: dict[str, set[int]] = {}
    for session, artist in heard:
        if artist and artist.strip():
            sessions.setdefault(artist.strip().lower(), set()).add(session)
    partners: dict[str, list] = {a: [] for a in sessions}
    for a, b in combinations(sessions, 2):
        shared = len(sessions[a] & sessions[b])
        if shared:
            for one, two in ((a, b), (b, a)):
                partners[one].append((-shared / len(sessions[a] | sessions[b]), -shared, two))
    expected = {(a, rank): (p, -n) for a, found in partners.items() for rank, (_, n, p) in enumerate(sorted(found)[:10], 1)}
    assert {(r.artist, r["rank"]): (r.partner, r.shared_sessions) for r in artists_heard_together(log).collect()} == expected


def test_facts_of_a_very_common_key_are_split(spark):
    changed = {"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
               "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "20KB", "spark.sql.adaptive.advisoryPartitionSizeInBytes": "20KB"}
    before = {k: spark.conf.get(k, None) for k in changed}
    try:
        for k, v in changed.items():
            spark.conf.set(k, v)
        facts = spark.range(0, 60_000, numPartitions=8).select("id", F.when(F.col("id") % 10 > 0, "hot").otherwise(F.col("id").cast("string")).alias("k"),
                                                               F.sha2(F.col("id").cast("string"), 256).alias("filler"))
        lookup = spark.range(5000).select(F.col("id").cast("string").alias("name"), "id").union(spark.createDataFrame([("hot", 3), ("hot", 2)], "name string, id long"))
        joined = lookup_first(facts, lookup.withColumnRenamed("id", "song"), [("k", "name")], ["song"], ["song"])
        rows = joined.collect()
        assert len(rows) == 60_000 and {r.song for r in rows if r.k == "hot"} == {2}
        assert "SortMergeJoin(skew=true)" in joined._jdf.queryExecution().executedPlan().toString()
    finally:
        for k, v in before.items():
            spark.conf.unset(k) if v is None else spark.conf.set(k, v)
