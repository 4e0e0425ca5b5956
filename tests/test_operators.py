"""Operators on hand-built rows: dedup and merges, keys, joins, components, checks, profiles."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from starforge.operators.aggregates import profile_lengths, sample_correlation
from starforge.operators.components import connected_components
from starforge.operators.dedup import first_by, insert_ignore, last_by, upsert_columns, upsert_rows
from starforge.operators.joins import decode_labels, lookup_first, missing_keys, semi_join_all
from starforge.operators.quality import Check, QualityCheckError, raise_on_failure, run_checks
from starforge.session import SHUFFLE_CLEANUP_SETTING, cut_lineage


def test_first_and_last_by_ignore_partitioning(spark):
    rows = [("k", 3, "c"), ("k", 1, "a"), ("k", 2, "b"), ("j", 1, None), ("j", 1, "z")]
    df = spark.createDataFrame(rows, "k string, o int, v string")
    for parts in (1, 3):
        d = df.repartition(parts)
        assert sorted(first_by(d, ["k"], ["o"]).collect()) == [("j", 1, "z"), ("k", 1, "a")]
        assert sorted(last_by(d, ["k"], ["o"]).collect()) == [("j", 1, None), ("k", 3, "c")]


def test_insert_ignore_first_row_wins_within_batch(spark):
    target = spark.createDataFrame([("a", "old")], "k string, v string")
    batch = spark.createDataFrame([("a", "new"), ("b", "second"), ("b", "first")], "k string, v string")
    batch = batch.withColumn("o", F.when(F.col("v") == "first", 0).otherwise(1))
    out = insert_ignore(target, batch.select("k", "v", "o"), ["k"], ["o"])
    assert sorted((r.k, r.v) for r in out.collect()) == [("a", "old"), ("b", "first")]


def test_upsert_columns_updates_only_named_columns(spark):
    target = spark.createDataFrame([(1, "Ann", "free")], "id int, name string, level string")
    batch = spark.createDataFrame([(1, "Anna", "paid", 5), (2, "Bo", "free", 1), (2, "Bob", "paid", 2)],
                                  "id int, name string, level string, o int")
    out = upsert_columns(target, batch.select("id", "name", "level", "o"), ["id"], ["level"], ["o"])
    got = sorted(tuple(r) for r in out.select("id", "name", "level").collect())
    assert got == [(1, "Ann", "paid"), (2, "Bo", "paid")]
    again = upsert_columns(out.select("id", "name", "level", F.lit(0).alias("o")),
                           batch.select("id", "name", "level", "o"), ["id"], ["level"], ["o"])
    assert sorted(tuple(r) for r in again.select("id", "name", "level").collect()) == got


def test_upsert_rows_last_write_wins_and_is_idempotent(spark):
    target = spark.createDataFrame([(1, "x", 0)], "k int, v string, o int")
    batch = spark.createDataFrame([(1, "y", 1), (1, "z", 2), (2, "w", 1)], "k int, v string, o int")
    once = upsert_rows(target, batch, ["k"], ["o"])
    assert sorted((r.k, r.v) for r in once.collect()) == [(1, "z"), (2, "w")]
    twice = upsert_rows(once, batch, ["k"], ["o"])
    assert sorted((r.k, r.v) for r in twice.collect()) == [(1, "z"), (2, "w")]


def test_lookup_first_takes_smallest_and_keeps_misses(spark):
    facts = spark.createDataFrame([(1, "t"), (2, "u"), (3, None)], "id int, k string")
    lookup = spark.createDataFrame([("t", "S2", "A2"), ("t", "S1", "A9")], "k2 string, song string, art string")
    out = lookup_first(facts, lookup, on=[("k", "k2")], take=["song", "art"], prefer=["song"])
    assert sorted(tuple(r) for r in out.collect()) == [(1, "t", "S1", "A9"), (2, "u", None, None), (3, None, None, None)]


def test_semi_join_does_not_fan_out_and_missing_keys_counts_nulls(spark):
    facts = spark.createDataFrame([("a",), ("a",), ("b",), (None,)], "k string")
    dim = spark.createDataFrame([("a",), ("a",), (None,)], "d string")
    assert semi_join_all(facts, [(dim, "k", "d")]).count() == 2
    got = {(r.key_value, r.fact_rows) for r in missing_keys(facts, "k", dim, "d").collect()}
    assert got == {("b", 1), (None, 1)}


def test_decode_labels_default_and_trim(spark):
    facts = spark.createDataFrame([(1, "CA"), (2, "99"), (3, None)], "id int, st string")
    labels = spark.createDataFrame([("state", "CA", "CALIFORNIA  "), ("mode", "CA", "x")],
                                   "list_name string, code string, label string")
    out = decode_labels(facts, labels, [("state", F.col("st"), "state")], defaults={"state": "other"})
    assert sorted((r.id, r.state) for r in out.collect()) == [(1, "CALIFORNIA"), (2, "other"), (3, "other")]


def _union_find(edges):
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x
    for a, b in edges:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    return find


def test_connected_components_match_union_find(spark):
    rnd = random.Random(3)
    nodes = [f"n{i:03d}" for i in range(200)]
    pairs = [(rnd.choice(nodes), f"a{rnd.randrange(120)}") for _ in range(180)]
    comp = connected_components(spark.createDataFrame([(n,) for n in nodes], "node string"),
                                spark.createDataFrame(pairs, "node string, attr string"))
    by_attr = {}
    for n, a in pairs:
        by_attr.setdefault(a, []).append(n)
    links = [(ns[0], m) for ns in by_attr.values() for m in ns[1:]]
    find = _union_find(links)
    members = {}
    for n in nodes:
        members.setdefault(find(n), []).append(n)
    expected = {n: min(members[find(n)]) for n in nodes}
    assert {r.node: r.component for r in comp.collect()} == expected


@pytest.mark.parametrize("op,expected,passes", [("eq", 3, True), ("ne", 3, False), ("ge", 4, False),
                                                ("le", 3, True), ("gt", 2, True), ("lt", 3, False)])
def test_check_comparators(spark, op, expected, passes):
    spark.createDataFrame([(1,), (2,), (3,)], "x int").createOrReplaceTempView("three_rows")
    report = run_checks(spark, [Check("c", "SELECT COUNT(*) FROM three_rows", op, expected)])
    assert report.first().passed is passes


def test_check_suite_runs_all_then_raises_once(spark):
    spark.createDataFrame([(None,)], "x int").createOrReplaceTempView("null_row")
    checks = [Check("empty", "SELECT x FROM null_row WHERE x IS NOT NULL", "eq", 0),
              Check("ok", "SELECT COUNT(*) FROM null_row", "gt", 0),
              Check("nulls", "SELECT COUNT(*) FROM null_row WHERE x IS NULL", "eq", 0)]
    report = run_checks(spark, checks)
    rows = {r.check_name: (r.observed, r.passed) for r in report.collect()}
    assert rows == {"empty": (None, False), "ok": (1, True), "nulls": (1, False)}
    with pytest.raises(QualityCheckError, match="empty, nulls|nulls, empty"):
        raise_on_failure(report)


def test_profile_lengths(spark):
    df = spark.createDataFrame([("abc", 0, 300.5), ("", 12, None), (None, 345, 1708356026809.0)],
                               "s string, i bigint, d double")
    got = {r.prop_name: tuple(r)[1:] for r in profile_lengths(df, ["s", "i", "d"]).collect()}
    assert got == {"s": (3, 1, 3, 3, 3), "i": (3, 2, 2, 3, 2), "d": (3, 2, 10, 15, 5)}


def test_sample_correlation_constant_and_single(spark):
    df = spark.createDataFrame([(1, 1.0, 2.0), (1, 2.0, 2.0), (2, 1.0, 1.0), (3, 1.0, 1.0), (3, 2.0, 3.0)],
                               "g int, x double, y double")
    got = {r.g: r.c for r in df.groupBy("g").agg(sample_correlation("x", "y").alias("c")).collect()}
    assert got[1] is None and got[2] is None and abs(got[3] - 1.0) < 1e-12


def test_count_preview_and_union(spark):
    from starforge.operators.cleaning import count_rows, preview_rows, union_files
    a = spark.createDataFrame([(1, "x"), (2, "y"), (2, "y")], "k int, v string")
    b = spark.createDataFrame([(3,)], "k int")
    assert count_rows(a).first()[0] == 3 and count_rows(a, "k = 2").first()[0] == 2
    total, first = preview_rows(a, ["k"], 2)
    assert total == 3 and [r.k for r in first] == [1, 2]
    assert sorted(tuple(r) for r in union_files([a, b]).collect()) == [(1, "x"), (2, "y"), (2, "y"), (3, None)]


def test_stored_rows_stay_readable_and_settings_as_they_were(spark):
    counted = spark.range(1000).groupBy((F.col("id") % 10).alias("k")).count()
    for before in (None, "false"):
        if before:
            spark.conf.set(SHUFFLE_CLEANUP_SETTING, before)
        shown = spark.conf.get(SHUFFLE_CLEANUP_SETTING)
        stored = cut_lineage(counted)
        assert spark.conf.get(SHUFFLE_CLEANUP_SETTING) == shown
        assert stored.join(counted, ["k", "count"]).count() == stored.count() == counted.count() == 10
    spark.conf.unset(SHUFFLE_CLEANUP_SETTING)
