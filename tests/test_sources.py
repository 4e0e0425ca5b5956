"""Readers and writers round-trip through fresh folders; every input here is made up for the test."""

from __future__ import annotations

import json
import os

import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from starforge.sinks import Keyed, TableStore
from starforge.sources import (
    convert_to_parquet, scan_csv, scan_csv_headerless, scan_json, scan_json_nested, scan_json_recursive,
    stage_json_paths,
)


def _write(path: str, text: str, newline: str = "\n") -> None:
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w", encoding="utf-8", newline=newline) as fh:
        fh.write(text)


def test_scan_json_keeps_quoted_numbers_as_text(spark, scratch):
    rows = [{"userId": "39", "ts": 1541105830796, "song": "Él"}, {"userId": "", "ts": 1541105830797}]
    _write(f"{scratch}/log.json", "\n".join(json.dumps(r, ensure_ascii=False) for r in rows))
    schema = StructType.fromDDL("userId STRING, ts BIGINT, song STRING")
    got = scan_json(spark, f"{scratch}/log.json", schema).collect()
    assert [(r.userId, r.ts, r.song) for r in got] == [("39", 1541105830796, "Él"), ("", 1541105830797, None)]


def test_scan_json_recursive_finds_every_depth_and_records_the_file(spark, scratch):
    _write(f"{scratch}/a/b/c/one.json", json.dumps({"song_id": "S1"}))
    _write(f"{scratch}/a/two.json", json.dumps({"song_id": "S2"}) + "\n" + json.dumps({"song_id": "S3"}))
    _write(f"{scratch}/a/skip.txt", json.dumps({"song_id": "S9"}))
    df = scan_json_recursive(spark, f"{scratch}/a", StructType.fromDDL("song_id STRING"))
    got = sorted((r.song_id, os.path.basename(r.source_file)) for r in df.collect())
    assert got == [("S1", "one.json"), ("S2", "two.json"), ("S3", "two.json")]


def test_scan_json_nested_promotes_fields(spark, scratch):
    _write(f"{scratch}/d.json", json.dumps({"recordid": "r1", "fields": {"city": "X", "count": 3}}))
    df = scan_json(spark, f"{scratch}/d.json", StructType.fromDDL("recordid STRING, fields STRUCT<city: STRING, count: BIGINT>"))
    assert [tuple(r) for r in scan_json_nested(df, keep=["recordid"]).collect()] == [("r1", "X", 3)]


def test_scan_csv_quotes_commas_and_crlf(spark, scratch):
    text = 'artist,song,length\r\n"A, B","He said ""hi""",1.5\r\n,plain,\r\n'
    _write(f"{scratch}/e.csv", text, newline="")
    got = [tuple(r) for r in scan_csv(spark, f"{scratch}/e.csv").collect()]
    assert got == [("A, B", 'He said "hi"', "1.5"), (None, "plain", None)]


def test_scan_csv_headerless_null_marker(spark, scratch):
    _write(f"{scratch}/airlines.dat", '1,"Air One",\\N,"A1"\n2,"Two",-,\\N\n')
    schema = StructType.fromDDL("airline_id BIGINT, name STRING, alias STRING, iata STRING")
    got = [tuple(r) for r in scan_csv_headerless(spark, f"{scratch}/airlines.dat", schema).collect()]
    assert got == [(1, "Air One", None, "A1"), (2, "Two", "-", None)]


def test_stage_json_paths_maps_by_position(spark, scratch):
    _write(f"{scratch}/s.json", json.dumps({"artist": "X", "length": 2.5, "sessionId": "7"}) + "\n" + json.dumps({"length": "bad"}))
    paths = [("artist", "$.artist", "string"), ("length", "$.length", "double"), ("session_id", "$.sessionId", "bigint")]
    got = [tuple(r) for r in stage_json_paths(spark, f"{scratch}/s.json", paths).collect()]
    assert got == [("X", 2.5, 7), (None, None, None)]


def test_convert_to_parquet_round_trip(spark, scratch):
    _write(f"{scratch}/in.csv", "code,name\n582,MEXICO\n 7 ,X\n")
    schema = StructType.fromDDL("code STRING, name STRING")
    back = convert_to_parquet(spark, f"{scratch}/in.csv", f"{scratch}/out", fmt="csv",
                              options={"header": "true", "ignoreLeadingWhiteSpace": "false"}, schema=schema)
    assert sorted(tuple(r) for r in back.collect()) == [(" 7 ", "X"), ("582", "MEXICO")]
    with pytest.raises(Exception):
        convert_to_parquet(spark, f"{scratch}/in.csv", f"{scratch}/out", fmt="csv", schema=schema)


def test_failed_publish_keeps_previous_version(spark, scratch):
    store = TableStore(spark, scratch)
    store.publish("t", spark.createDataFrame([(1,), (2,)], "x int"))
    broken = spark.createDataFrame([(3,)], "x int").select(F.when(F.col("x") > 0, F.raise_error(F.lit("stop")))
                                                            .cast("int").alias("x"))
    with pytest.raises(Exception):
        store.publish("t", broken)
    assert sorted(r.x for r in store.read("t").collect()) == [1, 2]
    store.publish("t", spark.createDataFrame([(5,)], "x int"))
    assert [r.x for r in store.read("t").collect()] == [5]


def test_partitioned_tables_replace_append_and_reset(spark, scratch):
    store = TableStore(spark, scratch)

    def rows():
        return sorted(map(tuple, store.read("t").select("v", "p").collect()), key=str)
    store.publish("t", spark.createDataFrame([(1, "a"), (2, "b"), (3, None)], "v int, p string"), partition_by=["p"])
    assert rows() == [(1, "a"), (2, "b"), (3, None)]
    store.publish("t", spark.createDataFrame([(4, "a")], "v int, p string"), partition_by=["p"])
    assert rows() == [(4, "a")]
    store.append("t", spark.createDataFrame([(5, "c"), (6, "a")], "v int, p string"))
    assert rows() == [(4, "a"), (5, "c"), (6, "a")]
    store.reset({"t": StructType.fromDDL("v INT, p STRING")})
    assert rows() == [] and store.partition_columns("t") == ["p"]
    store.publish("t", spark.createDataFrame([(7, "x")], "v bigint, p string"))
    assert rows() == [(7, "x")] and store.partition_columns("t") == []
    assert spark.conf.get("spark.sql.hive.manageFilesourcePartitions") == "true"


def test_stage_json_auto_matches_names_and_casts(spark, scratch):
    from starforge.sources import stage_json_auto
    _write(f"{scratch}/auto.json", json.dumps({"userId": "39", "UserId": "x", "length": "12.5", "ts": "oops"}))
    schema = StructType.fromDDL("userId BIGINT, length DOUBLE, ts BIGINT, missing STRING")
    assert [tuple(r) for r in stage_json_auto(spark, f"{scratch}/auto.json", schema).collect()] == [(39, 12.5, None, None)]


def test_table_reset_and_positional_append(spark, scratch):
    store = TableStore(spark, scratch)
    store.reset({"t": StructType.fromDDL("id BIGINT, name STRING")})
    store.reset({"t": StructType.fromDDL("id BIGINT, name STRING")})
    assert store.read("t").count() == 0
    store.append("t", spark.createDataFrame([("7", "a"), ("x", "b")], "a string, b string"))
    assert {tuple(r) for r in store.read("t").collect()} == {(None, "b"), (7, "a")}
    with pytest.raises(ValueError):
        store.append("t", spark.createDataFrame([(1,)], "a int"))


def test_a_new_process_continues_the_tables(spark, scratch):
    def rows(store, name):
        return sorted(map(tuple, store.read(name).collect()), key=str)

    day = "v int, day string"
    first = TableStore(spark, scratch)
    first.publish("plain", spark.createDataFrame([(1,)], "v int"))
    first.publish("plain", spark.createDataFrame([(2,)], "v int"))
    first.publish("by_day", spark.createDataFrame([(1, "a"), (2, "b")], day), partition_by=["day"])
    first.append("by_day", spark.createDataFrame([(3, "c")], day))
    first.replace_partitions("days", spark.createDataFrame([(1, "a"), (2, "b")], day), "day", ["a", "b"])
    first.replace_partitions("days", spark.createDataFrame([(5, "b"), (6, "c")], day), "day", ["b", "c"])
    first.publish("keyed", spark.createDataFrame([(i, i % 7, "x") for i in range(50)], "a long, b long, c string"), keyed=Keyed(("a", "b"), ("c",), 4))
    first.define_view("seen", "plain", ["v"])
    # A catalog that knows none of these tables, as in a new process.
    second = TableStore(spark, scratch, database="restarted")
    spark.sql(f"DROP DATABASE `{first.database}` CASCADE")
    third = TableStore(spark, scratch)
    for store in (second, third):
        assert rows(store, "plain") == [(2,)] and rows(store, "by_day") == [(1, "a"), (2, "b"), (3, "c")]
        assert rows(store, "days") == [(1, "a"), (5, "b"), (6, "c")]
        assert [tuple(r) for r in store.lookup("keyed", a=8, b=1).collect()] == [(8, 1, "x")]
    assert rows(third, "seen") == [(2,)]
    third.replace_partitions("days", spark.createDataFrame([(9, "a")], day), "day", ["a"])
    assert rows(third, "days") == [(5, "b"), (6, "c"), (9, "a")]


def test_old_versions_can_be_erased(spark, scratch):
    store = TableStore(spark, scratch)
    earlier = store.publish("t", spark.createDataFrame([("secret, made up",)], "x string"))
    store.publish("t", spark.createDataFrame([("open",)], "x string"))
    assert store.erase_old_versions("t") == [] and spark.read.parquet(earlier).count() == 0
    assert [r.x for r in store.read("t").collect()] == ["open"]
    kept = store.location("t")
    later = TableStore(spark, scratch)
    later.publish("t", spark.createDataFrame([("new",)], "x string"))
    left = later.erase_old_versions("t")
    assert any(kept.endswith(v) for v in left) and spark.read.parquet(kept).count() == 1
