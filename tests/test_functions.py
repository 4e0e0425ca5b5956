"""Scalar functions on hand-built rows, including edge values."""

from __future__ import annotations

import datetime as dt
import random
from decimal import Decimal

from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType

from starforge.functions import (
    calendar_parts, epoch_datetime_text, epoch_seconds_text, epoch_to_second, epoch_to_timestamp, normalise_name,
    region_code, sas_date, split_date, text_length, title_case, whole_number,
)


def test_whole_number(spark):
    df = spark.createDataFrame([(" 12 ",), ("",), ("12.5",), ("abc",), (None,), ("-7",), ("99999999999999999999",)], "t string")
    got = [r[0] for r in df.select(whole_number("t")).collect()]
    assert got == [12, None, None, None, None, -7, None]


def test_calendar_parts_known_answer(spark):
    ts = int(dt.datetime(2018, 11, 29, 0, 0, 57, 796000, tzinfo=dt.timezone.utc).timestamp() * 1000)
    df = spark.createDataFrame([(ts,)], "ts bigint").select(epoch_to_timestamp("ts").alias("t"))
    parts = df.select(*[c.alias(k) for k, c in calendar_parts("t").items()]).first().asDict()
    assert parts == {"hour": 0, "day": 29, "week": 48, "month": 11, "year": 2018, "weekday": 3}
    sunday = df.select(calendar_parts("t", "sunday")["weekday"]).first()[0]
    assert sunday == 4


def test_iso_week_at_year_end(spark):
    ts = int(dt.datetime(2024, 12, 31, 12, tzinfo=dt.timezone.utc).timestamp() * 1000)
    df = spark.createDataFrame([(ts,)], "ts bigint").select(epoch_to_timestamp("ts").alias("t"))
    parts = df.select(*[c.alias(k) for k, c in calendar_parts("t").items()]).first()
    assert (parts["week"], parts["year"], parts["weekday"]) == (1, 2024, 1)


def test_epoch_text_and_seconds(spark):
    df = spark.createDataFrame([(1731629230337,), (1731629230000,), (1731629230005,)], "ts bigint")
    rows = df.select(epoch_seconds_text("ts"), epoch_datetime_text("ts"), epoch_to_second("ts")).collect()
    assert rows[0][0] == "1731629230"
    assert rows[0][1] == "2024-11-15 00:07:10.337000"
    assert rows[1][1] == "2024-11-15 00:07:10"
    assert rows[2][1] == "2024-11-15 00:07:10.005000"
    assert rows[0][2] == dt.datetime(2024, 11, 15, 0, 7, 10)


def test_sas_date_and_split(spark):
    df = spark.createDataFrame([(20545.0,), (0.0,), (None,), (23040.7,)], "d double")
    rows = df.select(sas_date("d").alias("s")).select("s", *split_date("s")).collect()
    assert [r[0] for r in rows] == ["2016-04-01", "1960-01-01", None, "2023-01-30"]
    assert tuple(rows[0][1:]) == ("2016", "04", "01")
    assert tuple(rows[2][1:]) == (None, None, None)


def test_region_code(spark):
    df = spark.createDataFrame([("US-CA",), ("US",), (None,)], "r string")
    assert [r[0] for r in df.select(region_code("r")).collect()] == ["CA", "", None]


def test_title_case(spark):
    rows = [("GUINEA-BISSAU",), ("INVALID: X",), ("côte d'ivoire",), ("ÉTATS-UNIS",), (None,), ("12AB cd",)]
    df = spark.createDataFrame(rows, "n string")
    got = [r[0] for r in df.select(title_case("n")).collect()]
    assert got == ["Guinea-Bissau", "Invalid: X", "Côte D'Ivoire", "États-Unis", None, "12Ab Cd"]


def test_normalise_name(spark):
    df = spark.createDataFrame([("  The   ARTIST ",), ("the artist",), ("Ünïcode\tNAME",)], "n string")
    assert [r[0] for r in df.select(normalise_name("n")).collect()] == ["the artist", "the artist", "ünïcode name"]


def _plain_length(v: float) -> int:
    text = format(Decimal(repr(v)), "f")
    return len(text if "." in text else text + ".0")


def test_double_length_matches_shortest_plain_form(spark):
    rnd = random.Random(7)
    values = [300.5, 1708356026809.0, 1.0, -34.21545244757358, 1e-7, 12345678.0, 2.5e21]
    values += [10 ** rnd.uniform(-9, 18) * rnd.choice([1, -1]) for _ in range(400)]
    df = spark.createDataFrame([(v,) for v in values], "d double")
    got = [r[0] for r in df.select(text_length("d", DoubleType())).collect()]
    assert got == [_plain_length(v) for v in values]


def test_text_length_counts_code_points(spark):
    from pyspark.sql.types import StringType
    df = spark.createDataFrame([("夜夜空",), ('"quoted"',), ("",)], "s string")
    assert [r[0] for r in df.select(text_length(F.col("s"), StringType())).collect()] == [3, 8, 0]


def test_only_plain_decimal_text_is_a_number(spark):
    from starforge.functions import decimal_number
    texts = ["1.5", " -2\t", ".5", "7.", "NaN", "12d", "Infinity", "1,5", "", None]
    got = spark.createDataFrame([(t,) for t in texts], "t string").select(decimal_number("t").alias("n")).collect()
    assert [r.n for r in got] == [1.5, -2.0, 0.5, 7.0, *[None] * 6]
