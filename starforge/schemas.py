"""Declared schemas of the raw inputs and of the tables the jobs write.

Schemas are written as DDL text and parsed on first use, once a session
exists, so importing the package needs no running Spark.  Inputs are always
read with these schemas: no inference pass over the data, and a column that
drifts in type fails at the reader instead of deep inside a join.
"""

from __future__ import annotations

from functools import cache

from pyspark.sql.types import StructType


def ddl(text: str) -> StructType:
    """Parse a Spark DDL column list into a ``StructType`` (needs a running session)."""
    return StructType.fromDDL(text)


#: DDL of every schema, by constant name.
_DDL = {
    "SONG_RECORDS": (
        "song_id STRING, num_songs BIGINT, artist_id STRING, artist_latitude DOUBLE, "
        "artist_longitude DOUBLE, artist_location STRING, artist_name STRING, title STRING, "
        "duration DOUBLE, year BIGINT, source_file STRING"
    ),
    "LISTEN_LOG": (
        "artist STRING, auth STRING, firstName STRING, gender STRING, itemInSession BIGINT, "
        "lastName STRING, length DOUBLE, level STRING, location STRING, method STRING, page STRING, "
        "registration DOUBLE, sessionId BIGINT, song STRING, status BIGINT, ts BIGINT, userAgent STRING, "
        "userId STRING, source_file STRING"
    ),
    "ARRIVAL_RECORDS": (
        "cicid DOUBLE, i94yr DOUBLE, i94mon DOUBLE, i94cit DOUBLE, i94res DOUBLE, i94port STRING, "
        "arrdate DOUBLE, i94mode DOUBLE, i94addr STRING, depdate DOUBLE, i94bir DOUBLE, i94visa DOUBLE, "
        "count DOUBLE, dtadfile STRING, visapost STRING, occup STRING, entdepa STRING, entdepd STRING, "
        "entdepu STRING, matflag STRING, biryear DOUBLE, dtaddto STRING, gender STRING, insnum STRING, "
        "airline STRING, admnum DOUBLE, fltno STRING, visatype STRING"
    ),
    "CITY_TEMPERATURES": (
        "dt STRING, AverageTemperature STRING, AverageTemperatureUncertainty STRING, City STRING, "
        "Country STRING, Latitude STRING, Longitude STRING"
    ),
    "CITY_DEMOGRAPHICS": (
        "recordid STRING, datasetid STRING, fields STRUCT<city: STRING, state: STRING, "
        "median_age: DOUBLE, male_population: BIGINT, female_population: BIGINT, "
        "total_population: BIGINT, number_of_veterans: BIGINT, foreign_born: BIGINT, "
        "average_household_size: DOUBLE, state_code: STRING, race: STRING, count: BIGINT>, "
        "record_timestamp STRING"
    ),
    "AIRPORT_CODES": (
        "ident STRING, type STRING, name STRING, elevation_ft STRING, continent STRING, "
        "iso_country STRING, iso_region STRING, municipality STRING, gps_code STRING, iata_code STRING, "
        "local_code STRING, coordinates STRING"
    ),
    "COUNTRY_CODES": (
        "code STRING, name STRING"
    ),
    "AIRLINE_LIST": (
        "airline_id BIGINT, name STRING, alias STRING, iata STRING, icao STRING, callsign STRING, "
        "country STRING, active STRING"
    ),
    "CODE_LABELS": (
        "list_name STRING, code STRING, label STRING"
    ),
    "SONGS": (
        "song_id STRING, title STRING, artist_id STRING, year INT, duration DECIMAL(9,5)"
    ),
    "SONGS_DISTINCT": (
        "song_id STRING, title STRING, artist_id STRING, year INT, duration DOUBLE"
    ),
    "ARTISTS": (
        "artist_id STRING, name STRING, location STRING, latitude DECIMAL(8,5), longitude DECIMAL(10,5)"
    ),
    "ARTISTS_DISTINCT": (
        "artist_id STRING, name STRING, location STRING, latitude DOUBLE, longitude DOUBLE"
    ),
    "USERS": (
        "user_id BIGINT, first_name STRING, last_name STRING, gender STRING, level STRING"
    ),
    "TIME": (
        "start_time TIMESTAMP, hour INT, day INT, week INT, month INT, year INT, weekday INT"
    ),
    "TIME_PER_PLAY": (
        "start_time TIMESTAMP, hour INT, day INT, week INT, month STRING, year INT, weekday STRING"
    ),
    "TIME_LAKE": (
        "start_time TIMESTAMP, epoch_seconds STRING, start_time_text STRING, hour INT, day INT, "
        "week INT, month INT, year INT"
    ),
    "SONGPLAYS": (
        "songplay_id BIGINT, start_time TIMESTAMP, user_id BIGINT, level STRING, song_id STRING, "
        "artist_id STRING, session_id BIGINT, location STRING, user_agent STRING"
    ),
    "SONGPLAYS_RELOAD": (
        "songplay_id STRING, start_time TIMESTAMP, user_id BIGINT, level STRING, song_id STRING, "
        "artist_id STRING, session_id BIGINT, location STRING, user_agent STRING"
    ),
    "SONGPLAYS_LAKE": (
        "songplay_id BIGINT, start_time TIMESTAMP, user_id BIGINT, level STRING, song_id STRING, "
        "artist_id STRING, session_id BIGINT, location STRING, user_agent STRING, year INT, month INT"
    ),
    "STAGING_EVENTS": (
        "artist STRING, auth STRING, firstName STRING, gender STRING, itemInSession BIGINT, "
        "lastName STRING, length DOUBLE, level STRING, location STRING, method STRING, page STRING, "
        "registration DOUBLE, sessionId BIGINT, song STRING, status BIGINT, ts BIGINT, userAgent STRING, "
        "userId BIGINT, source_file STRING"
    ),
    "STAGING_SONGS": (
        "song_id STRING, num_songs BIGINT, artist_id STRING, artist_latitude DOUBLE, "
        "artist_longitude DOUBLE, artist_location STRING, artist_name STRING, title STRING, "
        "duration DOUBLE, year BIGINT, source_file STRING"
    ),
    "HISTORY_ROWS": (
        "artist STRING, firstName STRING, gender STRING, itemInSession BIGINT, lastName STRING, "
        "length DOUBLE, level STRING, location STRING, sessionId BIGINT, song STRING, userId BIGINT"
    ),
    "DEMOGRAPHICS_CLEAN": (
        "city STRING, state STRING, median_age FLOAT, male_population INT, female_population INT, "
        "total_population INT, number_of_veterans INT, foreign_born INT, average_household_size FLOAT, "
        "state_code STRING, race STRING, count INT"
    ),
    "DIM_DEMOGRAPHICS": (
        "state_code STRING, state STRING, median_age DOUBLE, male_population BIGINT, "
        "female_population BIGINT, total_population BIGINT, number_of_veterans BIGINT, "
        "average_household_size DOUBLE, foreign_born BIGINT, hispanic_or_latino BIGINT, "
        "american_indian_and_alaska_native BIGINT, black_or_african_american BIGINT, white BIGINT, "
        "asian BIGINT"
    ),
    "DIM_AIRPORTS": (
        "ident STRING, type STRING, name STRING, elevation_ft FLOAT, continent STRING, "
        "iso_country STRING, iso_region STRING, municipality STRING, gps_code STRING, iata_code STRING, "
        "local_code STRING, coordinates STRING"
    ),
    "DIM_COUNTRIES": (
        "code INT, name STRING, average_temperature DOUBLE, latitude STRING, longitude STRING"
    ),
    "DIM_AIRLINES": (
        "airline_id BIGINT, name STRING, iata STRING, icao STRING, callsign STRING, country STRING, "
        "active STRING"
    ),
    "CLEAN_ARRIVALS": (
        "cicid BIGINT, i94yr INT, i94mon INT, i94cit INT, i94res INT, i94port STRING, arrdate STRING, "
        "i94mode INT, i94addr STRING, depdate STRING, i94bir INT, i94visa INT, dtadfile INT, "
        "gender STRING, airline STRING, fltno STRING, visatype STRING"
    ),
    "FACT_ARRIVALS": (
        "cicid BIGINT, i94yr INT, i94mon INT, i94cit INT, i94res INT, i94port STRING, arrdate STRING, "
        "i94mode INT, i94addr STRING, depdate STRING, i94bir INT, i94visa INT, dtadfile INT, "
        "gender STRING, airline STRING, fltno STRING, visatype STRING, arr_year STRING, "
        "arr_month STRING, arr_day STRING"
    ),
    "FACT_ARRIVALS_AIRLINES": (
        "cicid BIGINT, i94yr INT, i94mon INT, i94cit INT, i94res INT, i94port STRING, arrdate STRING, "
        "i94mode INT, i94addr STRING, depdate STRING, i94bir INT, i94visa INT, dtadfile INT, "
        "gender STRING, airline STRING, fltno STRING, visatype STRING, arrival_year STRING, "
        "arrival_month STRING, arrival_day STRING"
    ),
    "REFRESH_PLAYS": (
        "songplay_id BIGINT, start_time TIMESTAMP, user_id BIGINT, level STRING, song_id STRING, "
        "artist_id STRING, session_id BIGINT, item_in_session BIGINT, location STRING, user_agent STRING"
    ),
    "SONG_PLAY_COUNTS": (
        "song STRING, artist STRING, plays BIGINT, last_played TIMESTAMP"
    ),
}

#: Raw input tables, by table name, with the constant naming their schema.
INPUT_NAMES = {
    "song_records": "SONG_RECORDS",
    "listen_log": "LISTEN_LOG",
    "arrival_records": "ARRIVAL_RECORDS",
    "city_temperatures": "CITY_TEMPERATURES",
    "city_demographics": "CITY_DEMOGRAPHICS",
    "airport_codes": "AIRPORT_CODES",
    "country_codes": "COUNTRY_CODES",
    "airline_list": "AIRLINE_LIST",
    "code_labels": "CODE_LABELS",
}


@cache
def schema(name: str) -> StructType:
    """The schema named ``name`` (a constant name such as ``"SONGS"``)."""
    return ddl(_DDL[name])


def input_schema(table: str) -> StructType:
    """The declared schema of raw input ``table``."""
    return schema(INPUT_NAMES[table])


def __getattr__(name: str):
    if name in _DDL:
        return schema(name)
    if name == "INPUTS":
        return {t: schema(c) for t, c in INPUT_NAMES.items()}
    raise AttributeError(name)
