"""Music star-schema jobs: stage, build, write, check and publish the five tables."""

from __future__ import annotations

import uuid
from collections.abc import Sequence
from functools import reduce
from operator import and_

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructType

from starforge import schemas
from starforge.functions import epoch_to_timestamp
from starforge.operators.dedup import upsert_columns
from starforge.operators.keys import sequential_ids
from starforge.operators.quality import Check, raise_on_failure, run_checks
from starforge.plans import music
from starforge.session import output_root, prepare, table_root
from starforge.sinks import TableStore, write_jdbc
from starforge.sources import read_input

STAR_TABLES = ["songs", "artists", "users", "time", "songplays"]
#: Stored play rows of the first-wins build: the fact columns plus the event key.
SONGPLAY_ROWS = "songplay_rows"


def row_counts(store: TableStore, names: Sequence[str]) -> DataFrame:
    """One row per table: ``table_name, row_count`` of its current version."""
    parts = [store.read(n).agg(F.count(F.lit(1)).cast("bigint").alias("row_count"))
             .select(F.lit(n).alias("table_name"), "row_count") for n in names]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def _lacking(target: DataFrame, fresh: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Fresh rows whose key the target lacks; nulls in a key equal each other."""
    known = target.select(*[F.col(k).alias(f"_known_{k}") for k in keys])
    same = [F.col(k).eqNullSafe(F.col(f"_known_{k}")) for k in keys]
    return fresh.join(known, reduce(and_, same), "left_anti")


def _insert_absent(store: TableStore, name: str, fresh: DataFrame, key: str, schema: StructType) -> None:
    """Add the fresh rows whose key table ``name`` lacks; stored rows are not written again."""
    if store.exists(name):
        store.append(name, _lacking(store.read(name), fresh.select(*schema.fieldNames()), [key]))
    else:
        store.publish(name, fresh, schema=schema)


def load_staging(spark: SparkSession, songs: DataFrame, log: DataFrame, root: str,
                 store: TableStore | None = None) -> TableStore:
    """Clear and reload the typed staging tables ``staging_songs`` and ``staging_events``."""
    store = store or TableStore(spark, root)
    store.publish("staging_songs", music.stage_songs(songs), schema=schemas.STAGING_SONGS)
    store.publish("staging_events", music.stage_events(log), schema=schemas.STAGING_EVENTS)
    return store


def build_star_upsert(spark: SparkSession, songs: DataFrame, log: DataFrame, root: str) -> DataFrame:
    """First-wins star schema, merged into the tables already under ``root``.

    Songs, artists and time insert keys they lack; users insert new ids and
    update only the level of known ones; plays insert events not seen before,
    numbered on from the largest stored id.  Songs and artists are written
    first and plays resolve against the written tables.  Re-running on the
    same input leaves every table unchanged.
    """
    store = TableStore(spark, root)
    for name, fresh, key, schema in [
        ("songs", music.dim_songs(songs), "song_id", schemas.SONGS),
        ("artists", music.dim_artists(songs), "artist_id", schemas.ARTISTS),
        ("time", music.dim_time(log), "start_time", schemas.TIME),
    ]:
        _insert_absent(store, name, fresh, key, schema)
    users = upsert_columns(store.read_if_exists("users"), music.dim_users(log), ["user_id"], ["level"], [])
    store.publish("users", users, schema=schemas.USERS)

    # Plays are stored once with their event key, so the rows and the keys that
    # decide what is new are written together; ``songplays`` is a view of the
    # fact columns.
    events = music.play_events(log)
    stored = store.read_if_exists(SONGPLAY_ROWS)
    offset = 0
    if stored is not None:
        events = _lacking(stored, events, music.EVENT_KEY)
        offset = stored.agg(F.max("songplay_id")).first()[0] or 0
    resolved = music.resolve_plays(events, music.song_candidates(store.read("songs"), store.read("artists")))
    numbered = sequential_ids(resolved, music.EVENT_KEY, name="songplay_id", start=offset + 1)
    types = {f.name: f.dataType for f in schemas.SONGPLAYS.fields}
    facts = numbered.select("songplay_id", *music.fact_columns(epoch_to_timestamp("ts")), *music.EVENT_KEY)
    fresh = facts.select(*[F.col(c).cast(types[c]).alias(c) if c in types else F.col(c) for c in facts.columns])
    if stored is None:
        store.publish(SONGPLAY_ROWS, fresh)
    else:
        store.append(SONGPLAY_ROWS, fresh.select(*stored.columns))
    store.define_view("songplays", SONGPLAY_ROWS, schemas.SONGPLAYS.fieldNames())
    return row_counts(store, STAR_TABLES)


def build_star_warehouse(spark: SparkSession, songs: DataFrame, log: DataFrame, root: str) -> DataFrame:
    """Stage both inputs, then build distinct-row dimensions and inner-matched facts from staging."""
    store = load_staging(spark, songs, log, root)
    staged_songs, staged_events = store.read("staging_songs"), store.read("staging_events")
    store.publish("songs", music.dim_songs_distinct(staged_songs), schema=schemas.SONGS_DISTINCT)
    store.publish("artists", music.dim_artists_distinct(staged_songs), schema=schemas.ARTISTS_DISTINCT)
    store.publish("users", music.dim_users_distinct_events(staged_events), schema=schemas.USERS)
    store.publish("time", music.dim_time_seconds(staged_events), schema=schemas.TIME)
    store.publish("songplays", music.fact_songplays_warehouse(staged_events, staged_songs),
                  schema=schemas.SONGPLAYS)
    return row_counts(store, ["staging_songs", "staging_events", *STAR_TABLES])


def reload_checks(store: TableStore) -> list[Check]:
    """The ten reload checks: five tables not empty and five keys without nulls."""
    checks = [Check(f"{t}_not_empty", f"SELECT COUNT(*) FROM {store.qualified(t)}", "gt", 0)
              for t in ["songplays", "songs", "artists", "time", "users"]]
    checks += [Check(f"{k}_not_null", f"SELECT COUNT(*) FROM {store.qualified(t)} WHERE {k} IS NULL", "eq", 0)
               for t, k in [("songplays", "songplay_id"), ("songs", "song_id"), ("artists", "artist_id"),
                            ("time", "start_time"), ("users", "user_id")]]
    return checks


def load_star_reload(spark: SparkSession, songs: DataFrame, log: DataFrame, root: str) -> TableStore:
    """Stage, then clear and reload the five tables from plays; returns the store."""
    store = load_staging(spark, songs, log, root)
    staged_songs, staged_events = store.read("staging_songs"), store.read("staging_events")
    store.publish("songplays", music.fact_songplays_reload(staged_events, staged_songs),
                  schema=schemas.SONGPLAYS_RELOAD)
    store.publish("users", music.dim_users_distinct_plays(staged_events), schema=schemas.USERS)
    store.publish("songs", music.dim_songs_distinct(staged_songs), schema=schemas.SONGS_DISTINCT)
    store.publish("artists", music.dim_artists_distinct(staged_songs), schema=schemas.ARTISTS_DISTINCT)
    store.publish("time", music.dim_time_per_play(store.read("songplays")), schema=schemas.TIME_PER_PLAY)
    return store


def quality_report(spark: SparkSession, store: TableStore) -> DataFrame:
    """Run the ten reload checks over the written tables and write the report."""
    store.publish("quality_report", run_checks(spark, reload_checks(store)))
    return store.read("quality_report")


def build_star_reload(spark: SparkSession, songs: DataFrame, log: DataFrame, root: str) -> DataFrame:
    """Full reload followed by the quality checks; raises once if any check failed."""
    store = load_star_reload(spark, songs, log, root)
    raise_on_failure(quality_report(spark, store))
    return row_counts(store, STAR_TABLES)


def write_lake_table(spark: SparkSession, rows: DataFrame, root: str, name: str,
                     partition_by: Sequence[str], schema: StructType, small_folders: bool = False) -> DataFrame:
    """Publish lake table ``name`` under ``root`` and read it back with its declared schema.

    Each write is a new version folder that becomes current once complete, so
    earlier output is superseded without being deleted mid-read.
    """
    store = TableStore(spark, root)
    store.publish(name, rows.select(*schema.fieldNames()), partition_by=partition_by, schema=schema, small_folders=small_folders)
    return store.read(name).select(*schema.fieldNames())


#: Tables of the lake and their partition columns.
LAKE_LAYOUT = {
    "songs": (["year", "artist_id"], "SONGS"),
    "artists": ([], "ARTISTS"),
    "users": ([], "USERS"),
    "time": (["year", "month"], "TIME_LAKE"),
    "songplays": (["year", "month"], "SONGPLAYS_LAKE"),
}


def build_star_lake(spark: SparkSession, songs: DataFrame, log: DataFrame, root: str) -> DataFrame:
    """Write the five lake tables under ``root`` (superseding earlier output) and count them read back."""
    rows = {
        "songs": music.dim_songs(songs),
        "artists": music.dim_artists(songs),
        "users": music.dim_users_any(log),
        "time": music.dim_time_lake(log),
        "songplays": music.fact_songplays_lake(log, songs),
    }
    counts = []
    for name, (parts, schema_name) in LAKE_LAYOUT.items():
        back = write_lake_table(spark, rows[name], root, name, parts, schemas.schema(schema_name), small_folders="artist_id" in parts)
        counts.append(back.agg(F.count(F.lit(1)).cast("bigint").alias("row_count"))
                      .select(F.lit(name).alias("table_name"), "row_count"))
    out = counts[0]
    for c in counts[1:]:
        out = out.unionByName(c)
    return out


# Constraint report ----------------------------------------------------------

#: Primary key of each star table.
STAR_KEYS = {"songplays": "songplay_id", "users": "user_id", "songs": "song_id", "artists": "artist_id",
             "time": "start_time"}
#: Strict numeric types the warehouse columns should fit after rounding to 5 places.
STRICT_DECIMALS = {("songs", "duration"): "decimal(9,5)", ("artists", "latitude"): "decimal(8,5)",
                   ("artists", "longitude"): "decimal(10,5)"}
#: Longest text, in UTF-8 bytes, a strict text column holds.
MAX_TEXT_BYTES = 256


def constraint_report(tables: dict[str, DataFrame]) -> DataFrame:
    """Count key, null, length and precision violations per table, rule and column (zeros kept)."""
    parts = []
    for name, df in tables.items():
        key = STAR_KEYS[name]
        texts = [f.name for f in df.schema.fields if isinstance(f.dataType, StringType)]
        aggs = [F.count_if(F.col(key).isNull()).alias("key_null|" + key)]
        aggs += [F.count_if(F.octet_length(F.col(c)) > MAX_TEXT_BYTES).alias("too_long|" + c) for c in texts]
        for (table, col), kind in STRICT_DECIMALS.items():
            if table == name:
                fits = F.round(F.col(col), 5).try_cast(kind)
                aggs.append(F.count_if(F.col(col).isNotNull() & fits.isNull()).alias("precision|" + col))
        one = df.agg(*aggs)
        parts.append(one.select(F.explode(F.array(*[
            F.struct(F.lit(a.split("|")[0]).alias("rule"), F.lit(a.split("|")[1]).alias("column_name"),
                     F.col(f"`{a}`").cast("bigint").alias("violations")) for a in one.columns])).alias("r"))
            .select(F.lit(name).alias("table_name"), "r.rule", "r.column_name", "r.violations"))
        repeats = (df.where(F.col(key).isNotNull()).groupBy(key).agg(F.count(F.lit(1)).alias("n"))
                   .agg(F.coalesce(F.sum(F.when(F.col("n") > 1, F.col("n"))), F.lit(0)).cast("bigint")
                        .alias("violations")))
        parts.append(repeats.select(F.lit(name).alias("table_name"), F.lit("key_repeat").alias("rule"),
                                    F.lit(key).alias("column_name"), "violations"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def warehouse_tables(songs: DataFrame, log: DataFrame) -> dict[str, DataFrame]:
    """The five warehouse-profile tables as DataFrames, built from typed staging rows."""
    staged_songs, staged_events = music.stage_songs(songs), music.stage_events(log)
    return {
        "songplays": music.fact_songplays_warehouse(staged_events, staged_songs),
        "users": music.dim_users_distinct_events(staged_events),
        "songs": music.dim_songs_distinct(staged_songs),
        "artists": music.dim_artists_distinct(staged_songs),
        "time": music.dim_time_seconds(staged_events),
    }


# JDBC publishing ------------------------------------------------------------

#: Setting naming the JDBC URL to publish to; an in-process Derby database by default.
JDBC_URL_SETTING = "starforge.jdbc.url"

#: Column types of each published table; the first column is its primary key.  Text that
#: may be null is CLOB, the type Spark binds null strings as for this dialect.
JDBC_COLUMNS = {
    "songs": [("song_id", "VARCHAR(256) NOT NULL"), ("title", "CLOB"), ("artist_id", "CLOB"),
              ("year", "INTEGER"), ("duration", "DECIMAL(9,5)")],
    "artists": [("artist_id", "VARCHAR(256) NOT NULL"), ("name", "CLOB"), ("location", "CLOB"),
                ("latitude", "DECIMAL(8,5)"), ("longitude", "DECIMAL(10,5)")],
    "users": [("user_id", "BIGINT NOT NULL"), ("first_name", "CLOB"), ("last_name", "CLOB"),
              ("gender", "CLOB"), ("level", "CLOB")],
    "time": [("start_time", "TIMESTAMP NOT NULL"), ("hour", "INTEGER"), ("day", "INTEGER"), ("week", "INTEGER"),
             ("month", "INTEGER"), ("year", "INTEGER"), ("weekday", "INTEGER")],
    "songplays": [("songplay_id", "BIGINT NOT NULL"), ("start_time", "TIMESTAMP"), ("user_id", "BIGINT"),
                  ("level", "CLOB"), ("song_id", "CLOB"), ("artist_id", "CLOB"),
                  ("session_id", "BIGINT"), ("location", "CLOB"), ("user_agent", "CLOB")],
}


def jdbc_ddl(table: str, columns: list[tuple[str, str]]) -> str:
    """CREATE TABLE text with quoted column names and the first column as primary key."""
    cols = ", ".join(f'"{name}" {kind}' for name, kind in columns)
    return f'CREATE TABLE {table} ({cols}, PRIMARY KEY ("{columns[0][0]}"))'


def _jdbc_execute(spark: SparkSession, url: str, statement: str, probe: str) -> None:
    """Run one DDL statement on the database through the JDBC reader's session hook."""
    (spark.read.format("jdbc").option("url", url).option("query", probe)
     .option("sessionInitStatement", statement).load().collect())


def publish_jdbc(spark: SparkSession, store: TableStore, url: str, batch_size: int = 10000,
                 probe: str = "SELECT 1 AS one FROM SYSIBM.SYSDUMMY1") -> DataFrame:
    """Create the five tables with primary keys on the database, insert in batches, count them back."""
    counts = []
    for name, columns in JDBC_COLUMNS.items():
        table = f"star_{name}"
        _jdbc_execute(spark, url, jdbc_ddl(table, columns), probe)
        write_jdbc(store.read(name), url, table, mode="append", batch_size=batch_size)
        back = spark.read.format("jdbc").option("url", url).option(
            "query", f"SELECT COUNT(*) AS row_count FROM {table}").load()
        counts.append(back.select(F.lit(name).alias("table_name"), F.col("row_count").cast("bigint")))
    out = counts[0]
    for c in counts[1:]:
        out = out.unionByName(c)
    return out


# Queries over a folder of raw inputs ----------------------------------------

def _inputs(spark: SparkSession, source_dir: str) -> tuple[DataFrame, DataFrame]:
    prepare(spark)
    return read_input(spark, source_dir, "song_records"), read_input(spark, source_dir, "listen_log")


def music_star_upsert(spark: SparkSession, source_dir: str) -> DataFrame:
    """Build the first-wins star schema and report each written table's row count."""
    return build_star_upsert(spark, *_inputs(spark, source_dir), table_root(spark, "music_upsert"))


def music_star_warehouse(spark: SparkSession, source_dir: str) -> DataFrame:
    """Stage and build the distinct-row star schema; report each table's row count."""
    return build_star_warehouse(spark, *_inputs(spark, source_dir), table_root(spark, "music_warehouse"))


def music_star_reload(spark: SparkSession, source_dir: str) -> DataFrame:
    """Full reload with the ten quality checks; fails the run when a check fails."""
    return build_star_reload(spark, *_inputs(spark, source_dir), table_root(spark, "music_reload"))


def music_star_lake(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write the partitioned Parquet lake and report each table's row count."""
    return build_star_lake(spark, *_inputs(spark, source_dir), table_root(spark, "music_lake"))


def music_quality_suite(spark: SparkSession, source_dir: str) -> DataFrame:
    """Reload the star schema and return the ten-check quality report; raises once, after writing it, if a check failed."""
    store = load_star_reload(spark, *_inputs(spark, source_dir), table_root(spark, "music_reload"))
    report = quality_report(spark, store)
    raise_on_failure(report)
    return report


def star_constraint_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Key, null, length and precision violations of the warehouse-profile tables."""
    return constraint_report(warehouse_tables(*_inputs(spark, source_dir)))


def music_star_publish_jdbc(spark: SparkSession, source_dir: str) -> DataFrame:
    """Build the first-wins star schema and publish it over JDBC with keys enforced."""
    songs, log = _inputs(spark, source_dir)
    root = output_root(spark, "music_publish")
    build_star_upsert(spark, songs, log, root)
    url = spark.conf.get(JDBC_URL_SETTING, None) or f"jdbc:derby:memory:star{uuid.uuid4().hex[:8]};create=true"
    return publish_jdbc(spark, TableStore(spark, root), url)
