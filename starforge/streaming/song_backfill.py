"""Finds the songs of stored plays as deliveries of the catalogue arrive.

Plays are stored once.  A delivery adds one row for each play that it is the
first to resolve, and never rewrites the plays: the current state is the
stored plays joined with what deliveries found.
"""

from __future__ import annotations

from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starforge import schemas
from starforge.functions import epoch_to_timestamp
from starforge.operators.cleaning import filter_plays
from starforge.plans.music import EVENT_KEY
from starforge.session import cut_lineage
from starforge.sinks import TableStore
from starforge.streaming.arriving import arriving_files, process_new

PLAYS, FOUND = "plays_as_logged", "songs_found"
_SONG = {"song": "title", "artist": "artist_name", "length": "duration"}


def delivery_of(source_file: Column | str) -> Column:
    """The delivery a catalogue file belongs to: the second part of its path."""
    return F.get(F.split(source_file, "/"), F.lit(1))


def _same_play(a: DataFrame, b: DataFrame) -> Column:
    return reduce(and_, [a[c].eqNullSafe(b[c]) for c in EVENT_KEY])


def store_plays(store: TableStore, log: DataFrame) -> None:
    """Store the plays of ``log`` before any delivery; copies of a play that name different songs are all kept."""
    store.publish(PLAYS, filter_plays(log).select(*EVENT_KEY, *_SONG).distinct())


def fold_delivery(store: TableStore, records: DataFrame) -> None:
    """Resolve the stored plays that match these catalogue records and no earlier delivery.

    The found songs of a play don't depend on the order in which deliveries
    arrive, nor on repeats: the first delivery by name counts, and in it the
    smallest song and artist.
    """
    known = records.where("song_id IS NOT NULL AND artist_id IS NOT NULL").select(
        *_SONG.values(), F.struct(delivery_of("source_file").alias("delivery"), "song_id", "artist_id").alias("found"))
    # Stored before the join, so that Spark can split the plays of a very popular song.
    songs = cut_lineage(known.groupBy(*_SONG.values()).agg(F.min("found").alias("found")))
    plays = store.read(PLAYS)
    matched = plays.join(songs, reduce(and_, [plays[p] == songs[s] for p, s in _SONG.items()]))
    fresh = matched.groupBy(*EVENT_KEY).agg(F.min("found").alias("found")).select(*EVENT_KEY, "found.*")
    earlier = store.read_if_exists(FOUND)
    if earlier is None:
        store.publish(FOUND, fresh)
    else:
        store.append(FOUND, fresh.join(earlier, _same_play(fresh, earlier) & (earlier["delivery"] <= fresh["delivery"]), "left_anti"))


def run_backfill(spark: SparkSession, landing: str, root: str, file_format: str = "parquet", files_per_batch: int = 32) -> TableStore:
    """Fold every catalogue file that arrived in ``landing`` since the last call into the plays stored under ``root``."""
    store = TableStore(spark, root)
    stream = arriving_files(spark, landing, schemas.SONG_RECORDS, file_format, files_per_batch)
    process_new(stream, root, lambda batch: fold_delivery(store, batch))
    return store


def resolved_plays(store: TableStore) -> DataFrame:
    """One row for each play, with the song, artist and delivery that resolved it, or nulls."""
    plays = store.read(PLAYS).select(*EVENT_KEY).distinct()
    columns = [epoch_to_timestamp("ts").alias("start_time"), F.col("sessionId").alias("session_id"), F.col("itemInSession").alias("item_in_session")]
    found = store.read_if_exists(FOUND)
    if found is None:
        return plays.select(*columns, *[F.lit(None).cast("string").alias(c) for c in ("song_id", "artist_id", "delivery")])
    first = found.groupBy(*[F.col(c).alias(f"_{c}") for c in EVENT_KEY]).agg(F.min(F.struct("delivery", "song_id", "artist_id")).alias("found"))
    same = reduce(and_, [F.col(c).eqNullSafe(F.col(f"_{c}")) for c in EVENT_KEY])
    return plays.join(first, same, "left").select(*columns, "found.song_id", "found.artist_id", "found.delivery")
