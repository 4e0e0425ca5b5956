"""Deduplication and table-merge semantics: first/last wins, insert-if-absent, upserts.

Every choice of "which row" is made by an explicit ordering, never by file
or partition order, so results do not depend on how the input is split.
The per-key choice is a ``min``/``max`` over a struct that leads with the
ordering columns; Spark aggregates it partially on the map side, so a key
holding a large share of the rows is combined before the shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _pick(df: DataFrame, keys: Sequence[str], order: Sequence[str | Column], agg) -> DataFrame:
    packed, place = [], {}
    for i, o in enumerate(order):
        packed.append((F.col(o) if isinstance(o, str) else o).alias(f"o{i}"))
        if isinstance(o, str):
            place.setdefault(o, f"o{i}")
    # Ties in the ordering are broken by the remaining values, ascending with
    # nulls after values (a struct compares nulls first, hence the flags).
    others = [c for c in df.columns if c not in keys]
    for i, c in enumerate(others):
        if c not in place:
            packed += [F.col(c).isNull().alias(f"n{i}"), F.col(c).alias(f"v{i}")]
            place[c] = f"v{i}"
    picked = df.groupBy(*keys).agg(agg(F.struct(*packed)).alias("_pick"))
    return picked.select(*keys, *[F.col(f"_pick.{place[c]}").alias(c) for c in others])


def first_by(df: DataFrame, keys: Sequence[str], order: Sequence[str | Column]) -> DataFrame:
    """One whole row per key: the row smallest in ``order`` (then in its values)."""
    return _pick(df, keys, order, F.min).select(*df.columns)


def last_by(df: DataFrame, keys: Sequence[str], order: Sequence[str | Column]) -> DataFrame:
    """One whole row per key: the row largest in ``order`` (then in its values)."""
    return _pick(df, keys, order, F.max).select(*df.columns)


def distinct_rows(df: DataFrame) -> DataFrame:
    """Remove identical rows; nulls compare equal.  A key can still repeat."""
    return df.distinct()


def insert_ignore(target: DataFrame | None, batch: DataFrame, keys: Sequence[str],
                  order: Sequence[str | Column]) -> DataFrame:
    """Insert batch rows whose key the target lacks; within the batch the first row wins."""
    fresh = first_by(batch, keys, order)
    if target is None:
        return fresh
    fresh = fresh.join(target.select(*keys), on=list(keys), how="left_anti")
    return target.unionByName(fresh.select(*target.columns))


def _staged(target: DataFrame | None, batch: DataFrame, order: Sequence[str | Column]) -> tuple[DataFrame, list[str]]:
    """Target rows (stage 0, no order) then batch rows (stage 1, ``order``), over the data columns."""
    order_names = {o for o in order if isinstance(o, str)}
    data = [c for c in batch.columns if c not in order_names]
    order_cols = [F.col(o) if isinstance(o, str) else o for o in order] or [F.lit(0)]
    rows = batch.select(*data, F.lit(1).alias("_stage"), F.struct(*order_cols).alias("_o"))
    if target is not None:
        filler = F.struct(*[F.lit(None).cast(f.dataType).alias(f.name)
                            for f in rows.schema["_o"].dataType.fields])
        rows = target.select(*data, F.lit(0).alias("_stage"), filler.alias("_o")).unionByName(rows)
    return rows, data


def upsert_columns(target: DataFrame | None, batch: DataFrame, keys: Sequence[str],
                   update: Sequence[str], order: Sequence[str | Column]) -> DataFrame:
    """Insert unseen keys; for a known key update only ``update`` columns.

    Columns in ``update`` take their value from the last row (target rows come
    before the batch, batch rows follow ``order``); all other columns keep
    their first value.  Ordering columns of the batch are not part of the result.
    """
    rows, data = _staged(target, batch, order)
    keep = [c for c in data if c not in keys and c not in update]
    rank = F.struct(F.col("_stage"), F.col("_o"))
    aggs = []
    if keep:
        aggs.append(F.min(F.struct(rank.alias("r"), F.struct(*keep).alias("v"))).alias("_first"))
    if update:
        aggs.append(F.max(F.struct(rank.alias("r"), F.struct(*update).alias("v"))).alias("_last"))
    merged = rows.groupBy(*keys).agg(*aggs)
    cols = [F.col(k) for k in keys]
    cols += [F.col(f"_first.v.{c}").alias(c) for c in keep]
    cols += [F.col(f"_last.v.{c}").alias(c) for c in update]
    return merged.select(*cols).select(*data)


def upsert_rows(target: DataFrame | None, batch: DataFrame, keys: Sequence[str],
                order: Sequence[str | Column]) -> DataFrame:
    """Insert or replace by primary key; the last write wins (target rows are older).

    Ordering columns of the batch are not part of the result.
    """
    rows, data = _staged(target, batch, order)
    return last_by(rows, keys, ["_stage", "_o"]).select(*data)
