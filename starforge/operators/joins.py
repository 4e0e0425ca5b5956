"""Join patterns of the star-schema builders.

Joins are written as plain equi-joins and left to the planner: adaptive
execution measures each side at run time and broadcasts only a side that is
actually below the broadcast threshold, otherwise it sort-merges and splits
skewed partitions.  Lookup tables are reduced to one row per join key before
the join, so a join never multiplies fact rows unless the semantics say so.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starforge.functions import trimmed


def lookup_first(facts: DataFrame, lookup: DataFrame, on: Sequence[tuple[Column | str, str]],
                 take: Sequence[str], prefer: Sequence[str]) -> DataFrame:
    """Left-join at most one lookup row per fact; with several matches the smallest ``prefer`` wins.

    ``on`` pairs a fact column or expression with a lookup column.  Columns in
    ``take`` are added to the facts, null when nothing matches.

    The keys' hash is joined on too.  It makes Spark shuffle the reduced lookup
    rows for the join itself, and only then can it split the facts of a very
    common key over several tasks.
    """
    keys = [k for _, k in on]
    packed = F.struct(*[F.col(p) for p in prefer], *[F.col(t).alias(f"_t_{t}") for t in take])
    best = lookup.groupBy(*keys).agg(F.min(packed).alias("_best"))
    best = best.select(*[F.col(k).alias(f"_k{i}") for i, k in enumerate(keys)],
                       *[F.col(f"_best._t_{t}").alias(t) for t in take])
    sides = [facts[side] if isinstance(side, str) else side for side, _ in on]
    types = [best.schema[f"_k{i}"].dataType for i in range(len(on))]
    cond = F.xxhash64(*[c.cast(t) for c, t in zip(sides, types)]) == F.xxhash64(*[best[f"_k{i}"] for i in range(len(on))])
    for i, side in enumerate(sides):
        cond = cond & (side == best[f"_k{i}"])
    joined = facts.join(best, cond, "left")
    return joined.select(*[facts[c] for c in facts.columns], *[best[t] for t in take])


def semi_join_all(facts: DataFrame, dims: Sequence[tuple[DataFrame, str, str]]) -> DataFrame:
    """Keep facts whose keys exist in every dimension, without fan-out.

    ``dims`` holds ``(dimension, fact_column, dimension_column)``; a null fact
    key never matches.
    """
    for dim, fact_col, dim_col in dims:
        keys = dim.select(F.col(dim_col).alias("_dim_key")).where(F.col("_dim_key").isNotNull())
        facts = facts.join(keys, facts[fact_col] == keys["_dim_key"], "left_semi")
    return facts


def missing_keys(facts: DataFrame, fact_col: str, dim: DataFrame, dim_col: str,
                 key_name: str | None = None, as_text: Column | None = None) -> DataFrame:
    """Distinct fact values absent from a dimension, with the number of fact rows each.

    A null fact value counts as absent.  Output: ``key_name, key_value, fact_rows``.
    """
    counted = facts.groupBy(F.col(fact_col).alias("_v")).agg(F.count("*").alias("fact_rows"))
    keys = dim.select(F.col(dim_col).alias("_d")).where(F.col("_d").isNotNull()).distinct()
    absent = counted.join(keys, counted["_v"] == keys["_d"], "left_anti")
    text = as_text if as_text is not None else F.col("_v").cast("string")
    return absent.select(F.lit(key_name or fact_col).alias("key_name"),
                         text.alias("key_value"), F.col("fact_rows").cast("bigint"))


def join_casefold(left: DataFrame, right: DataFrame, left_col: str, right_col: str,
                  how: str = "left") -> DataFrame:
    """Join on Unicode lower-cased text; a null never matches."""
    return left.join(right, F.lower(left[left_col]) == F.lower(right[right_col]), how)


def decode_labels(facts: DataFrame, labels: DataFrame, codes: Sequence[tuple[str, Column, str]],
                  defaults: dict[str, str] | None = None) -> DataFrame:
    """Attach a label to each code column from a ``(list_name, code, label)`` table.

    ``codes`` holds ``(list_name, code_expression_as_text, output_column)``.
    Labels are trimmed; an unknown or null code gets ``defaults[output]`` or null.
    Each list is reduced to one label per code first, so rows never multiply.
    """
    defaults = defaults or {}
    out = facts
    added = []
    for i, (list_name, code_expr, output) in enumerate(codes):
        one = (labels.where(F.col("list_name") == F.lit(list_name))
               .groupBy(F.col("code").alias(f"_c{i}"))
               .agg(F.min(trimmed("label")).alias(f"_l{i}")))
        out = out.withColumn(f"_k{i}", code_expr)
        out = out.join(one, out[f"_k{i}"] == one[f"_c{i}"], "left")
        label = F.col(f"_l{i}")
        if output in defaults:
            label = F.coalesce(label, F.lit(defaults[output]))
        added.append(label.alias(output))
    return out.select(*[facts[c] for c in facts.columns], *added)
