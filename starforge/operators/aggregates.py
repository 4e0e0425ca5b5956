"""Aggregations: pivoted sums, field-length profiles and sample correlation."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType, StringType

from starforge.functions.lengths import text_length


def pivot_sums(column: str, values: Mapping[str, str], summed: str) -> list[Column]:
    """One summed column per listed category (``{output_name: category}``).

    The categories are listed, not discovered, so there is no extra pass over
    the data and the pivot fuses with the surrounding aggregation.  A group
    without the category gets null.
    """
    return [F.sum(F.when(F.col(column) == F.lit(cat), F.col(summed))).alias(out)
            for out, cat in values.items()]


def sample_correlation(x: Column | str, y: Column | str) -> Column:
    """Sample Pearson correlation; null for fewer than two rows or a constant side."""
    xc = F.col(x) if isinstance(x, str) else x
    yc = F.col(y) if isinstance(y, str) else y
    return F.try_divide(F.covar_samp(xc, yc), F.stddev_samp(xc) * F.stddev_samp(yc))


def default_present(c: Column, data_type) -> Column:
    """A value is present unless it is null, the empty string or numerically zero."""
    if isinstance(data_type, StringType):
        return c.isNotNull() & (c != F.lit(""))
    if isinstance(data_type, NumericType):
        return c.isNotNull() & (c != F.lit(0))
    return c.isNotNull()


def profile_lengths(df: DataFrame, fields: Sequence[str],
                    present: Mapping[str, Callable[[Column], Column]] | None = None) -> DataFrame:
    """Per field: total rows, present values and floored mean, max and min printed length.

    One pass computes every statistic of every field as a single global
    aggregate (partial per task, merged once), and the one-row result is then
    turned into one row per field.  ``present`` overrides the missing-value
    rule for a field.
    """
    present = dict(present or {})
    types = {f.name: f.dataType for f in df.schema.fields}
    aggs = [F.count(F.lit(1)).alias("_total")]
    for i, name in enumerate(fields):
        c = F.col(name)
        rule = present.get(name)
        ok = rule(c) if rule else default_present(c, types[name])
        length = F.when(ok, text_length(c, types[name]))
        aggs += [F.count(length).alias(f"_c{i}"), F.sum(length).alias(f"_s{i}"),
                 F.max(length).alias(f"_x{i}"), F.min(length).alias(f"_n{i}")]
    one = df.agg(*aggs)
    rows = F.array(*[
        F.struct(F.lit(name).alias("prop_name"), F.col(f"_c{i}").alias("count"),
                 F.col(f"_s{i}").alias("sum"), F.col(f"_x{i}").alias("max"), F.col(f"_n{i}").alias("min"))
        for i, name in enumerate(fields)])
    exploded = one.select(F.col("_total"), F.explode(rows).alias("r"))
    return exploded.select(
        F.col("r.prop_name").alias("prop_name"),
        F.col("_total").cast("bigint").alias("total"),
        F.col("r.count").cast("bigint").alias("count"),
        F.when(F.col("r.count") > 0, F.floor(F.col("r.sum") / F.col("r.count"))).cast("bigint").alias("mean"),
        F.col("r.max").cast("int").alias("max"),
        F.col("r.min").cast("int").alias("min"),
    )
