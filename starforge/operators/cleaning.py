"""Projections, filters, casts and renames used by the cleaning steps."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Page value that marks a song play in the listening log.
PLAY_PAGE = "NextSong"


def project_columns(df: DataFrame, columns: Mapping[str, str | Column] | Sequence[str]) -> DataFrame:
    """Select columns, renaming with a ``{new: old_or_expression}`` mapping."""
    if isinstance(columns, Mapping):
        return df.select(*[(F.col(v) if isinstance(v, str) else v).alias(k) for k, v in columns.items()])
    return df.select(*columns)


def filter_plays(df: DataFrame, page_column: str = "page", value: str = PLAY_PAGE) -> DataFrame:
    """Keep rows whose page is exactly ``value``."""
    return df.where(F.col(page_column) == F.lit(value))


def filter_not_null(df: DataFrame, columns: Iterable[str]) -> DataFrame:
    """Drop rows with a null in any listed column (NaN is kept)."""
    cond = F.lit(True)
    for c in columns:
        cond = cond & F.col(c).isNotNull()
    return df.where(cond)


def filter_compound(df: DataFrame, equals: Mapping[str, object] | None = None,
                    contains: Mapping[str, str] | None = None,
                    not_null: Iterable[str] = ()) -> DataFrame:
    """Conjunction of exact equalities, case-sensitive substring tests and not-null tests."""
    cond = F.lit(True)
    for c, v in (equals or {}).items():
        cond = cond & (F.col(c) == F.lit(v))
    for c, v in (contains or {}).items():
        cond = cond & F.col(c).contains(v)
    for c in not_null:
        cond = cond & F.col(c).isNotNull()
    return df.where(cond)


def drop_columns(df: DataFrame, columns: Iterable[str]) -> DataFrame:
    """Remove columns; unknown names are ignored."""
    return df.drop(*columns)


def cast_columns(df: DataFrame, kind: str, columns: Iterable[str]) -> DataFrame:
    """Cast the listed columns that exist to ``kind``; malformed values become null."""
    present = [c for c in columns if c in df.columns]
    return df.withColumns({c: F.col(c).try_cast(kind) for c in present})


def fill_nulls(df: DataFrame, value, columns: Iterable[str]) -> DataFrame:
    """Replace nulls in the listed columns with ``value``."""
    return df.na.fill(value, subset=list(columns))


def snake_case(name: str) -> str:
    """``AverageTemperature`` to ``average_temperature``: each capital but a leading one starts a word."""
    words = "".join(f" {c}" if c.isupper() else c for c in name)
    return words.removeprefix(" ").replace(" ", "_").lower()


def normalize_names(df: DataFrame, fn: Callable[[str], str] = snake_case) -> DataFrame:
    """Apply ``fn`` to every column name."""
    return df.toDF(*[fn(c) for c in df.columns])


def replace_values(df: DataFrame, column: str, mapping: Mapping[str, str]) -> DataFrame:
    """Recode exact values of ``column``; values without a rule pass through."""
    expr = F.col(column)
    lookup = None
    for old, new in mapping.items():
        branch = F.col(column) == F.lit(old)
        lookup = F.when(branch, F.lit(new)) if lookup is None else lookup.when(branch, F.lit(new))
    if lookup is None:
        return df
    return df.withColumn(column, lookup.otherwise(expr))


def count_rows(df: DataFrame, predicate: Column | str | None = None) -> DataFrame:
    """One row: the number of rows, or of rows meeting ``predicate``."""
    if predicate is None:
        return df.agg(F.count(F.lit(1)).cast("bigint").alias("row_count"))
    cond = F.expr(predicate) if isinstance(predicate, str) else predicate
    return df.agg(F.count_if(cond).cast("bigint").alias("row_count"))


def preview_rows(df: DataFrame, order: Sequence[str | Column], n: int = 10) -> tuple[int, list]:
    """The row count and the first ``n`` rows in ``order``; only those ``n`` rows reach the driver.

    The limit after the sort lets Spark keep the top ``n`` of each partition
    before anything is gathered.
    """
    return df.count(), df.orderBy(*order).limit(n).collect()


def union_files(frames: Sequence[DataFrame]) -> DataFrame:
    """Concatenate inputs by column name, keeping duplicates; a column missing from one input is null there."""
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f, allowMissingColumns=True)
    return out
