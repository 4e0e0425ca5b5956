"""Data-quality checks that produce report DataFrames instead of printing.

Checks over one table are batched into a single aggregate, and only the
small report is ever collected, by :func:`raise_on_failure`.
"""

from __future__ import annotations

import operator
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starforge.operators.joins import missing_keys

class QualityCheckError(RuntimeError):
    """Raised once, after every check has run, when any check failed."""


@dataclass(frozen=True)
class Check:
    """A named SQL query whose first cell is compared with ``expected``.

    ``operator`` names a comparison of Python's ``operator`` module, such as ``ge``.
    """

    name: str
    sql: str
    operator: str
    expected: int


def check_min_rows(df: DataFrame, n: int = 0) -> DataFrame:
    """One row: ``row_count`` and ``passed`` (row count greater than ``n``)."""
    return df.agg(F.count(F.lit(1)).cast("bigint").alias("row_count")).select(
        "row_count", (F.col("row_count") > F.lit(n)).alias("passed"))


def check_no_nulls(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """One row per column: ``column_name, nulls, passed``, from one aggregate."""
    counted = df.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in columns])
    stacked = counted.select(F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(c).cast("bigint").alias("nulls")) for c in columns
    ])).alias("r"))
    return stacked.select("r.column_name", "r.nulls", (F.col("r.nulls") == 0).alias("passed"))


def orphan_report(facts: DataFrame, keys: Sequence[tuple[str, DataFrame, str]],
                  as_text: dict[str, object] | None = None) -> DataFrame:
    """Fact key values absent from their dimension (null counts as absent), unioned.

    ``keys`` holds ``(fact_column, dimension, dimension_column)``.  Output:
    ``key_name, key_value, fact_rows``; empty means every key resolves.
    """
    as_text = as_text or {}
    parts = [missing_keys(facts, fc, dim, dc, key_name=fc, as_text=as_text.get(fc))
             for fc, dim, dc in keys]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def run_checks(spark: SparkSession, checks: Sequence[Check]) -> DataFrame:
    """Run every check query and return the report; a check returning no row fails.

    Each check is one small aggregate query; the report has one row per check.
    """
    reports = []
    for chk in checks:
        if chk.operator not in {"eq", "ne", "lt", "le", "gt", "ge"}:
            raise ValueError(f"unknown operator {chk.operator!r} in check {chk.name}")
        first = spark.sql(chk.sql)
        # A global aggregate always yields one row: null when the query is empty.
        observed = first.agg(F.first(F.col(first.columns[0])).cast("bigint").alias("observed")) \
            .select(F.lit(chk.name).alias("check_name"), "observed")
        compare = getattr(operator, chk.operator)(F.col("observed"), F.lit(chk.expected))
        reports.append(observed.select(
            "check_name", "observed", F.lit(chk.operator).alias("operator"),
            F.lit(chk.expected).cast("bigint").alias("expected"),
            F.coalesce(compare, F.lit(False)).alias("passed")))
    out = reports[0]
    for r in reports[1:]:
        out = out.unionByName(r)
    return out


def raise_on_failure(report: DataFrame) -> list:
    """Collect the (small) report and raise once if any check failed."""
    rows = report.collect()
    failed = [r["check_name"] for r in rows if not r["passed"]]
    if failed:
        raise QualityCheckError("data-quality checks failed: " + ", ".join(failed))
    return rows
