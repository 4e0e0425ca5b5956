"""Arrivals queries and star-schema jobs over a folder of raw input tables."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starforge import schemas
from starforge.operators.quality import check_min_rows, orphan_report
from starforge.plans import arrivals as A
from starforge.session import prepare, table_root
from starforge.sinks import TableStore
from starforge.sources import read_input


@dataclass
class ArrivalInputs:
    """The raw arrival tables, read with declared schemas."""

    arrivals: DataFrame
    demographics: DataFrame
    airports: DataFrame
    countries: DataFrame
    temperatures: DataFrame
    airlines: DataFrame
    labels: DataFrame

    @classmethod
    def read(cls, spark: SparkSession, source_dir: str) -> "ArrivalInputs":
        prepare(spark)
        names = ["arrival_records", "city_demographics", "airport_codes", "country_codes",
                 "city_temperatures", "airline_list", "code_labels"]
        return cls(*[read_input(spark, source_dir, name) for name in names])


@dataclass
class ArrivalStar:
    """Dimensions and facts built from :class:`ArrivalInputs`."""

    clean: DataFrame
    demographics: DataFrame
    airports: DataFrame
    countries: DataFrame
    airlines: DataFrame
    facts: DataFrame
    facts_airlines: DataFrame

    @classmethod
    def build(cls, raw: ArrivalInputs) -> "ArrivalStar":
        clean = A.clean_arrivals(raw.arrivals)
        demographics = A.dim_demographics(raw.demographics)
        airports = A.dim_airports(raw.airports)
        countries = A.dim_countries(A.clean_countries(raw.countries), A.country_temperature(raw.temperatures))
        airlines = A.dim_airlines(raw.airlines)
        facts = A.fact_arrivals(clean, demographics, airports, countries)
        return cls(clean, demographics, airports, countries, airlines, facts,
                   A.fact_arrivals_airlines(facts, airlines))


def _star(spark: SparkSession, source_dir: str) -> tuple[ArrivalInputs, ArrivalStar]:
    raw = ArrivalInputs.read(spark, source_dir)
    return raw, ArrivalStar.build(raw)


# Cleaning and dimensions ----------------------------------------------------

def clean_demographics(spark: SparkSession, source_dir: str) -> DataFrame:
    return A.clean_demographics(ArrivalInputs.read(spark, source_dir).demographics)


def dim_demographics(spark: SparkSession, source_dir: str) -> DataFrame:
    return A.dim_demographics(ArrivalInputs.read(spark, source_dir).demographics)


def dim_airports(spark: SparkSession, source_dir: str) -> DataFrame:
    return A.dim_airports(ArrivalInputs.read(spark, source_dir).airports)


def clean_countries(spark: SparkSession, source_dir: str) -> DataFrame:
    return A.clean_countries(ArrivalInputs.read(spark, source_dir).countries)


def country_temperature(spark: SparkSession, source_dir: str) -> DataFrame:
    return A.country_temperature(ArrivalInputs.read(spark, source_dir).temperatures)


def dim_countries(spark: SparkSession, source_dir: str) -> DataFrame:
    raw = ArrivalInputs.read(spark, source_dir)
    return A.dim_countries(A.clean_countries(raw.countries), A.country_temperature(raw.temperatures))


def country_display_names(spark: SparkSession, source_dir: str) -> DataFrame:
    return A.country_display_names(A.clean_countries(ArrivalInputs.read(spark, source_dir).countries))


def dim_airlines(spark: SparkSession, source_dir: str) -> DataFrame:
    return A.dim_airlines(ArrivalInputs.read(spark, source_dir).airlines)


def decode_arrival_labels(spark: SparkSession, source_dir: str) -> DataFrame:
    raw = ArrivalInputs.read(spark, source_dir)
    return A.decode_arrival_labels(raw.arrivals, raw.labels)


def clean_arrivals(spark: SparkSession, source_dir: str) -> DataFrame:
    return A.clean_arrivals(ArrivalInputs.read(spark, source_dir).arrivals)


def arrivals_to_parquet(spark: SparkSession, source_dir: str) -> DataFrame:
    """Convert the raw arrivals extract to a Parquet table, in place of the last one, and return it as read back."""
    prepare(spark)
    store = TableStore(spark, table_root(spark, "arrivals_parquet"))
    store.publish("arrival_records", read_input(spark, source_dir, "arrival_records"))
    return store.read("arrival_records")


# Facts and checks -----------------------------------------------------------

def fact_arrivals(spark: SparkSession, source_dir: str) -> DataFrame:
    return _star(spark, source_dir)[1].facts


def fact_arrivals_airlines(spark: SparkSession, source_dir: str) -> DataFrame:
    return _star(spark, source_dir)[1].facts_airlines


def arrivals_orphan_report(spark: SparkSession, source_dir: str) -> DataFrame:
    star = _star(spark, source_dir)[1]
    return A.arrivals_orphans(star.clean, star.demographics, star.airports, star.countries)


def existence_checks(star: ArrivalStar, n: int = 0) -> DataFrame:
    """Row count and ``row_count > n`` for each built arrivals table."""
    tables = {"dim_demographics": star.demographics, "dim_airports": star.airports,
              "dim_countries": star.countries, "dim_airlines": star.airlines, "fact_arrivals": star.facts,
              "fact_arrivals_airlines": star.facts_airlines}
    parts = [check_min_rows(df, n).select(F.lit(name).alias("table_name"), "row_count", "passed")
             for name, df in tables.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def arrivals_existence_checks(spark: SparkSession, source_dir: str, n: int = 0) -> DataFrame:
    return existence_checks(_star(spark, source_dir)[1], n)


# Star-schema jobs -----------------------------------------------------------

def write_star(spark: SparkSession, star: ArrivalStar, root: str, with_airlines: bool = False) -> DataFrame:
    """Write the dimensions and partitioned facts, read every table back and check it.

    Every table is published as a new version under ``root``, superseding
    earlier output once it is complete.

    Returns ``table_name, row_count, passed``: a table passes when it is not
    empty and, for the facts, when every foreign key resolves in the read-back
    dimensions.
    """
    root = root.rstrip("/")
    dims = {"dim_demographics": (star.demographics, schemas.DIM_DEMOGRAPHICS),
            "dim_airports": (star.airports, schemas.DIM_AIRPORTS),
            "dim_countries": (star.countries, schemas.DIM_COUNTRIES)}
    if with_airlines:
        dims["dim_airlines"] = (star.airlines, schemas.DIM_AIRLINES)
        facts, fact_schema = star.facts_airlines, schemas.FACT_ARRIVALS_AIRLINES
        parts = ["arrival_year", "arrival_month", "arrival_day"]
    else:
        facts, fact_schema = star.facts, schemas.FACT_ARRIVALS
        parts = ["arr_year", "arr_month", "arr_day"]
    store = TableStore(spark, root)
    for name, (df, schema) in dims.items():
        store.publish(name, df, schema=schema)
    store.publish("fact_immigration", facts.select(*fact_schema.fieldNames()), partition_by=parts, schema=fact_schema)

    back = {name: store.read(name) for name in dims}
    fact_back = store.read("fact_immigration").select(*fact_schema.fieldNames())
    keys = [("i94addr", back["dim_demographics"], "state_code"), ("i94port", back["dim_airports"], "local_code"),
            ("i94cit", back["dim_countries"], "code")]
    if with_airlines:
        keys.append(("airline", back["dim_airlines"], "iata"))
    orphans = orphan_report(fact_back, keys).agg(F.count(F.lit(1)).alias("orphans"))
    rows = [check_min_rows(df).select(F.lit(name).alias("table_name"), "row_count", "passed")
            for name, df in back.items()]
    # Fact row count and orphan count are two one-row aggregates; a union
    # followed by one more aggregate combines them without a join.
    fact_stats = fact_back.agg(F.count(F.lit(1)).alias("row_count")).select("row_count", F.lit(0).alias("orphans"))
    combined = fact_stats.unionByName(orphans.select(F.lit(0).alias("row_count"), "orphans")).agg(
        F.sum("row_count").cast("bigint").alias("row_count"), F.sum("orphans").alias("orphans"))
    fact_row = combined.select(F.lit("fact_immigration").alias("table_name"), "row_count",
                               ((F.col("row_count") > 0) & (F.col("orphans") == 0)).alias("passed"))
    out = rows[0]
    for r in rows[1:] + [fact_row]:
        out = out.unionByName(r)
    return out


def arrivals_star_build(spark: SparkSession, source_dir: str) -> DataFrame:
    """Build, write, read back and check the arrivals star schema."""
    return write_star(spark, _star(spark, source_dir)[1], table_root(spark, "arrivals_star"))


def arrivals_star_with_airlines(spark: SparkSession, source_dir: str) -> DataFrame:
    """The arrivals star schema with airlines as a fourth dimension."""
    return write_star(spark, _star(spark, source_dir)[1], table_root(spark, "arrivals_star_airlines"),
                      with_airlines=True)


# Visitor reports ------------------------------------------------------------

def visitors_by_airline(spark: SparkSession, source_dir: str) -> DataFrame:
    star = _star(spark, source_dir)[1]
    return A.visitors_by_airline(star.facts_airlines, star.airlines)


def visitors_by_state(spark: SparkSession, source_dir: str) -> DataFrame:
    star = _star(spark, source_dir)[1]
    return A.visitors_by_state(star.facts, star.demographics)


def visitors_by_mode(spark: SparkSession, source_dir: str) -> DataFrame:
    raw, star = _star(spark, source_dir)
    return A.visitors_by_mode(star.facts, raw.labels)


def visitors_correlation(spark: SparkSession, source_dir: str) -> DataFrame:
    star = _star(spark, source_dir)[1]
    return A.visitors_correlation(star.demographics, A.visitors_by_state(star.facts, star.demographics))


def state_visitor_rates(spark: SparkSession, source_dir: str) -> DataFrame:
    star = _star(spark, source_dir)[1]
    return A.state_visitor_rates(star.demographics, A.visitors_by_state(star.facts, star.demographics))


def visitors_by_residence_climate(spark: SparkSession, source_dir: str) -> DataFrame:
    star = _star(spark, source_dir)[1]
    return A.visitors_by_residence_climate(star.facts, star.countries)


def arrivals_by_day_port(spark: SparkSession, source_dir: str) -> DataFrame:
    return A.arrivals_by_day_port(A.clean_arrivals(ArrivalInputs.read(spark, source_dir).arrivals))


def stay_length_by_visa(spark: SparkSession, source_dir: str) -> DataFrame:
    return A.stay_length_by_visa(ArrivalInputs.read(spark, source_dir).arrivals)


def approx_stay_quantiles(spark: SparkSession, source_dir: str) -> DataFrame:
    return A.approx_stay_quantiles(ArrivalInputs.read(spark, source_dir).arrivals)


def airport_climate(spark: SparkSession, source_dir: str) -> DataFrame:
    raw = ArrivalInputs.read(spark, source_dir)
    return A.airport_climate(A.dim_airports(raw.airports), raw.temperatures)


def visitors_present_by_state(spark: SparkSession, source_dir: str) -> DataFrame:
    return A.visitors_present_by_state(_star(spark, source_dir)[1].facts)
