"""Arrivals star schema: demographics, airports, countries and airlines around arrival facts.

The dimensions are small reference tables; the arrival facts grow with the
data.  Facts are filtered against dimension keys with semi-joins (never
multiplying rows) that the planner broadcasts once it has measured the
dimension sides.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starforge.functions import code_text, decimal_number, region_code, sas_date, split_date, title_case, trimmed, whole_number
from starforge.operators.aggregates import pivot_sums, sample_correlation
from starforge.operators.cleaning import (
    cast_columns, drop_columns, fill_nulls, filter_compound, filter_not_null, normalize_names, replace_values,
)
from starforge.operators.joins import decode_labels, join_casefold, semi_join_all
from starforge.operators.nearest import nearest_place
from starforge.operators.quality import orphan_report

# Demographics ---------------------------------------------------------------

#: Measures cast to INT, and to FLOAT, when the demographics are cleaned.
DEMOGRAPHIC_COUNTS = ["count", "male_population", "female_population", "total_population",
                      "number_of_veterans", "foreign_born"]
DEMOGRAPHIC_MEANS = ["median_age", "average_household_size"]
#: Race categories as written in the records, and their pivoted column names.
RACES = {
    "hispanic_or_latino": "Hispanic or Latino",
    "white": "White",
    "asian": "Asian",
    "black_or_african_american": "Black or African-American",
    "american_indian_and_alaska_native": "American Indian and Alaska Native",
}
#: City measures repeated on each race row.
CITY_MEASURES = ["median_age", "male_population", "female_population", "total_population",
                 "number_of_veterans", "foreign_born", "average_household_size"]
CLEAN_DEMOGRAPHIC_COLUMNS = ["city", "state", "median_age", "male_population", "female_population",
                             "total_population", "number_of_veterans", "foreign_born",
                             "average_household_size", "state_code", "race", "count"]


def _typed_demographics(raw: DataFrame) -> DataFrame:
    flat = raw.select("recordid", "fields.*")
    flat = cast_columns(flat, "int", DEMOGRAPHIC_COUNTS)
    flat = cast_columns(flat, "float", DEMOGRAPHIC_MEANS)
    return fill_nulls(flat, 0, DEMOGRAPHIC_COUNTS + DEMOGRAPHIC_MEANS)


def clean_demographics(raw: DataFrame) -> DataFrame:
    """Flatten the ``fields`` struct, type the measures and fill missing measures with 0."""
    return _typed_demographics(raw).select(*CLEAN_DEMOGRAPHIC_COLUMNS)


def dim_demographics(raw: DataFrame) -> DataFrame:
    """State rows: city measures collapsed (smallest record id), races pivoted, summed to states.

    The city step is one aggregation holding both the measure choice and the
    pivoted race sums; the state step sums populations and takes unweighted
    means of age and household size over cities.
    """
    typed = filter_not_null(_typed_demographics(raw), ["city", "state", "state_code"])
    city = typed.groupBy("city", "state", "state_code").agg(
        F.min(F.struct(F.col("recordid"), *[F.col(m) for m in CITY_MEASURES])).alias("_m"),
        *pivot_sums("race", RACES, "count"))
    sums = ["male_population", "female_population", "total_population", "number_of_veterans", "foreign_born"]
    state = city.groupBy("state", "state_code").agg(
        F.avg(F.col("_m.median_age").cast("double")).alias("median_age"),
        *[F.sum(F.col(f"_m.{c}")).cast("bigint").alias(c) for c in sums],
        F.avg(F.col("_m.average_household_size").cast("double")).alias("average_household_size"),
        *[F.sum(F.col(r)).cast("bigint").alias(r) for r in RACES])
    return state.select("state_code", "state", "median_age", "male_population", "female_population",
                        "total_population", "number_of_veterans", "average_household_size", "foreign_born",
                        "hispanic_or_latino", "american_indian_and_alaska_native", "black_or_african_american",
                        "white", "asian")


# Airports, countries, temperatures and airlines -------------------------------

def dim_airports(airports: DataFrame) -> DataFrame:
    """US airports with a local code; the state from the region, elevation as a number."""
    kept = filter_compound(airports, equals={"iso_country": "US"}, contains={"type": "airport"},
                           not_null=["local_code"])
    return kept.withColumns({"iso_region": region_code("iso_region"),
                             "elevation_ft": decimal_number("elevation_ft", "float")}).select(*airports.columns)


#: Country names repaired to the name the temperature readings use.
COUNTRY_NAME_REPAIRS = {
    "MEXICO Air Sea, and Not Reported (I-94, no land arrivals)": "MEXICO",
    "BOSNIA-HERZEGOVINA": "BOSNIA AND HERZEGOVINA",
    "INVALID: CANADA": "CANADA",
    "CHINA, PRC": "CHINA",
    "GUINEA-BISSAU": "GUINEA BISSAU",
    "INVALID: PUERTO RICO": "PUERTO RICO",
    "INVALID: UNITED STATES": "UNITED STATES",
}


def clean_countries(codes: DataFrame) -> DataFrame:
    """Integer codes and the seven name repairs."""
    typed = codes.select(whole_number("code", "int").alias("code"), "name")
    return replace_values(typed, "name", COUNTRY_NAME_REPAIRS)


def country_temperature(readings: DataFrame) -> DataFrame:
    """Mean temperature per exact country name, with one reading's coordinates."""
    kept = normalize_names(filter_not_null(readings, ["AverageTemperature"]))
    return kept.groupBy("country").agg(
        F.avg(decimal_number("average_temperature")).alias("average_temperature"),
        F.min(F.struct("dt", "city", "latitude", "longitude")).alias("_r")).select(
        "country", "average_temperature", F.col("_r.latitude").alias("latitude"),
        F.col("_r.longitude").alias("longitude"))


def dim_countries(countries: DataFrame, temperatures: DataFrame) -> DataFrame:
    """Every cleaned country code with the temperature of each name matching it ignoring case."""
    joined = join_casefold(countries, temperatures, "name", "country", "left")
    return joined.select(countries["code"], countries["name"], temperatures["average_temperature"],
                         temperatures["latitude"], temperatures["longitude"])


def country_display_names(countries: DataFrame) -> DataFrame:
    """Title-case display names for the cleaned country list."""
    return countries.select("code", "name", title_case("name").alias("display_name"))


#: Marker for a missing value in the airline list.
AIRLINE_NULL = "\\N"
#: IATA values that mean "no code".
NO_IATA = ["", AIRLINE_NULL, "-"]
AIRLINE_TEXT_COLUMNS = ["name", "alias", "iata", "icao", "callsign", "country", "active"]


def dim_airlines(airlines: DataFrame) -> DataFrame:
    """Carriers with a usable IATA code; ``\\N`` text becomes null."""
    iata = trimmed("iata")
    kept = airlines.where(iata.isNotNull() & ~iata.isin(*NO_IATA))
    nulled = kept.withColumns({c: F.when(F.col(c) != F.lit(AIRLINE_NULL), F.col(c)) for c in AIRLINE_TEXT_COLUMNS})
    return nulled.select("airline_id", "name", "iata", "icao", "callsign", "country", "active")


# Arrivals -------------------------------------------------------------------

ARRIVAL_DROPPED = ["visapost", "occup", "entdepu", "insnum", "count", "entdepa", "entdepd", "matflag",
                   "dtaddto", "biryear", "admnum"]
ARRIVAL_INT_CODES = ["i94yr", "i94mon", "i94cit", "i94res", "i94mode", "i94bir", "i94visa"]
ARRIVAL_COLUMNS = ["cicid", "i94yr", "i94mon", "i94cit", "i94res", "i94port", "arrdate", "i94mode", "i94addr",
                   "depdate", "i94bir", "i94visa", "dtadfile", "gender", "airline", "fltno", "visatype"]


def clean_arrivals(raw: DataFrame) -> DataFrame:
    """Drop unused columns, make codes integers, decode day counts and require the three codes."""
    kept = filter_not_null(raw, ["i94cit", "i94port", "i94addr"])
    kept = drop_columns(kept, ARRIVAL_DROPPED)
    kept = cast_columns(kept, "int", ARRIVAL_INT_CODES)
    return kept.withColumns({
        "cicid": F.col("cicid").try_cast("bigint"),
        "dtadfile": whole_number("dtadfile", "int"),
        "arrdate": sas_date("arrdate"),
        "depdate": sas_date("depdate"),
    }).select(*ARRIVAL_COLUMNS)


def fact_arrivals(clean: DataFrame, demographics: DataFrame, airports: DataFrame,
                  countries: DataFrame) -> DataFrame:
    """Arrivals whose state, port and citizenship exist in their dimensions, with date parts."""
    kept = semi_join_all(clean, [(demographics, "i94addr", "state_code"), (airports, "i94port", "local_code"),
                                 (countries, "i94cit", "code")])
    year, month, day = split_date("arrdate")
    return kept.select(*ARRIVAL_COLUMNS, year.alias("arr_year"), month.alias("arr_month"), day.alias("arr_day"))


def fact_arrivals_airlines(facts: DataFrame, airlines: DataFrame) -> DataFrame:
    """Facts whose airline also exists among carriers with an IATA code."""
    kept = semi_join_all(facts, [(airlines, "airline", "iata")])
    return kept.select(*ARRIVAL_COLUMNS, F.col("arr_year").alias("arrival_year"),
                       F.col("arr_month").alias("arrival_month"), F.col("arr_day").alias("arrival_day"))


def arrivals_orphans(clean: DataFrame, demographics: DataFrame, airports: DataFrame,
                     countries: DataFrame) -> DataFrame:
    """State, port and citizenship codes of cleaned arrivals that no dimension carries."""
    return orphan_report(clean, [("i94addr", demographics, "state_code"), ("i94port", airports, "local_code"),
                                 ("i94cit", countries, "code")])


def decode_arrival_labels(raw: DataFrame, labels: DataFrame) -> DataFrame:
    """Readable citizenship, port, mode, state and visa labels for each arrival record."""
    decoded = decode_labels(raw.select("cicid", "i94cit", "i94port", "i94mode", "i94addr", "i94visa"), labels, [
        ("country", code_text("i94cit"), "citizenship"),
        ("port", F.col("i94port"), "port"),
        ("mode", code_text("i94mode"), "mode"),
        ("state", F.col("i94addr"), "state"),
        ("visa", code_text("i94visa"), "visa"),
    ], defaults={"state": "other"})
    return decoded.select("cicid", "citizenship", "port", "mode", "state", "visa")


# Visitor reports ------------------------------------------------------------

def visitors_by_state(facts: DataFrame, demographics: DataFrame) -> DataFrame:
    """Visitors per destination state code, with each name the code has."""
    counts = facts.groupBy(F.col("i94addr").alias("state_code")).agg(F.count(F.lit(1)).alias("visitors"))
    names = demographics.select("state_code", "state").distinct()
    return counts.join(names, "state_code").select("state_code", "state", "visitors")


def visitors_by_airline(facts: DataFrame, airlines: DataFrame) -> DataFrame:
    """Visitors per airline name; a code shared by several names credits each."""
    counts = facts.groupBy(F.col("airline").alias("iata")).agg(F.count(F.lit(1)).alias("visitors"))
    names = airlines.select("iata", "name").distinct()
    return counts.join(names, "iata").groupBy(F.col("name").alias("airline_name")).agg(
        F.sum("visitors").cast("bigint").alias("visitors"))


def visitors_by_mode(facts: DataFrame, labels: DataFrame) -> DataFrame:
    """Visitors per travel mode with the mode's label."""
    counts = facts.groupBy("i94mode").agg(F.count(F.lit(1)).alias("visitors"))
    modes = labels.where(F.col("list_name") == F.lit("mode")).groupBy(F.col("code").alias("_code")).agg(
        F.min(trimmed("label")).alias("mode_label"))
    joined = counts.join(modes, counts["i94mode"].cast("string") == modes["_code"], "left")
    return joined.select("i94mode", "mode_label", "visitors")


def state_visitors(demographics: DataFrame, by_state: DataFrame) -> DataFrame:
    """Each state row with its visitor count (0 when none)."""
    joined = demographics.join(by_state, ["state_code", "state"], "left")
    return joined.withColumn("visitors", F.coalesce(F.col("visitors"), F.lit(0)).cast("bigint"))


def visitors_correlation(demographics: DataFrame, by_state: DataFrame) -> DataFrame:
    """Per race, the sample correlation across states of population share and visitors.

    Every race has a row, also one without a state that tells its share.
    """
    states = state_visitors(demographics, by_state)
    population = F.when(F.col("total_population") != 0, F.col("total_population"))
    shares = states.select(*[(F.col(r) / population).alias(r) for r in RACES], F.col("visitors").cast("double").alias("_all"))
    paired = shares.select(*RACES, *[F.when(F.col(r).isNotNull(), F.col("_all")).alias(f"_{r}") for r in RACES])
    one = paired.agg(*[F.struct(F.lit(r).alias("race"), F.count(r).alias("states"),
                                sample_correlation(r, f"_{r}").alias("correlation")).alias(r) for r in RACES])
    return one.select(F.inline(F.array(*RACES)))


def state_visitor_rates(demographics: DataFrame, by_state: DataFrame) -> DataFrame:
    """Visitors per thousand residents of each state row."""
    states = state_visitors(demographics, by_state)
    pop = F.col("total_population")
    rate = F.when(pop.isNotNull() & (pop != 0), F.col("visitors") * 1000.0 / pop)
    return states.select("state_code", "state", "total_population", "visitors", rate.alias("per_thousand"))


def visitors_by_residence_climate(facts: DataFrame, countries: DataFrame) -> DataFrame:
    """Visitors per residence country, with the country's name and mean temperature."""
    counts = facts.groupBy("i94res").agg(F.count(F.lit(1)).alias("visitors"))
    climate = countries.groupBy("code").agg(F.min("name").alias("name"),
                                            F.avg("average_temperature").alias("average_temperature"))
    joined = counts.join(climate, counts["i94res"] == climate["code"], "left")
    return joined.select("i94res", "name", "average_temperature", "visitors")


def arrivals_by_day_port(clean: DataFrame) -> DataFrame:
    """Daily arrivals per port, distinct citizenships and arrivals by air."""
    return clean.groupBy("arrdate", "i94port").agg(
        F.count(F.lit(1)).alias("arrivals"), F.count_distinct("i94cit").alias("citizenships"),
        F.count_if(F.col("i94mode") == 1).alias("visitors_by_air"))


def _stays(raw: DataFrame) -> DataFrame:
    return raw.select("visatype", "depdate", (F.col("depdate") - F.col("arrdate")).alias("stay"))


def stay_length_by_visa(raw: DataFrame) -> DataFrame:
    """Stay lengths per visa type, counting inconsistent and missing departure dates."""
    s = F.col("stay")
    good = s >= 0
    return _stays(raw).groupBy("visatype").agg(
        F.count(F.lit(1)).alias("records"), F.count_if(good).alias("stays"), F.count_if(s < 0).alias("bad_dates"),
        F.count_if(F.col("depdate").isNull()).alias("no_departure"),
        F.avg(F.when(good, s)).alias("mean_stay"), F.max(F.when(good, s)).alias("max_stay"))


def approx_stay_quantiles(raw: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate median and 90th percentile of stay length per visa type (mergeable sketches)."""
    stays = _stays(raw).where(F.col("stay") >= 0)
    agg = stays.groupBy("visatype").agg(F.count(F.lit(1)).alias("stays"),
                                        F.percentile_approx("stay", [0.5, 0.9], accuracy).alias("q"))
    return agg.select("visatype", "stays", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"))


# Places and stays -------------------------------------------------------------

def degrees(text: str) -> Column:
    """``57.05N`` or ``10.33W`` as a number; south and west are negative."""
    number = F.regexp_extract(text, r"^\s*([0-9]+\.?[0-9]*)\s*[NSEW]\s*$", 1).try_cast("double")
    return F.when(F.col(text).rlike(r"[SW]\s*$"), -number).otherwise(number)


def airport_climate(airports_dim: DataFrame, temperatures: DataFrame) -> DataFrame:
    """Each airport with the mean temperature of the nearest place that has readings."""
    readings = temperatures.select(degrees("Latitude").alias("latitude"), degrees("Longitude").alias("longitude"),
                                   decimal_number("AverageTemperature").alias("reading")).where("reading IS NOT NULL")
    places = readings.groupBy("latitude", "longitude").agg(F.avg("reading").alias("average_temperature"))
    part = lambda i: decimal_number(F.get(F.split("coordinates", ","), F.lit(i)))
    points = airports_dim.select("ident", part(1).alias("latitude"), part(0).alias("longitude"))
    near = nearest_place(points, places, "ident").join(places, ["latitude", "longitude"])
    return airports_dim.select("ident", "local_code").join(near, "ident", "left").select(
        "ident", "local_code", "latitude", "longitude", "distance_km", "average_temperature")


def visitors_present_by_state(facts: DataFrame) -> DataFrame:
    """Arrivals, departures and visitors present in each state, for each day on which someone comes or leaves.

    Stays become changes of one day, which are added up for each state and day
    before the running total, so that sorts one row a day and never visitors.
    """
    stays = facts.where("arrdate IS NOT NULL AND (depdate IS NULL OR depdate >= arrdate)").select(
        "cicid", F.col("i94addr").alias("state_code"), "arrdate", "depdate").dropDuplicates(["cicid"])
    changes = F.array(F.struct(F.col("arrdate").alias("day"), F.lit(1).alias("arrived")), F.struct(F.col("depdate").alias("day"), F.lit(0).alias("arrived")))
    days = stays.select("state_code", F.inline(changes)).where("day IS NOT NULL").groupBy("state_code", F.to_date("day").alias("day")).agg(
        F.sum("arrived").cast("bigint").alias("arrivals"), F.sum(1 - F.col("arrived")).cast("bigint").alias("departures"))
    so_far = Window.partitionBy("state_code").orderBy("day")
    return days.withColumn("present", F.sum(F.col("arrivals") - F.col("departures")).over(so_far))
