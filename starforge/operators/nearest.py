"""Nearest matches: the closest place on the globe, and the closest value among rows with equal keys."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starforge.session import cut_lineage

EARTH_RADIUS_KM = 6371.0
#: Side of the first cells searched, as a part of the globe's radius: about 100 km.
_FIRST_CELL = 1 / 64


def great_circle_km(lat1: Column, lon1: Column, lat2: Column, lon2: Column) -> Column:
    """Distance in km along the surface of a sphere, from degrees."""
    half = lambda a, b: F.pow(F.sin(F.radians(b - a) / 2), 2)
    return 2 * EARTH_RADIUS_KM * F.asin(F.sqrt(F.least(F.lit(1.0), half(lat1, lat2) + F.cos(F.radians(lat1)) * F.cos(F.radians(lat2)) * half(lon1, lon2))))


def _cell(side: float, lat: str, lon: str) -> list[Column]:
    """The cube with this side that holds the point on the unit sphere."""
    across = F.cos(F.radians(lat))
    return [F.floor(c / side).cast("int") for c in (across * F.cos(F.radians(lon)), across * F.sin(F.radians(lon)), F.sin(F.radians(lat)))]


def nearest_place(points: DataFrame, places: DataFrame, key: str, lat: str = "latitude", lon: str = "longitude") -> DataFrame:
    """The place nearest to each point: ``key``, the place's ``lat`` and ``lon``, and ``distance_km``.

    Ties go to the smallest latitude, then longitude.  Points and places
    without coordinates are ignored, and without places no point gets a row.

    The globe is cut into cubes.  A point is compared with the places in its
    cube and those around it, which hold every place as near as a cube is
    wide; points without one go on with cubes twice as wide.  So only points
    far from all places meet many of them.
    """
    sites = cut_lineage(places.where(F.col(lat).isNotNull() & F.col(lon).isNotNull()).select(F.col(lat).alias("_lat"), F.col(lon).alias("_lon")).distinct())
    todo = points.where(F.col(key).isNotNull() & F.col(lat).isNotNull() & F.col(lon).isNotNull()).select(F.col(key).alias("_key"), F.col(lat).alias("_y"), F.col(lon).alias("_x"))
    distance = great_circle_km(F.col("_y"), F.col("_x"), F.col("_lat"), F.col("_lon"))
    found, side = None, _FIRST_CELL
    while True:
        around = [F.explode(F.array(*[c + F.lit(step) for step in (-1, 0, 1)])) for c in _cell(side, "_y", "_x")]
        near = todo
        for name, cells in zip(("_a", "_b", "_c"), around, strict=True):
            near = near.withColumn(name, cells)
        held = sites.select("_lat", "_lon", *[c.alias(n) for c, n in zip(_cell(side, "_lat", "_lon"), ("_a", "_b", "_c"), strict=True)])
        best = near.join(held, ["_a", "_b", "_c"]).groupBy("_key").agg(F.min(F.struct(distance.alias("km"), "_lat", "_lon")).alias("best"))
        # Straight through the globe, this far apart is as wide as a cube.
        sure = best.where(2 * F.sin(F.col("best.km") / (2 * EARTH_RADIUS_KM)) <= side) if side < 2 else best
        sure = cut_lineage(sure)
        found = sure if found is None else found.unionByName(sure)
        todo = todo.join(sure, "_key", "left_anti")
        if side >= 2 or todo.isEmpty():
            return found.select(F.col("_key").alias(key), F.col("best._lat").alias(lat), F.col("best._lon").alias(lon), F.col("best.km").alias("distance_km"))
        side *= 2


def nearest_value(left: DataFrame, right: DataFrame, keys: Sequence[str], value: str, take: str, width: float) -> DataFrame:
    """Add to each ``left`` row the ``right`` row with equal ``keys`` whose ``value`` is closest.

    Returns the ``left`` columns, ``take`` of that row and ``off``, how far its
    value is away.  Ties go to the smallest ``take``.  Rows with a null key or
    value, and ``left`` rows without a match, are left out.

    Values are dealt to steps of ``width``.  Only rows of one step are sorted
    together; beyond it, a row looks at the nearest steps that hold something.
    So a very common key is many small groups.
    """
    usable = lambda df: df.where(" AND ".join(f"`{c}` IS NOT NULL" for c in [*keys, value]))
    options = usable(right).groupBy(*keys, value).agg(F.min(take).alias("_take"))
    option = F.struct(F.col(value).alias("at"), F.col("_take").alias("take"))
    step = F.floor(F.col(value) / width)
    asked = usable(left).select(*keys, value, step.alias("_step"), F.struct(*left.columns).alias("_row"), F.lit(None).cast(
        options.select(option.alias("o")).schema["o"].dataType).alias("_option"))
    offered = options.select(*keys, value, step.alias("_step"), F.lit(None).cast(asked.schema["_row"].dataType).alias("_row"), option.alias("_option"))
    rows = asked.unionByName(offered)

    def last_seen(column: str, window) -> Column:
        return F.last(column, ignorenulls=True).over(window)

    within = Window.partitionBy(*keys, "_step")
    so_far = (Window.unboundedPreceding, 0)
    rows = rows.withColumns({"_below": last_seen("_option", within.orderBy(value, F.col("_option").isNull()).rowsBetween(*so_far)),
                             "_above": last_seen("_option", within.orderBy(F.desc(value), F.col("_option").isNull()).rowsBetween(*so_far))})
    steps = rows.groupBy(*keys, "_step").agg(F.min("_option").alias("_low"), F.max("_option").alias("_high"))
    others, earlier = Window.partitionBy(*keys), (Window.unboundedPreceding, -1)
    steps = steps.select(*keys, "_step", last_seen("_high", others.orderBy("_step").rowsBetween(*earlier)).alias("_before"),
                         last_seen("_low", others.orderBy(F.desc("_step")).rowsBetween(*earlier)).alias("_after"))
    near = F.filter(F.array("_below", "_above", "_before", "_after"), lambda o: o.isNotNull())
    best = F.array_min(F.transform(near, lambda o: F.struct(F.abs(o["at"] - F.col(value)).alias("off"), o["take"].alias("take"))))
    joined = rows.where("_row IS NOT NULL").join(steps, [*keys, "_step"]).select("_row", best.alias("_best")).where("_best IS NOT NULL")
    return joined.select("_row.*", F.col("_best.take").alias(take), F.col("_best.off").alias("off"))
