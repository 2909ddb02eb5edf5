"""The nearest place on the sphere, by a grid of cells that widens.

Places become points on the unit sphere, and space is cut into cubes.  A point that is
nearer than a cube's side lies in the same or a neighbouring cube, so an equi-join on
27 cubes finds it.  Places without such a neighbour try again with cubes twice as wide.
Points in space have no seam at 180 degrees and no poles.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dateledger.functions.paths import coded_path
from dateledger.operators.common import materialize

EARTH_KM = 6371.0
DECIMAL = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)$"
AXES = ("x", "y", "z")


def _degrees(text: str, limit: int) -> Column:
    value = F.when(F.col(text).rlike(DECIMAL), F.col(text).try_cast("double"))
    return F.when(value.between(-limit, limit), value)


def located(targets: DataFrame, dump: DataFrame) -> DataFrame:
    """``gid, state_code, district_code, lat, lon`` of the targets that the dump places on the map."""
    spots = dump.select(F.col("geonameid").alias("gid"), _degrees("latitude", 90).alias("lat"),
                        _degrees("longitude", 180).alias("lon"))
    return targets.join(spots.filter("lat is not null and lon is not null"), "gid").select(
        "gid", "state_code", "district_code", "lat", "lon")


def distance_km(lat: Column, lon: Column, other_lat: Column, other_lon: Column) -> Column:
    """Great-circle distance of two points given in degrees."""
    half = lambda a, b: F.pow(F.sin(F.radians(a - b) / 2), 2)
    h = half(lat, other_lat) + F.cos(F.radians(lat)) * F.cos(F.radians(other_lat)) * half(lon, other_lon)
    return 2 * EARTH_KM * F.asin(F.sqrt(F.least(h, F.lit(1.0))))


def _cells(places: DataFrame, side: float, reach: int) -> DataFrame:
    """Each place once for every cube within ``reach`` cubes of its own."""
    lat, lon = F.radians("lat"), F.radians("lon")
    point = dict(zip(AXES, (F.cos(lat) * F.cos(lon), F.cos(lat) * F.sin(lon), F.sin(lat))))
    for axis, value in point.items():
        near = F.sequence(F.lit(-reach), F.lit(reach))
        places = places.withColumn("_near", F.explode(near)).withColumn(
            axis, F.floor(value / side) + F.col("_near")).drop("_near")
    return places


def nearest_place(places: DataFrame, others: DataFrame) -> DataFrame:
    """``gid, nearest_gid, distance_km``: for each place the nearest of ``others``, the least id at equal distance.

    Both tables have ``gid, lat, lon``.  Without any others there are no rows.
    """
    # of places at one spot only the least id can be the nearest
    spots = materialize(others.groupBy("lat", "lon").agg(F.min("gid").alias("nearest_gid"))
                        .withColumnsRenamed({"lat": "_lat", "lon": "_lon"}))
    seekers = materialize(places.select("lat", "lon").distinct())
    total, found = spots.count(), []
    # about one spot per cube if they lay evenly on the sphere
    side = 2.0 ** -max(0, int(math.log2(max(total, 1)) / 2) - 1)
    while total and not seekers.isEmpty():
        homes = _cells(spots.withColumnsRenamed({"_lat": "lat", "_lon": "lon"}), side, 0).withColumnsRenamed(
            {"lat": "_lat", "lon": "_lon"})
        km = distance_km(F.col("lat"), F.col("lon"), F.col("_lat"), F.col("_lon"))
        best = (_cells(seekers, side, 1).join(homes, list(AXES)).groupBy("lat", "lon")
                .agg(F.min(F.struct(km.alias("distance_km"), "nearest_gid")).alias("best"))
                .select("lat", "lon", "best.*"))
        if side < 2:
            # what lies farther than a side may have a nearer place outside the cubes searched
            best = best.filter(F.col("distance_km") < 2 * EARTH_KM * math.asin(side / 2) * (1 - 1e-9))
        found.append(materialize(best))
        seekers = materialize(seekers.join(found[-1], ["lat", "lon"], "left_anti"))
        side *= 2
    if not found:
        return places.select("gid", F.lit(None).cast("string").alias("nearest_gid"),
                             F.lit(None).cast("double").alias("distance_km")).limit(0)
    every = found[0]
    for more in found[1:]:
        every = every.union(more)
    return places.join(every, ["lat", "lon"]).select("gid", "nearest_gid", "distance_km")


def nearest_dated(places: DataFrame, date_rows: DataFrame, store_prefix: str) -> DataFrame:
    """For every place whose district has no stored dates, the nearest one that has some.

    Returns ``gid, state_code, district_code, nearest_gid, nearest_path, distance_km``.
    """
    stored = date_rows.select("path").distinct().withColumn("dated", F.lit(True))
    marked = materialize(places.withColumn("path", coded_path(store_prefix, "state_code", "district_code"))
                         .join(stored, "path", "left"))
    dated, others = marked.filter("dated"), marked.filter("dated is null")
    near = nearest_place(others, dated)
    paths = dated.select(F.col("gid").alias("nearest_gid"), F.col("path").alias("nearest_path"))
    return (others.select("gid", "state_code", "district_code").join(near, "gid", "left")
            .join(paths, "nearest_gid", "left")
            .select("gid", "state_code", "district_code", "nearest_gid", "nearest_path", "distance_km"))
