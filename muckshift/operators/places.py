"""Find the circles on the earth's surface that hold a point.

Points on the sphere are compared in three-dimensional space, where the date
line and the poles are no special cases. Space is cut into cubes at least as
wide as the circles are; a circle is listed in the cubes it touches, at most
eight, and a point looks only into its own. Circles of very different size get
cubes of different size, each four times as wide as the last.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

EARTH_RADIUS = 6_371_000.0
#: Between two degrees of latitude.
METRES_A_DEGREE = EARTH_RADIUS * math.pi / 180
#: Width in metres of the smallest cubes, and how much wider each next size is.
SMALLEST_CUBE, CUBE_GROWTH = 500.0, 4
#: Metres added around a circle, so that rounding keeps no point on its edge out of its cubes.
MARGIN = 0.05


def _in_space(lng: Column, lat: Column) -> list[Column]:
    """The point's place in metres from the earth's centre."""
    x, y = F.radians(lng), F.radians(lat)
    return [F.cos(y) * F.cos(x) * EARTH_RADIUS, F.cos(y) * F.sin(x) * EARTH_RADIUS, F.sin(y) * EARTH_RADIUS]


def distance(lng: Column, lat: Column, other_lng: Column, other_lat: Column) -> Column:
    """Great-circle distance in metres."""
    half = F.pow(F.sin(F.radians(other_lat - lat) / 2), 2) + F.cos(F.radians(lat)) * F.cos(
        F.radians(other_lat)) * F.pow(F.sin(F.radians(other_lng - lng) / 2), 2)
    return F.asin(F.sqrt(F.least(half, F.lit(1.0)))) * (2 * EARTH_RADIUS)


def within_circles(points: DataFrame, circles: DataFrame) -> DataFrame:
    """Each row of ``points`` (lng, lat, ...) with every circle that holds it, and the distance to its centre.

    ``circles`` has (centre_lng, centre_lat, radius, ...), the radius in
    metres. Points in no circle are left out; NULL or NaN in a place or radius
    matches nothing. The sizes of cubes in use, of which there are at most
    nine, are read first. The difference in latitude alone rules many circles
    of a cube out, before the distance is worked out.
    """
    reach = F.sin(F.least(F.col("radius") / (2 * EARTH_RADIUS), F.lit(1.5707963267948966))) * (
        2 * EARTH_RADIUS) + MARGIN
    level = F.greatest(F.ceil(F.log(2 * reach / SMALLEST_CUBE) / F.log(F.lit(float(CUBE_GROWTH)))), F.lit(0))
    centre = _in_space(F.col("centre_lng"), F.col("centre_lat"))
    usable = circles.where((F.col("radius") >= 0) & ~F.isnan("radius") & ~F.isnan(centre[0] + centre[2])).withColumns(
        {"_level": level.cast("int"), "_reach": reach})
    levels = [row[0] for row in usable.select("_level").distinct().collect()]
    width = F.pow(F.lit(float(CUBE_GROWTH)), F.col("_level")) * SMALLEST_CUBE
    listed = usable
    for axis, place in zip("xyz", centre):
        listed = listed.withColumn(f"_{axis}", F.explode(F.sequence(
            F.floor((place - F.col("_reach")) / width), F.floor((place + F.col("_reach")) / width))))
    cubes = ["_level", "_x", "_y", "_z"]
    own = {f"_own_{axis}": place for axis, place in zip("xyz", _in_space(F.col("lng"), F.col("lat")))}
    # Places in space are worked out once for a point, not for each size of cubes.
    finite = (F.abs("lng") < float("inf")) & (F.abs("lat") < float("inf"))
    looking = points.where(finite).withColumns(own).withColumn(
        "_level", F.explode(F.array(*map(F.lit, levels)).cast("array<int>"))).withColumns(
        {f"_{axis}": F.floor(F.col(f"_own_{axis}") / width) for axis in "xyz"}).drop(*own)
    near = looking.join(listed.drop("_reach"), cubes).drop(*cubes).where(
        F.abs(F.col("lat") - F.col("centre_lat")) * METRES_A_DEGREE <= F.col("radius") + MARGIN)
    return near.withColumn("distance", distance(
        F.col("lng"), F.col("lat"), F.col("centre_lng"), F.col("centre_lat"))).where("distance <= radius")
