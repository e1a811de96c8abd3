"""Map-datum shift of coordinates, as native Spark expressions.

Legacy coordinates are in the national GCJ-02 datum; the new platform's maps
use the BD-09 datum. The shift is the well-known closed form below, applied
to single points, to comma lists, to polygons held as ``x,y;x,y`` text and to
several routes held as ``;``-separated lists. All of it stays inside the JVM:
``split``, ``transform``, ``zip_with`` and ``to_json``, no Python UDF.
"""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

# Constants of the GCJ-02 to BD-09 shift: k = pi * 3000 / 180, the radius and
# angle corrections 0.00002 and 0.000003, and the offsets 0.0065 and 0.006.
SHIFT_K = math.pi * 3000.0 / 180.0
RADIUS_CORRECTION = 0.00002
ANGLE_CORRECTION = 0.000003
LNG_OFFSET = 0.0065
LAT_OFFSET = 0.006


DECIMAL_TEXT = r"^\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*\z"


def _radius_angle(x: Column, y: Column) -> tuple[Column, Column]:
    r = F.sqrt(x * x + y * y) + F.lit(RADIUS_CORRECTION) * F.sin(y * F.lit(SHIFT_K))
    a = F.atan2(y, x) + F.lit(ANGLE_CORRECTION) * F.cos(x * F.lit(SHIFT_K))
    return r, a


def shift_point(x: Column, y: Column) -> tuple[Column, Column]:
    """Shifted (longitude, latitude) of the point (x, y); NULL if either is NULL.

    Both outputs are computed from the original x and y.
    """
    r, a = _radius_angle(x, y)
    return r * F.cos(a) + F.lit(LNG_OFFSET), r * F.sin(a) + F.lit(LAT_OFFSET)


def shift_pair(x: Column, y: Column) -> Column:
    """The shifted point as a two-element ``array<double>`` [lng, lat]."""
    lng, lat = shift_point(x, y)
    return F.array(lng, lat)


def parse_number(text: Column) -> Column:
    """Decimal text as a double; NULL for NULL, blank, 'null' or non-numbers."""
    # The cast alone would also take type suffixes such as '1.5d'.
    value = F.when(text.rlike(DECIMAL_TEXT), text.try_cast("double"))
    finite = ~F.isnan(value) & (F.abs(value) != F.lit(float("inf")))
    return F.when(finite, value)


def _blank_or_null_text(text: Column) -> Column:
    return text.isNull() | (text == "") | (text == "null")


def polygon_json(text: Column) -> Column:
    """``'x,y;x,y;...'`` polygon text as JSON ``[[lng,lat],...]`` of shifted points.

    Trailing ``;`` are ignored. NULL, blank or ``'null'`` text, and any point
    that is not exactly two numbers, give NULL.
    """
    points = F.split(F.regexp_replace(text, r";+\z", ""), ";")
    parsed = F.transform(points, lambda p: F.transform(F.split(p, ","), parse_number))
    ok = F.forall(parsed, lambda xy: (F.size(xy) == 2) & xy[0].isNotNull() & xy[1].isNotNull())
    shifted = F.transform(parsed, lambda xy: shift_pair(xy[0], xy[1]))
    return F.when(~_blank_or_null_text(text) & ok, F.to_json(shifted))


def _points(text: Column) -> Column:
    """The parts of a comma list; commas at its end are ignored."""
    return F.split(F.regexp_replace(text, r",+\z", ""), ",")


def _numbers(parts: Column) -> Column:
    """Decimal texts as finite doubles, NULL where a part is none."""
    read = F.transform(parts, lambda t: F.when(t.rlike(DECIMAL_TEXT), t.try_cast("double")))
    return F.transform(read, lambda v: F.when(F.abs(v) != F.lit(float("inf")), v))


def _shifted_routes(routes: Column) -> Column:
    """Routes with part lists ``x`` and ``y`` as lists of shifted points; NULL for an unreadable route.

    Each step works on the finished result of the one before: an expression
    that is named twice inside a lambda would also be computed twice.
    """
    read = F.transform(routes, lambda r: F.struct(
        _numbers(r["x"]).alias("xs"), _numbers(F.slice(r["y"], 1, F.size(r["x"]))).alias("ys")))
    polar = F.transform(read, lambda r: F.when(
        (F.size(r["xs"]) == F.size(r["ys"])) & F.forall(r["xs"], F.isnotnull) & F.forall(r["ys"], F.isnotnull),
        F.zip_with(r["xs"], r["ys"], lambda x, y: F.array(*_radius_angle(x, y)))))
    return F.transform(polar, lambda route: F.transform(route, lambda p: F.array(
        p[0] * F.cos(p[1]) + F.lit(LNG_OFFSET), p[0] * F.sin(p[1]) + F.lit(LAT_OFFSET))))


def ring_json(lngs: Column, lats: Column) -> Column:
    """Comma lists ``'x1,x2'`` and ``'y1,y2'`` as JSON ``[[x1',y1'],[x2',y2']]``.

    Latitude j pairs with longitude j; extra latitudes are ignored. Too few
    latitudes, a NULL list or a non-number give NULL.
    """
    ring = F.array(F.struct(_points(lngs).alias("x"), _points(lats).alias("y")))
    return F.when(lngs != "", F.to_json(F.get(_shifted_routes(ring), F.lit(0))))


def routes_json(lngs: Column, lats: Column) -> Column:
    """Several routes as JSON ``[[[lng,lat],...],...]`` of shifted points.

    ``;`` separates routes and ``,`` points; route i of ``lngs`` pairs with
    route i of ``lats``. Empty longitude routes are skipped together with
    their latitude route. The result is always three levels deep. NULL or
    blank ``lngs``, no route left, a non-number, or a route with fewer
    latitudes than longitudes give NULL; extra latitudes are ignored.
    """
    pairs = F.arrays_zip(F.split(lngs, ";").alias("x"), F.split(F.coalesce(lats, F.lit("")), ";").alias("y"))
    kept = F.filter(pairs, lambda r: r["x"] != "")
    shifted = _shifted_routes(F.transform(kept, lambda r: F.struct(
        _points(r["x"]).alias("x"), _points(r["y"]).alias("y"))))
    whole = F.transform(F.array(shifted), lambda routes: F.when(
        (F.size(routes) > 0) & F.forall(routes, F.isnotnull), F.to_json(routes)))
    return F.get(whole, F.lit(0))
