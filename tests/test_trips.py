"""Trips between sites and the search for circles around points, on places made up for the tests."""

from __future__ import annotations

import math
import random
from datetime import datetime, timedelta

from muckshift.operators.places import within_circles
from muckshift.plans import trips


def metres(a, b):
    (x, y), (u, v) = [[math.radians(n) for n in p] for p in (a, b)]
    half = math.sin((v - y) / 2) ** 2 + math.cos(y) * math.cos(v) * math.sin((u - x) / 2) ** 2
    return 2 * 6_371_000 * math.asin(math.sqrt(min(1, half)))


def test_circles_around_points(spark):
    order = random.Random(3)
    near = [(180, 10), (-180, 10), (0, 90), (0, -90), (113.5, 34.7)]
    def spot():
        x, y = order.choice(near)
        return x + order.uniform(-0.05, 0.05), max(-90, min(90, y + order.uniform(-0.05, 0.05)))

    points = [(i, *spot()) for i in range(300)] + [(900, None, 1.0), (901, math.nan, 1.0)]
    circles = [(i, *spot(), order.choice([0, 20, 300, 3000, 90_000, 9e6, 3e7])) for i in range(60)] + [
        (900, 113.5, 34.7, None), (901, 113.5, 34.7, math.nan), (902, math.nan, 1.0, 9e7), (903, 113.5, 34.7, -1.0)]
    made = [spark.createDataFrame([tuple(float(v) if i and v is not None else v for i, v in enumerate(row))
                                   for row in rows], schema) for rows, schema in (
        (points, "point long, lng double, lat double"),
        (circles, "circle long, centre_lng double, centre_lat double, radius double"))]
    got = [(r.point, r.circle) for r in within_circles(*made).collect()]
    wanted = {(p[0], c[0]) for p in points[:300] for c in circles[:60] if metres(p[1:], c[1:3]) <= c[3]}
    assert len(got) == len(set(got)) and set(got) == wanted
    assert within_circles(made[0], made[1].limit(0)).count() == 0
    found = within_circles(*made)
    assert found.columns == ["point", "lng", "lat", "circle", "centre_lng", "centre_lat", "radius", "distance"]
    join = next(line for line in found._jdf.queryExecution().executedPlan().toString().splitlines() if "Join [" in line)
    assert 0 < join.index("abs((lat") < join.index("ASIN")


def test_one_place_for_each_vehicle_and_time(spark):
    noon, later = datetime(2024, 1, 1, 12), datetime(2024, 3, 1)
    reports = [("a", 2.0, 1.0, noon, noon), ("a", 2.0, 1.0, noon, later - timedelta(days=40)), ("b", 1.0, 9.0, noon, noon),
               ("b", 1.0, 8.0, noon, noon), ("b", None, 0.0, noon, noon), ("b", 0.0, None, noon, noon),
               ("b", 0.0, 0.0, noon, later), ("c", math.nan, 1.0, noon, noon), (None, 0.0, 0.0, noon, noon)]
    links = [(1, "a"), (1, "a"), (1, "b"), (2, "a"), (3, "c"), (None, "a"), (4, None), (5, "d")]
    places = trips.vehicle_places(
        spark.createDataFrame(reports, "devid string, lng double, lat double, time timestamp_ntz, recvtime timestamp_ntz"),
        spark.createDataFrame(links, "cid long, devid string"))
    got = {(r.cid, r.time): (r.lng, r.lat) for r in places.collect()}
    assert math.isnan(got.pop((3, noon))[0]) and got == {(1, noon): (1.0, 8.0), (2, noon): (2.0, 1.0)}
    assert places.count() == 3 and places.columns == ["cid", "time", "lng", "lat"]
    plan = places._jdf.queryExecution().executedPlan().toString()
    assert plan.partition("Initial Plan")[2].count(" Sort [cid") == 1


def test_nearest_of_many_sites_is_found_without_sorting_all_matches(spark):
    order = random.Random(6)
    def spot():
        return 113.5 + order.uniform(-0.002, 0.002), 34.7 + order.uniform(-0.002, 0.002)

    begin = datetime(2024, 1, 1)
    places = [(i % 3, begin + timedelta(minutes=i), *spot()) for i in range(60)]
    sites = [(f"s{i:03}", *spot(), order.choice([5.0, 60.0, 900.0])) for i in range(80)]
    build, disposal = sites[:50], sites[50:] + [(f"r{i}", *sites[i][1:]) for i in range(20)]
    build += [(f"t{i}", *sites[i][1:]) for i in range(20)]
    tables = [spark.createDataFrame(rows, "id string, longitude double, latitude double, radius double")
              for rows in (build, disposal)]
    visits = trips.site_visits(spark.createDataFrame(
        places, "cid long, time timestamp_ntz, lng double, lat double"), *tables)
    wanted = []
    for cid, time, *place in places:
        near = [(metres(place, s[1:3]), kind, s[0]) for kind, rows in ((False, build), (True, disposal)) for s in rows
                if metres(place, s[1:3]) <= s[3]]
        wanted += [(cid, time, *min(near)[1:])] if near else []
    assert sorted(map(tuple, visits.collect())) == sorted(wanted)
    assert "SortAggregate" not in visits._jdf.queryExecution().executedPlan().toString()


def test_trips_follow_visits_within_and_across_days(spark):
    order = random.Random(4)
    begin = datetime(2024, 1, 1)
    times = sorted({(cid, begin + timedelta(hours=order.randrange(24 * 20))) for cid in (1, 2) for _ in range(150)})
    visits = [(cid, time, order.random() < 0.5, f"s{order.randrange(9)}") for cid, time in times]
    table = spark.createDataFrame(visits, "cid long, time timestamp_ntz, is_disposal boolean, site_id string")
    wanted = [(a[0], a[1], a[3], b[1], b[3]) for a, b in zip(visits, visits[1:])
              if a[0] == b[0] and not a[2] and b[2]]
    assert sorted(map(tuple, trips.trips_between(table).collect())) == wanted
    plan = trips.trips_between(table)._jdf.queryExecution().executedPlan().toString()
    assert "Union" not in plan and plan.count("Exchange hashpartitioning") == 2
