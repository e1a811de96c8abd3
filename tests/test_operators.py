"""Operators on small rows built here, including odd ones (NULLs, blanks,
ties, repeated keys, cycles)."""

from __future__ import annotations

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from muckshift.functions import codes, dates, digest, geo, text
from muckshift.operators.flags import expire_cards
from muckshift.operators.hierarchy import ancestor_paths
from muckshift.operators.intervals import uncovered
from muckshift.operators.joins import lookup_first, not_referenced_by, set_where_exists
from muckshift.operators.keys import assign_keys, extend_keys
from muckshift.operators.latest import latest_per_key
from muckshift.operators.loads import read_target, replace_part, write_target
from muckshift.operators.upsert import apply_defaults, refresh_tenant, upsert, upsert_table


def test_latest_per_key_rules(spark):
    rows = [("a", None, 1), ("a", "", 2), ("a", "2020-01-01 09:00:00", 3),
            ("a", "2020-01-01 10:00:00.7", 4), ("b", "", 5), ("b", None, 6),
            ("c", "2020-01-01 10:00:00", 7), ("c", "2020-01-01 10:00:00", 8),
            (None, "2020-01-01 10:00:00", 9)]
    df = spark.createDataFrame(rows, "k string, t string, id int")
    out = latest_per_key(df, ["k"], [dates.parse_timestamp(F.col("t")), F.col("id")],
                         count_as="n").collect()
    got = {r.k: (r.id, r.n) for r in out}
    assert got["a"] == (4, 4)
    assert got["b"][1] == 2 and got["b"][0] in (5, 6)
    assert got["c"] == (8, 2)
    assert got[None] == (9, 1)


def test_upsert_replaces_whole_rows_with_defaults(spark):
    target = spark.createDataFrame([(1, "x", 5), (2, "y", 6)], "k int, v string, w int")
    updates = spark.createDataFrame([(1, None, None), (3, "z", None)], "k int, v string, w int")
    merged = upsert(target, updates, ["k"], defaults={"v": "d", "w": 0})
    assert sorted(merged.collect()) == [(1, "d", 0), (2, "y", 6), (3, "z", 0)]
    again = upsert(merged, updates, ["k"], defaults={"v": "d", "w": 0})
    assert sorted(again.collect()) == sorted(merged.collect())


def test_upsert_last_update_wins(spark):
    target = spark.createDataFrame([(1, "old")], "k int, v string")
    updates = spark.createDataFrame([(1, "first", 1), (1, "second", 2)], "k int, v string, seq int")
    merged = upsert(target, updates, ["k"], order=[F.col("seq")])
    assert merged.select("k", "v").collect() == [(1, "second")]


def test_upsert_table_writes_new_location(spark, scratch):
    spark.createDataFrame([(1, "a")], "k int, v string").write.parquet(f"{scratch}/t")
    updates = spark.createDataFrame([(1, "b")], "k int, v string")
    with pytest.raises(ValueError):
        upsert_table(spark, f"{scratch}/t", updates, ["k"], f"{scratch}/t")
    out = upsert_table(spark, f"{scratch}/t", updates, ["k"], f"{scratch}/u")
    assert out.collect() == [(1, "b")]
    assert spark.read.parquet(f"{scratch}/t").collect() == [(1, "a")]


def test_apply_defaults_keeps_blank(spark):
    df = spark.createDataFrame([("",), (None,)], "v string")
    assert [r.v for r in apply_defaults(df, {"v": "d"}).collect()] == ["", "d"]


def test_refresh_tenant_keeps_other_tenants(spark, scratch):
    target = spark.createDataFrame([(1, 1), (2, 2), (3, None), (4, 2)], "id int, dept_id int")
    empty = spark.createDataFrame([], "id int, dept_id int")
    assert sorted(r.id for r in refresh_tenant(target, empty, "dept_id", 2).collect()) == [1, 3]
    write_target(spark, f"{scratch}/t", target, "dept_id")
    fresh = spark.createDataFrame([(9, 2)], "id int, dept_id int")
    once = replace_part(spark, f"{scratch}/t", fresh, "dept_id", 2).collect()
    twice = replace_part(spark, f"{scratch}/t", fresh, "dept_id", 2).collect()
    assert sorted(once) == sorted(twice)
    assert sorted((r.id, r.dept_id) for r in twice) == [(1, 1), (3, None), (9, 2)]
    cleared = replace_part(spark, f"{scratch}/t", empty, "dept_id", 2)
    assert sorted(r.id for r in cleared.collect()) == [1, 3]


def test_load_that_stops_halfway_changes_nothing(spark, scratch):
    rows = spark.createDataFrame([(1, 1), (2, 2)], "id int, tenant int")
    write_target(spark, f"{scratch}/t", rows, "tenant")
    # The last row cannot be read as a number, so the load fails after others are written.
    bad = spark.createDataFrame([("5",), ("x",)], "v string").repartition(2, "v").selectExpr("int(v) as id", "2 as tenant")
    with pytest.raises(Exception, match="CAST_INVALID_INPUT"):
        replace_part(spark, f"{scratch}/t", bad, "tenant", 2)
    assert sorted(map(tuple, read_target(spark, f"{scratch}/t", "tenant").collect())) == [(1, 1), (2, 2)]


def test_days_outside_all_periods(spark):
    order = random.Random(3)
    points = [(order.choice((1, 2, None)), order.randint(1, 60), i) for i in range(200)]
    periods = [(order.choice((1, 2, 3, None)), order.randint(1, 55), None) for _ in range(12)]
    periods = [(k, a, order.choice((None, a, a + 3, a + 9, a - 2))) for k, a, _ in periods] + [(1, None, 9)]
    got = uncovered(spark.createDataFrame(points + points[:5], "k int, day int, a int"),
                    spark.createDataFrame(periods + periods[:3], "k int, a int, b int"), "k", "day", "a", "b").collect()
    free = [p for p in points + points[:5] if not any(
        k is not None and k == p[0] and None not in (a, b) and a <= p[1] <= b for k, a, b in periods)]
    assert sorted(map(str, map(tuple, got))) == sorted(map(str, free))
    assert 0 < len(free) < len(points)


def test_extended_keys_never_change(spark):
    known = spark.createDataFrame([("b", 3), ("gone", 7)], "name string, id long")
    names = spark.createDataFrame([("c",), ("a",), ("b",), ("a",), ("B",), (None,)], "name string")
    once = extend_keys(known, names, "name", "id")
    assert {tuple(r) for r in once.collect()} == {("b", 3), ("gone", 7), ("B", 8), ("a", 9), ("c", 10)}
    assert sorted(extend_keys(once, names, "name", "id").collect()) == sorted(once.collect())
    first = extend_keys(known.limit(0), names, "name", "id")
    assert {tuple(r) for r in first.collect()} == {("B", 1), ("a", 2), ("b", 3), ("c", 4)}


@pytest.mark.parametrize("partitions", [1, 3, 8])
def test_assign_keys_independent_of_partitioning(spark, partitions):
    ids = [f"s{n:03d}" for n in range(57)] + ["", "A", "z"]
    df = spark.createDataFrame([(i,) for i in ids], "id string").repartition(partitions)
    got = {r.id: r.key for r in assign_keys(df, "id", "key", 1000, partitions=partitions).collect()}
    want = {i: 1001 + n for n, i in enumerate(sorted(ids, key=lambda s: s.encode()))}
    assert got == want


def test_assign_keys_dense_with_repeated_and_hot_values(spark):
    # One value holds a third of the rows; others repeat twice.
    ids = ["hot"] * 40 + [f"k{n:02d}" for n in range(40)] * 2
    df = spark.createDataFrame([(i,) for i in ids], "id string").repartition(5)
    rows = assign_keys(df, "id", "key", 0, partitions=4).collect()
    keys = sorted(r.key for r in rows)
    assert keys == list(range(1, len(ids) + 1))
    by_key = [r.id for r in sorted(rows, key=lambda r: r.key)]
    assert by_key == sorted(ids, key=lambda s: s.encode())


def test_ancestor_paths_with_cycle_and_foreign_parent(spark):
    rows = [("1", None), ("2", "1"), ("3", "2"), ("4", "0"), ("5", ""), ("6", "7"), ("7", "6"),
            ("8", "6")]
    units = spark.createDataFrame(rows, "id string, parentid string")
    got = {r.id: (r.path, r.depth) for r in ancestor_paths(units).collect()}
    assert got["3"] == ("/1/2/3/", 3)
    assert got["4"] == ("/0/4/", 1)
    assert got["5"] == ("/5/", 1)
    assert got["6"] == (None, None) and got["7"] == (None, None) and got["8"] == (None, None)


def test_lookup_first_counts_and_never_fans_out(spark):
    facts = spark.createDataFrame([(1, "A"), (2, "B"), (3, None), (4, "")], "id int, name string")
    dim = spark.createDataFrame([("c2", "A"), ("c1", "A"), ("c3", ""), ("c4", None)],
                                "cid string, name string")
    out = lookup_first(facts, "name", dim, "name", "cid", "match", count_as="n")
    assert sorted(out.select("id", "match", "n").collect()) == [
        (1, "c1", 2), (2, None, 0), (3, None, 0), (4, "c3", 1)]


def test_not_referenced_ignores_null_references(spark):
    sites = spark.createDataFrame([("a",), ("b",)], "id string")
    refs = spark.createDataFrame([("a",), (None,)], "site string")
    assert [r.id for r in not_referenced_by(sites, "id", refs, "site").collect()] == ["b"]


def test_set_where_exists(spark):
    sites = spark.createDataFrame([("a", "0"), ("b", "0"), ("c", "x")], "id string, flag string")
    hits = spark.createDataFrame([("a", 5), ("a", 5), ("b", 4), (None, 5)], "id string, state int")
    out = set_where_exists(sites, "id", hits, "id", "flag", "1", F.col("state") == 5)
    assert sorted(out.collect()) == [("a", "1"), ("b", "0"), ("c", "x")]


def test_expire_cards(spark):
    snapshot = spark.createDataFrame([(1, 1), (2, 1), (3, 1), (4, 2), (5, 1)], "v long, flag int")
    cards = spark.createDataFrame([(1, 1), (2, 0), (2, 1), (4, 1), (5, None), (None, 1)],
                                  "cid long, state int")
    out = {r.v: r.flag for r in expire_cards(snapshot, "v", "flag", cards).collect()}
    assert out == {1: 0, 2: 1, 3: 1, 4: 2, 5: 0}


def test_recode_rules(spark):
    df = spark.createDataFrame([(1,), (2,), (7,), (None,)], "x int")
    out = df.select(codes.recode(F.col("x"), {1: 10, 2: 20}, other=codes.PASS).alias("r"))
    assert [r.r for r in out.collect()] == [10, 20, 7, None]
    strict = df.select(codes.recode(F.col("x"), {1: 10}, other=codes.FAIL).alias("r"))
    with pytest.raises(Exception):
        strict.collect()


def test_text_rules(spark):
    # Made-up values covering the separator, escaping and code-list edge cases.
    df = spark.createDataFrame(
        [("a</br>b</br>", "5,10", "车队长兼司机", "a", ""),
         ("", "5,99,6", "guest", "", "b"),
         ("</br>", "5,", None, "", ""),
         ('a"b', "x", "执法人员司机", "a", None),
         (None, None, "", None, "b")],
        "line string, codes string, role string, a string, b string")
    out = df.select(text.lines_json(F.col("line")).alias("j"),
                    text.recode_code_list(F.col("codes")).alias("c"),
                    text.classify_keywords(F.col("role")).alias("r"),
                    text.pick_exclusive(F.col("a"), F.col("b")).alias("p")).collect()
    assert [r.j for r in out] == ['["a","b"]', '[""]', None, '["a\\"b"]', None]
    assert [r.c for r in out] == ["1,6", "1,,2", "1", None, None]
    assert [r.r for r in out] == [8, 0, None, 3, 0]
    assert [r.p for r in out] == ["a", "b", "", None, None]


def test_paths_and_regions(spark):
    df = spark.createDataFrame([("7", "3", "410105"), ("7", "", ""), ("7", "0", None)],
                               "id string, parent string, area string")
    out = df.select(text.one_level_path(F.col("id"), F.col("parent")).alias("p"),
                    text.province_code(F.col("area")).alias("pr"),
                    text.city_code(F.col("area")).alias("ci")).collect()
    assert [r.p for r in out] == ["/3/7/", "/7/", "/0/7/"]
    assert [(r.pr, r.ci) for r in out] == [("410000", "410100"), ("0000", "00"), (None, None)]


def test_dates_are_zone_free(spark):
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        df = spark.createDataFrame(
            [("2020-03-08 02:30:00", "2020-1-2 03:04:05", "2016.03.01"),
             ("", "2016.03.01", "2016-02-29"),
             ("2019-09-30 09:18:13.0", "0000-00-00 00:00:00", "2016-03-01 00:00:00")],
            "ts string, d string, start string")
        out = df.select(dates.parse_timestamp(F.col("ts")).alias("ts"),
                        dates.parse_date(F.col("d")).alias("d"),
                        dates.shift_years(F.col("start"), F.lit(6)).alias("end")).collect()
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert [r.ts for r in out] == [dt.datetime(2020, 3, 8, 2, 30), None, dt.datetime(2019, 9, 30, 9, 18, 13)]
    assert [r.d for r in out] == [dt.date(2020, 1, 2), None, None]
    assert [r.end for r in out] == [dt.date(2022, 3, 1), None, dt.date(2022, 3, 1)]


def test_digest_example(spark):
    # A made-up digest and salt.
    df = spark.createDataFrame([("00000000111111112222222233333333", "abc123"), (None, "abc123"),
                                ("short", "abc123")], "pwd string, salt string")
    out = df.select(digest.reorder_digest(F.col("pwd")).alias("r"),
                    digest.salted_password(F.col("pwd"), F.col("salt")).alias("p")).collect()
    assert out[0].r == "22222222000000001111111133333333"
    assert out[0].p == "38a12cec5ea9906e4b8ed6646d16deac"
    assert out[1] == (None, None) and out[2] == (None, None)


def test_geo_examples(spark):
    df = spark.createDataFrame(
        [("113.625", "34.7466", "113.625,34.7466;113.7,34.8;", "113.625;;113.7", "34.7466;;34.8"),
         ("0", "0", "", "113.625", "34.7466"),
         ("null", "34.8", "null", "", "1"),
         ("113.7", None, "1,2,3", "113.6,113.7", "34.7")],
        "x string, y string, poly string, lngs string, lats string")
    x, y = geo.parse_number(F.col("x")), geo.parse_number(F.col("y"))
    lng, lat = geo.shift_point(x, y)
    out = df.select(lng.alias("lng"), lat.alias("lat"), geo.polygon_json(F.col("poly")).alias("p"),
                    geo.routes_json(F.col("lngs"), F.col("lats")).alias("r")).collect()
    assert round(out[0].lng, 9) == 113.631419812 and round(out[0].lat, 9) == 34.752839054
    assert (round(out[1].lng, 9), round(out[1].lat, 9)) == (0.0065, 0.006)
    assert out[2].lng is None and out[3].lat is None
    assert out[0].p.startswith("[[113.631419812") and out[1].p is None and out[3].p is None
    assert out[0].r.startswith("[[[113.631419812") and "],[[113.7066043" in out[0].r
    assert out[1].r.startswith("[[[") and out[2].r is None and out[3].r is None


def test_ancestor_paths_of_a_long_chain(spark):
    rows = [(str(i), str(i - 1) if i else None) for i in range(40)]
    got = {r.id: (r.path, r.depth) for r in ancestor_paths(spark.createDataFrame(rows, "id string, parentid string")).collect()}
    assert got["39"] == ("/" + "/".join(map(str, range(40))) + "/", 40)


def test_text_rules_do_not_overlook_a_line_end(spark):
    from muckshift.functions import geo, text

    row = spark.range(1).select(
        text.decimal_int(F.lit("12\n")).alias("number"), text.recode_code_list(F.lit("5,10,\n")).alias("codes"),
        text.lines_json(F.lit("a</br>b</br>\n")).alias("lines"),
        dates.parse_timestamp(F.lit("2020-01-01 10:00:00\n")).alias("time"),
        geo.parse_number(F.lit("113.6d")).alias("suffix"), geo.parse_number(F.lit("-1.5e2")).alias("plain")).first()
    assert row.asDict() == {"number": None, "codes": None, "lines": '["a","b","\\n"]', "time": None,
                            "suffix": None, "plain": -150.0}
