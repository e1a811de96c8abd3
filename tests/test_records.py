"""Secondary targets on small rows built here (the legacy tables they read
are not among the given tables)."""

from __future__ import annotations

from datetime import date, datetime

import pytest
from pyspark.sql import functions as F

from muckshift.plans import records

USERS = [("u1", 1, 2), ("u2", 2, 2), ("other", 3, 5)]


@pytest.fixture()
def users(spark):
    return spark.createDataFrame(USERS, "username string, id bigint, dept_id int")


def test_roles_classified_and_admin_seeded(spark):
    groups = spark.createDataFrame(
        [(10, "运输单位组管理", "d", "2020-01-01 00:00:00", None), (11, "guest", None, "", None),
         (999, "guest", None, "", None)],
        "group_id int, name string, group_desc string, add_date string, modify_date string")
    roles = sorted((r.id, r.auth_type, r.sys_dept_id) for r in records.build_roles(groups).collect())
    assert roles == [(10, 5, 2), (11, 0, 2), (999, 1, 2)]


def test_role_links_and_grants(spark, users):
    memberships = spark.createDataFrame([("u1", 7), ("other", 8), ("ghost", 9)],
                                        "user_id string, manager_group_id int")
    links = records.build_role_links(memberships, users).collect()
    assert [(r.sys_user_id, r.sys_role_id) for r in links] == [(1, 7)]
    grants = spark.createDataFrame([(999, 1), (5, 2)], "sys_role_id int, sys_user_menu_id int")
    menus = spark.createDataFrame([(1, "1"), (2, "2"), (3, "3"), (4, None), (5, "0")],
                                  "id int, auth_type string")
    out = sorted(map(tuple, records.rebuild_grants(grants, menus).collect()))
    assert out == [(5, 2), (999, 1), (999, 5)]


def test_geofences_and_rules(spark, users):
    zones = spark.createDataFrame(
        [("z1", "c", "a1", "113.625,113.7", "34.7466,34.8", 5.0, "u1", "2020-01-01 00:00:00"),
         ("z2", None, "a2", "113.625", "", 1.0, "u2", None),
         ("z3", None, "a3", "1", "1", 1.0, "other", None)],
        "reservename string, rangedesc string, enclosureid string, lng string, lat string, "
        "rad double, operator string, add_datetime string")
    fences = records.build_geofences(zones, users, start=100)
    got = {r.name: (r.id, r.coords) for r in fences.collect()}
    assert set(got) == {"z1", "z2"}
    assert sorted(v[0] for v in got.values()) == [101, 102]
    assert got["z1"][1].startswith("[[113.631419812") and got["z2"][1] is None
    rules = records.build_fence_rules(fences).collect()
    assert {(r.alarm_date, r.state) for r in rules} == {(2, 0)}


def test_discharge_and_transport_approvals(spark, users):
    sites = spark.createDataFrame([("s1", 410001001, 4, "a", ""), ("s2", None, 2, "a", "b")],
                                  "build_site_id string, department_id int, build_site_type int, "
                                  "construction_enterprise_id string, build_enterprise_id string")
    permits = spark.createDataFrame(
        [("p1", "s1", 0, "u1"), ("p2", "s2", 1, None), ("p3", "s3", 7, "u2")],
        "id string, buildingsiteid string, state int, djuserid string")
    for c in ("startdate", "enddate", "addtime", "cancel_datetime"):
        permits = permits.withColumn(c, F.lit(None).cast("string"))
    out = {r.id: r for r in records.build_discharge_approvals(permits, sites, users).collect()}
    assert (out["p1"].state, out["p2"].state, out["p3"].state) == (3, 5, None)
    assert out["p1"].apply_enterprise_id == "a" and out["p2"].apply_enterprise_id is None
    assert out["p1"].issue_user == 1 and out["p1"].area_id == "410100"
    with pytest.raises(Exception):
        records.build_discharge_approvals(permits, sites, users, strict=True).collect()


def test_disposal_approval_states_and_right_join(spark, users):
    apps = spark.createDataFrame([("a1", 2), ("a2", 2), ("a3", 9)], "id string, state int")
    for c in ("jgunitid", "applyuserid", "approvalaccount", "publicaccount", "applydate",
              "addtime", "publictime"):
        apps = apps.withColumn(c, F.lit(None).cast("string"))
    permits = spark.createDataFrame([("p1", "a1", 0), ("p2", "a2", 1), (None, None, 1), ("p4", "a3", None)],
                                    "id string, applyid string, state int")
    for c in ("disposalsiteid", "lssuingdate", "startdate", "enddate", "cancel_datetime",
              "issuingunit", "djuserid"):
        permits = permits.withColumn(c, F.lit(None).cast("string"))
    out = records.build_disposal_approvals(apps, permits, users, new_id=F.lit("generated")).collect()
    got = sorted((r.id, r.state) for r in out)
    assert got == [("generated", None), ("p1", 10), ("p2", 5), ("p4", None)]
    assert {r.area_id for r in out} == {"410100"}


def test_transport_cards_band(spark, users):
    units = spark.createDataFrame([("410001",), ("410002",), ("410001016",), ("410001003",), ("x",)],
                                  "id string")
    cards = spark.createDataFrame([(1, "410001", None), (2, "410002", 0), (3, "410001016", 1),
                                   (4, "410001003", 1), (5, "missing", 0)],
                                  "cid bigint, issuingunit string, state int")
    for c in ("ysqyid", "lssuingdate", "startdate", "enddate", "cancel_datetime", "djuserid"):
        cards = cards.withColumn(c, F.lit(None).cast("string"))
    cards = cards.withColumn("addtime", F.lit("2020-1-2 03:04:05"))
    out = {r.vehicle_id: r for r in records.build_transport_cards(cards, units, users).collect()}
    assert sorted(out) == [1, 4]
    assert (out[1].state, out[4].state) == (0, 3)
    assert str(out[1].create_time) == "2020-01-02"


def test_fees_bulletins_notices_dispatches(spark, users):
    vehicles = spark.createDataFrame([(1, "豫A1"), (2, ""), (3, None)], "cid bigint, no string")
    fees = spark.createDataFrame([("f1", 1), ("f2", 2), ("f3", 3), ("f4", 9)], "id string, cid bigint")
    fees = fees.withColumn("payment_time", F.lit(None).cast("string")).withColumn(
        "service_fee", F.lit(1.0))
    assert [r.id for r in records.build_service_fees(fees, vehicles).collect()] == ["f1"]
    bulletins = spark.createDataFrame([("b1", 83, "u1"), ("b2", 99, "u2"), ("b3", 84, "other")],
                                      "id string, infotype int, publicaccount string")
    bulletins = bulletins.withColumn("title", F.lit("t")).withColumn("content", F.lit("c"))
    got = sorted((r.id, r.info_type) for r in records.build_bulletins(bulletins, users).collect())
    assert got == [("b1", 1), ("b2", -1)]
    dispatches = spark.createDataFrame([("o1", 2), ("o2", 2), ("o3", None), ("o4", 0)],
                                       "sendcarid string, state int")
    for c in ("qyhyid", "startdate", "enddate", "ordertime"):
        dispatches = dispatches.withColumn(c, F.lit(None).cast("string"))
    dispatches = dispatches.withColumn("cid", F.lit(1).cast("bigint"))
    signs = spark.createDataFrame([("o1", 1, None), ("o3", 2, None)],
                                  "sendcarid string, state int, endtime string")
    got = sorted((r.order_car_id, r.state) for r in records.build_truck_dispatches(dispatches, signs).collect())
    assert got == [("o1", 4), ("o2", 3), ("o3", None), ("o4", 0)]


def test_site_external_ids_latest(spark):
    sites = spark.createDataFrame([("s1", "p1", "410105"), ("s2", None, "410106")],
                                  "id string, prj_id string, departmentid string")
    registry = spark.createDataFrame([("p1", "E1", "2020-01-01 00:00:00"), ("p1", "E2", "2021-01-01 00:00:00")],
                                     "prj_id string, bsiteno string, create_time string")
    registry = registry.withColumn("create_time", F.col("create_time").cast("timestamp_ntz"))
    departments = spark.createDataFrame([("410001001", "410105"), ("410002", "410105")],
                                        "id string, area_id string")
    out = {r.site_id: r for r in records.build_site_external_ids(sites, registry, departments).collect()}
    assert out["s1"].external_site_id == "E2" and out["s1"].department_id == 410001001
    assert out["s2"].external_site_id is None and out["s2"].department_id is None


def test_card_applications_and_states(spark, users):
    apps = spark.createDataFrame([("A1", 0, "s1"), ("A2", 2, None), ("A3", 3, None)],
                                 "id string, state int, buildingsiteid string")
    for c in ("applyuserid", "drivingline", "lng", "lat", "begindate", "applytime", "transportunitid", "builderid",
              "constructionid", "transid", "disposaltype", "disposalsiteid", "disposalunitid", "garbagetype",
              "transportnum", "disposalconid", "taskplan", "greenpact", "url"):
        apps = apps.withColumn(c, F.lit(None).cast("string"))
    sites = spark.createDataFrame([("s1", 7)], "build_site_id string, department_id int")
    cards = spark.createDataFrame([("A1", 1, None), ("A1", 0, 1)],
                                  "apply_id string, is_invol int, vehicle_type_id int")  # the card of a known type counts
    out = {r.id: r for r in records.build_card_applications(apps, cards, sites, users).collect()}
    assert sorted(out) == ["A1", "A2"]
    assert (out["A1"].is_invol, out["A1"].vehicle_type_id, out["A1"].department_id) == (0, 1, 7)
    assert (out["A2"].is_invol, out["A2"].vehicle_type_id) == (None, 0)
    details = spark.createDataFrame([("A1", 1, 0), ("A1", 2, 1), ("A1", 3, 0), ("A1", None, 0), ("A3", 1, 0), ("A1", 1, 2)],
                                    "applyid string, cid bigint, state int")
    details = details.withColumn("reason", F.lit(None).cast("string"))
    raw = spark.createDataFrame([("A1", 1, 1), ("A1", 1, 0), ("A1", 2, 0)],
                                "applyid string, cid bigint, state int")
    app_target = records.build_card_applications(apps, cards, sites, users)
    got = sorted((r.vehicle_id or 0, r.state) for r in records.build_card_states(details, raw, app_target).collect())
    assert got == [(0, 0), (1, 1), (1, 3), (2, 1), (3, 0)]


def test_disposal_sites(spark, users):
    dump = spark.createDataFrame(
        [("k1", "410105", 0), ("k2", "410122", 1), ("k3", "410122", 0), ("k4", "420100", 0),
         ("k5", "410199", None)],
        "id string, departmentid string, state int")
    for c in ("name", "czunitid", "qyscope", "djuserid", "xguserid", "enable_userid",
              "stop_userid", "modifytime", "address", "contact", "phone", "imgurl", "add_datetime", "bak",
              "enable_time", "stop_time"):
        dump = dump.withColumn(c, F.lit(None).cast("string"))
    dump = (dump.withColumn("type", F.lit(1)).withColumn("longitude", F.lit(113.625))
            .withColumn("latitude", F.lit(34.7466)).withColumn("radius", F.lit(5.0)))
    listed = spark.createDataFrame([("k1", [(0,), (0,)]), ("k2", [(1,), (None,)]), ("k3", [(1,), (0,)]), ("k4", []), ("k5", None)],
                                   "id string, permits array<struct<state: int>>")
    permits = records.site_permits(listed)
    units = spark.createDataFrame([("410001003", "410105"), ("410002", "410105"), ("410001016", "410199")],
                                  "id string, deptid string")
    out = {r.disposal_site_id: r for r in records.build_disposal_sites(dump, permits, units, users).collect()}
    assert sorted(out) == ["k1", "k3", "k5"]
    assert (out["k1"].permit_state, out["k3"].permit_state, out["k5"].permit_state) == (0, 0, 1)
    assert (out["k1"].department_id, out["k5"].department_id) == (410001003, 410001)
    assert (out["k1"].audit_state, out["k5"].audit_state) == (1, None)


def one(spark, **values):
    """A table with one row of made-up values, all of them text but whole numbers."""
    kinds = ", ".join(f"{name} {'int' if isinstance(value, int) else 'string'}" for name, value in values.items())
    return spark.createDataFrame([tuple(values.values())], kinds)


def only(table, *columns):
    rows = table.select(*columns).collect()
    assert len(rows) == 1
    return tuple(rows[0])


def test_registries_keep_their_values_under_new_names(spark):
    licence = one(spark, id="l", companyid="c", scope="s", licensenum="n", thinonepicture="p", legalperson="lp",
                  idnumber="i", idpicture="ip", lgphone="ph", addtime="t", bak=None)
    assert only(records.build_business_licences(licence), "*") == (
        "l", "c", "s", "n", "p", "lp", "i", "ip", "ph", "t", None, 2)
    account = one(spark, id="b", dwid="c", unitname="u", banknum="n", bankname="bn", account="a",
                  opendate="2020-02-30 00:00:00", bankaddr="ba", addtime="t", bak="k")
    assert only(records.build_bank_accounts(account), "*") == ("b", "c", "u", "n", "bn", "a", None, "ba", "t", "k", 0, 2)
    area = one(spark, id="a", name="n", parent="p", fzr="f", lxr="l", phone="1", addr="ad", llevel=2, memo="m",
               priority=3, active=1, longitude="x", latitude="y", mocalongitude="mx", mocalatitude="my", userid="u",
               ts="t", districtcode="d")
    assert only(records.build_areas(area), "*") == tuple(area.first())
    site = one(spark, sitename="s", deptid="410101", gluserid="u1", addtime="2020-01-02 03:04:05")
    assert only(records.build_registrations(site), "*") == ("s", "410101", "u1", datetime(2020, 1, 2, 3, 4, 5), 1)


def test_disposal_contracts_and_waste_plans(spark, users):
    sites = spark.createDataFrame([("s1", 7)], "build_site_id string, department_id int")
    row = dict(id="k", buildingsiteid="s1", garbagetype="", disposalstartdate="2020-01-02", disposalenddate="x",
               startdate="2020-01-03", enddate=None, djuserid="u1", qruserid="ghost", addtime="2020-01-02 03:04:05",
               confirmtime="", state=1)
    day, moment = date(2020, 1, 3), datetime(2020, 1, 2, 3, 4, 5)
    contract = records.build_disposal_contracts(one(spark, **row), sites, users)
    assert only(contract, "id", "disposal_start_date", "disposal_end_date", "start_date", "create_user", "create_time",
                "audit_user", "audit_time", "department_id", "dept_id") == (
        "k", date(2020, 1, 2), None, day, 1, moment, None, None, 7, 2)
    plan = records.build_waste_plans(one(spark, **row | {"buildingsiteid": "gone"}), sites, users)
    assert only(plan, "id", "start_date", "end_date", "create_user", "create_time", "department_id", "is_delete",
                "audit_state") == ("k", day, None, 1, moment, None, 0, 1)


def test_notices_and_truck_orders_of_the_tenants_users(spark, users):
    notice = dict(id="n", title="t", content="c", objecttype=77, driveruserid="d")
    kept, other = [one(spark, **notice, publicaccount=user) for user in ("u1", "other")]
    assert only(records.build_notices(kept, users), "*") == ("n", "t", "c", -1, 1, 0, 2)
    assert records.build_notices(other, users).count() == 0
    assert only(records.build_notice_recipients(other), "*") == ("n", "d", 2)
    order = dict(id="o", qyhyid="k", startdate="2020-01-03", enddate="", addtime="2020-01-02 03:04:05")
    kept, other = [one(spark, **order, aboutcaruser=user) for user in ("u1", "other")]
    assert only(records.build_truck_orders(kept, users), "*") == (
        "o", "k", date(2020, 1, 3), None, 1, datetime(2020, 1, 2, 3, 4, 5), 0, 2)
    assert records.build_truck_orders(other, users).count() == 0
