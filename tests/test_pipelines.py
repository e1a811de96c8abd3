"""Table jobs whose output is open: keys, coverage, no fan-out, tenant
isolation and repeatable reruns."""

from __future__ import annotations

import os

import pandas as pd
import pytest
from pyspark.sql import functions as F

from muckshift.functions.digest import random_salt
from muckshift.operators.loads import read_target, replace_part, write_target
from muckshift.plans import jobs, tenant
from muckshift.plans.tenant import migrate_tenant_into
from muckshift.sources.staging import stage_tables
from muckshift.sources.schemas import LEGACY_TABLES
from muckshift.sources.tables import table_path
from tests.conftest import ODD, SMALL, TINY


def read(folder: str, name: str) -> pd.DataFrame:
    return pd.read_parquet(table_path(folder, name))


def test_company_vehicle_driver_targets(spark):
    for folder in (SMALL, ODD):
        t = jobs.Targets(spark, folder)
        companies = t.companies.toPandas()
        assert len(companies) and companies["enterprise_id"].is_unique
        assert set(companies["enterprise_id"]) <= set(read(folder, "tbl_enterprise_info")["id"])
        assert (companies["dept_id"] == 2).all()
        vehicles = t.vehicles.toPandas()
        assert len(vehicles) and vehicles["vehicle_id"].is_unique
        assert set(vehicles["vehicle_id"]) <= set(read(folder, "tbl_vehicleinfo")["cid"])
        assert vehicles["enterprise_name"].notna().all()
        drivers = t.drivers.toPandas()
        assert len(drivers) and sorted(drivers["driver_id"]) == list(range(1, len(drivers) + 1))
        assert (drivers["department_id"] != -1).all()


def test_companies_have_their_aliases(spark):
    full = jobs.migrate_companies(spark, TINY).first().enterprise_name
    aliases = spark.createDataFrame([(full, "ab", "abc")], "full_name string, short_name string, long_name string")
    got = {r.enterprise_name: r.short_name for r in jobs.migrate_companies(spark, TINY, aliases).collect()}
    assert len(got) > 1 and {name: short for name, short in got.items() if short} == {full: "ab,abc"}


def test_snapshot_and_positions(spark):
    t = jobs.Targets(spark, SMALL)
    snapshot = t.fleet_snapshot.toPandas()
    assert len(snapshot) > 0 and len(snapshot.columns) == 91 + 2
    assert snapshot["car_card_number"].notna().any() and snapshot["vehicle_weight"].isna().all()
    assert snapshot["vehicle_id"].is_unique
    assert (snapshot["manage_state"] == "1").all()
    positions = jobs.fleet_positions(spark, SMALL).toPandas()
    assert sorted(positions["vehicle_id"]) == sorted(snapshot["vehicle_id"])
    reports = read(SMALL, "tbl_posinfo").groupby("devid")["time"].max()
    for row in positions.itertuples(index=False):
        if pd.notna(row.terminal_id) and row.terminal_id in reports.index:
            assert row.position_time == reports[row.terminal_id]
        else:
            assert pd.isna(row.position_time)


def test_violation_targets(spark):
    src = read(ODD, "tbl_credit_illegal_details_interface")
    register = jobs.migrate_violation_register(spark, ODD).toPandas()
    kept = src[src["state"].notna() & (src["state"] != 3)]
    hauliers = set(jobs.migrate_companies(spark, ODD).where("enterprise_type_id = 3").toPandas()["enterprise_name"])
    assert sorted(register["id"]) == sorted(kept[kept["company_name"].isin(hauliers)]["id"])
    assert register["enterprise_id"].notna().all()
    details = jobs.migrate_violation_details(spark, ODD).toPandas()
    assert sorted(details["id"]) == sorted(src[src["state"].isin([2, 7])]["id"])


def test_tenant_migration_is_repeatable_and_isolated(spark, scratch):
    root = f"{scratch}/targets"
    salt = F.substring(F.md5(F.col("user_id")), 1, 6)

    def run() -> dict:
        return {r.target: r.tenant_rows for r in
                migrate_tenant_into(spark, TINY, root, salt, "2024-01-01 00:00:00").collect()}

    def users() -> list:
        return sorted(map(str, read_target(spark, f"{root}/sys_user", "dept_id").collect()))

    first = run()
    own = read_target(spark, f"{root}/sys_user", "dept_id")
    replace_part(spark, f"{root}/sys_user", own.limit(1).withColumn("dept_id", F.lit(5)), "dept_id", 5)
    users_once = users()
    assert run() == first
    assert users() == users_once
    assert len(users_once) == first["sys_user"] + 1 == len(read(TINY, "member_info")) + 1


def test_stopped_migration_goes_on_where_it_stopped(spark, scratch, monkeypatch):
    def run(name: str) -> dict:
        return {r.target: r.tenant_rows for r in migrate_tenant_into(
            spark, TINY, scratch, random_salt(), "2024-01-01 00:00:00", run=name).collect()}

    def passwords() -> set:
        return {r.password for r in read_target(spark, f"{scratch}/sys_user", "dept_id").collect()}

    def stop(*_):
        raise InterruptedError

    with monkeypatch.context() as patch:
        patch.setattr(tenant, "build_vehicles", stop)
        with pytest.raises(InterruptedError):
            run("first")
    assert not os.path.exists(f"{scratch}/dim_vehicle")
    before = passwords()
    done = run("first")
    assert passwords() == before and len(done) == 16 and done["ods_violation_details"] > 0
    assert run("second") == done and passwords() != before


@pytest.mark.parametrize(("job", "column"), [
    (jobs.migrate_terminals, "dept_id"), (jobs.migrate_build_sites, "dept_id"),
    (jobs.migrate_disposal_sites, "dept_id"), (jobs.migrate_transport_contracts, "dept_id"),
    (jobs.migrate_register_cards, "dept_id"), (jobs.migrate_card_applications, "dept_id"),
    (jobs.migrate_card_states, "dept_id"), (jobs.migrate_roles, "sys_dept_id")])
def test_job_replaces_only_its_tenants_rows(spark, scratch, job, column):
    first = job(spark, TINY, f"{scratch}/t")
    others = first.limit(3).withColumn(column, F.lit(7))
    replace_part(spark, f"{scratch}/t", others, column, 7)
    job(spark, TINY, f"{scratch}/t")
    rows = read_target(spark, f"{scratch}/t", column)
    assert first.count() > 3
    assert {r[0]: r[1] for r in rows.groupBy(column).count().collect()} == {2: first.count(), 7: 3}


def test_administrator_is_granted_the_open_menus(spark, scratch):
    menus = spark.createDataFrame([(1, "1"), (2, "2"), (3, None), (4, ""), (5, "3")], "id int, auth_type string")
    grants = spark.createDataFrame([(999, 8), (5, 2)], "sys_role_id int, sys_user_menu_id int")
    write_target(spark, f"{scratch}/g", grants, "sys_role_id")
    jobs.migrate_roles(spark, TINY, f"{scratch}/r", menus, f"{scratch}/g")
    got = read_target(spark, f"{scratch}/g", "sys_role_id").collect()
    assert sorted(map(tuple, got)) == [(5, 2), (999, 1), (999, 4)]


def test_staging_reports_and_copies_every_table(spark, scratch):
    report = {r.table_name: (r.row_count, r.column_count)
              for r in stage_tables(spark, ODD, f"{scratch}/staging").collect()}
    assert set(report) == set(LEGACY_TABLES)
    for name in LEGACY_TABLES:
        src = read(ODD, name)
        assert report[name] == (len(src), len(src.columns))
        staged = spark.read.parquet(f"{scratch}/staging/{name}").toPandas()
        assert len(staged) == len(src)


def test_shared_targets_are_stored_once_and_agree(spark):
    t = jobs.Targets(spark, SMALL)
    users = t.input("users")
    assert t.input("users") is users
    ids = set(users.toPandas()["id"])
    vehicles = t.vehicles.toPandas()
    linked = set(vehicles["create_user"].dropna()) | set(vehicles["update_user"].dropna())
    assert linked <= ids
    departments = t.departments.toPandas()
    assert set(departments["create_user"].dropna()) <= ids
