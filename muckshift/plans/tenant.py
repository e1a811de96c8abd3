"""The whole migration of one tenant as one Spark application.

Targets are built in dependency order. Each target is written once into its
own table under ``target_root`` by a load that replaces only the tenant's
rows, and later jobs read the written table instead of
recomputing it, so every shared dimension is materialized once and a lost
executor never forces a rebuild of earlier targets. A run that stopped goes on
at its first unfinished target.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from muckshift.operators.loads import loaded_by, read_target, replace_part
from muckshift.params import DEFAULT_PARAMS, MigrationParams
from muckshift.plans.accounts import build_users
from muckshift.plans.cards import build_register_cards
from muckshift.plans.companies import build_companies
from muckshift.plans.contracts import build_transport_contracts
from muckshift.plans.fleet import (build_drivers, build_fleet_snapshot, build_terminals,
                                   build_vehicles)
from muckshift.plans.records import (administrator_grants, build_card_applications, build_card_states,
                                     build_disposal_sites, build_roles, open_applications, site_permits)
from muckshift.plans.regulators import build_departments
from muckshift.plans.sites import build_sites, flag_site_permits
from muckshift.plans.violations import build_violation_details, build_violation_register
from muckshift.sources.tables import scan_table

TENANT_COLUMN = "dept_id"


def replace_tenant_rows(spark: SparkSession, table: str, fresh: DataFrame, column: str = TENANT_COLUMN,
                        params: MigrationParams = DEFAULT_PARAMS) -> DataFrame:
    """Replace the tenant's rows of the target ``table`` by ``fresh`` and return them as written."""
    return replace_part(spark, table, fresh, column, params.tenant_id).where(F.col(column) == params.tenant_id)


def migrate_tenant_into(spark: SparkSession, source: str, target_root: str, salt: Column,
                        run_time: str, admin_phone: str | None = None,
                        approvals: DataFrame | None = None, aliases: DataFrame | None = None,
                        menus: DataFrame | None = None, run: str | None = None,
                        params: MigrationParams = DEFAULT_PARAMS) -> DataFrame:
    """Run every table job for the tenant and replace its rows in each target.

    ``approvals`` (build_site_id, state) are discharge approvals; sites
    holding one in the approved state get ``permit_state`` '1'. ``aliases``
    is the dictionary of company names, and ``menus`` (id, auth_type) are the
    new platform's, which the administrator role is granted. Returns one row
    per target with the number of rows written.

    ``run`` names this migration. Called again with the same name, it keeps
    the targets that it has already loaded and builds only the others.
    """
    def read(name: str) -> DataFrame:
        return scan_table(spark, source, name)

    root = target_root.rstrip("/")
    written: dict[str, DataFrame] = {}

    def publish(name: str, build: Callable[[], DataFrame], column: str = TENANT_COLUMN,
                part: int = params.tenant_id) -> DataFrame:
        table = f"{root}/{name}"
        if run is not None and loaded_by(spark, table, part, run):
            rows = read_target(spark, table, column)
        else:
            rows = replace_part(spark, table, build(), column, part, run)
        written[name] = rows.where(F.col(column) == part)
        return written[name]

    members, companies_raw = read("member_info"), read("tbl_enterprise_info")
    units, sites_raw = read("tbl_supervisionunit"), read("tbl_dregs_source_location")
    bridge, vehicles_raw = read("tbl_uservehicle"), read("tbl_vehicleinfo")
    dumps, cards_raw = read("tbl_dregs_dump_location"), read("tbl_twoway_reg_card")
    violations = read("tbl_credit_illegal_details_interface")

    def permitted_sites() -> DataFrame:
        found = build_sites(sites_raw, departments, users, params).withColumn("permit_state", F.lit("0"))
        return found if approvals is None else flag_site_permits(found, approvals)

    users = publish("sys_user", lambda: build_users(members, companies_raw, units, salt, run_time, admin_phone, params))
    publish("sys_role", lambda: build_roles(read("sys_group"), params), "sys_dept_id")
    if menus is not None:
        publish("sys_role_menu", lambda: administrator_grants(menus, params), "sys_role_id", params.admin_role_id)
    departments = publish("sys_department", lambda: build_departments(units, users, params))
    companies = publish("dim_enterprise", lambda: build_companies(
        companies_raw, sites_raw, units, users, departments, dictionary=aliases, params=params))
    terminals = publish("dim_terminal", lambda: build_terminals(read("tbl_devinfo"), bridge, companies, params))
    drivers = publish("dim_driver", lambda: build_drivers(members, bridge, companies_raw, params=params))
    vehicles = publish("dim_vehicle", lambda: build_vehicles(
        vehicles_raw, bridge, companies, terminals, users, drivers, params))
    sites = publish("dim_build_site", permitted_sites)
    publish("dim_disposal_site", lambda: build_disposal_sites(
        dumps, site_permits(dumps), departments.withColumnRenamed("area_id", "deptid"), users, params))
    contracts = publish("ods_transport_contract", lambda: build_transport_contracts(
        read("tbl_transportation_contract"), sites, users, params))
    cards = publish("ods_register_card", lambda: build_register_cards(
        cards_raw, contracts, vehicles_raw, sites, params))
    applications = read("tbl_twoway_regcard_apply")
    publish("ods_card_application", lambda: build_card_applications(applications, cards, sites, users, params))
    publish("ods_card_state", lambda: build_card_states(
        read("tbl_twoway_regcard_applydetail"), cards_raw, open_applications(applications), params))
    publish("dwd_vehicle_state", lambda: build_fleet_snapshot(
        vehicles, companies, terminals, cards.select("vehicle_id", "state"), params))
    publish("ods_violation_register", lambda: build_violation_register(
        violations, companies, drivers, vehicles, users, params.tenant_id))
    publish("ods_violation_details", lambda: build_violation_details(
        violations, read("tbl_credit_illegal_photo"), companies, drivers, vehicles, users, params.tenant_id))

    return reduce(DataFrame.unionByName, [
        table.agg(F.count(F.lit(1)).alias("tenant_rows")).select(F.lit(name).alias("target"), "tenant_rows")
        for name, table in written.items()])
