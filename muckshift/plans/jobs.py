"""Table jobs over a folder of legacy Parquet tables.

Each function builds one target from the legacy tables in ``source``,
together with the upstream targets it depends on. Salts are drawn at random
and the run time is the current time, as on the new platform; neither
affects any other target.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from muckshift.functions.digest import random_salt
from muckshift.operators.loads import replace_part
from muckshift.params import DEFAULT_PARAMS, MigrationParams
from muckshift.plans._sql import (USERS_CTE, date_sql, int_or_zero_sql, lines_sql, path_sql,
                                  polygon_sql, routes_sql, shift_sql, timestamp_sql, waste_sql)
from muckshift.plans.accounts import build_users
from muckshift.plans.cards import LATEST_CARDS_CTE, build_register_cards, latest_cards
from muckshift.plans.companies import build_companies
from muckshift.plans.contracts import build_transport_contracts
from muckshift.plans.fleet import (build_drivers, build_fleet_positions, build_fleet_snapshot,
                                   build_terminals, build_vehicles)
from muckshift.plans.records import (administrator_grants, build_card_applications, build_card_states,
                                     build_disposal_sites, build_roles, open_applications, site_permits)
from muckshift.plans.regulators import build_departments
from muckshift.plans.sites import build_sites, flag_site_permits
from muckshift.plans.tenant import TENANT_COLUMN, migrate_tenant_into, replace_tenant_rows
from muckshift.plans.violations import build_violation_details, build_violation_register
from muckshift.session import run_folder
from muckshift.sources.tables import scan_table


class Targets:
    """Lazily built migration targets over one legacy source, each built once.

    A target requested for itself stays a lazy plan. A target that another
    target reads (users, departments, companies, ...) is written once as a
    Parquet table into a run folder under the shared checkpoint folder and
    every reader scans that table, so its plan runs once per source instead
    of once per reader, its random salt and run time are fixed for all
    readers, a lost executor never forces a rebuild of the targets it came
    from, and the optimizer sees its real size (a small dimension is
    broadcast, and no runtime filter rescans a large table to prune it).
    ``aliases`` is the dictionary of company names, if there is one.
    """

    def __init__(self, spark: SparkSession, source: str,
                 params: MigrationParams = DEFAULT_PARAMS, aliases: DataFrame | None = None) -> None:
        self.spark, self.source, self.params, self.aliases = spark, source, params, aliases
        self._built: dict[str, DataFrame] = {}
        self._stored: dict[str, DataFrame] = {}
        self._folder: str | None = None

    def table(self, name: str) -> DataFrame:
        return scan_table(self.spark, self.source, name)

    def _get(self, name: str, build) -> DataFrame:
        if name not in self._built:
            self._built[name] = build()
        return self._built[name]

    def input(self, name: str) -> DataFrame:
        """The target ``name`` as read by other targets: written once."""
        if name not in self._stored:
            if self._folder is None:
                self._folder = run_folder(self.spark, "targets")
            path = f"{self._folder}/{name}"
            getattr(self, name).write.parquet(path)
            self._stored[name] = self.spark.read.parquet(path)
        return self._stored[name]

    @property
    def users(self) -> DataFrame:
        return self._get("users", lambda: build_users(
            self.table("member_info"), self.table("tbl_enterprise_info"),
            self.table("tbl_supervisionunit"), random_salt(),
            datetime.now().strftime("%Y-%m-%d %H:%M:%S"), params=self.params))

    @property
    def departments(self) -> DataFrame:
        return self._get("departments", lambda: build_departments(
            self.table("tbl_supervisionunit"), self.input("users"), self.params))

    @property
    def companies(self) -> DataFrame:
        return self._get("companies", lambda: build_companies(
            self.table("tbl_enterprise_info"), self.table("tbl_dregs_source_location"),
            self.table("tbl_supervisionunit"), self.input("users"), self.input("departments"),
            dictionary=self.aliases, params=self.params))

    @property
    def terminals(self) -> DataFrame:
        return self._get("terminals", lambda: build_terminals(
            self.table("tbl_devinfo"), self.table("tbl_uservehicle"), self.input("companies"),
            self.params))

    @property
    def drivers(self) -> DataFrame:
        return self._get("drivers", lambda: build_drivers(
            self.table("member_info"), self.table("tbl_uservehicle"),
            self.table("tbl_enterprise_info"), params=self.params))

    @property
    def vehicles(self) -> DataFrame:
        return self._get("vehicles", lambda: build_vehicles(
            self.table("tbl_vehicleinfo"), self.table("tbl_uservehicle"), self.input("companies"),
            self.input("terminals"), self.input("users"), self.input("drivers"), self.params))

    @property
    def build_sites(self) -> DataFrame:
        return self._get("build_sites", lambda: build_sites(
            self.table("tbl_dregs_source_location"), self.input("departments"),
            self.input("users"), self.params))

    @property
    def transport_contracts(self) -> DataFrame:
        return self._get("transport_contracts", lambda: build_transport_contracts(
            self.table("tbl_transportation_contract"), self.input("build_sites"),
            self.input("users"), self.params))

    @property
    def register_cards(self) -> DataFrame:
        return self._get("register_cards", lambda: build_register_cards(
            self.table("tbl_twoway_reg_card"), self.table("tbl_transportation_contract").select(
                "id", F.col("disposaltype").alias("disposal_type")),
            self.table("tbl_vehicleinfo"), self.input("build_sites"), self.params))

    @property
    def fleet_snapshot(self) -> DataFrame:
        return self._get("fleet_snapshot", lambda: build_fleet_snapshot(
            self.input("vehicles"), self.input("companies"), self.input("terminals"),
            # The flag needs two columns of the cards, not the joins of their target.
            latest_cards(self.table("tbl_twoway_reg_card")).select(F.col("cid").alias("vehicle_id"), "state"),
            self.params))


def _published(t: Targets, rows: DataFrame, target: str | None, column: str = TENANT_COLUMN) -> DataFrame:
    """Replace the tenant's rows in the table ``target`` (or a new one) and return them as written."""
    return replace_tenant_rows(t.spark, target or run_folder(t.spark, "target"), rows, column, t.params)


def migrate_departments(spark: SparkSession, source: str) -> DataFrame:
    """The tenant's regulator departments."""
    return Targets(spark, source).departments


def migrate_companies(spark: SparkSession, source: str, aliases: DataFrame | None = None) -> DataFrame:
    """The tenant's company dimension, with short names from the dictionary ``aliases``."""
    return Targets(spark, source, aliases=aliases).companies


def migrate_terminals(spark: SparkSession, source: str, target: str | None = None) -> DataFrame:
    """Replace the tenant's terminal dimension in ``target``."""
    t = Targets(spark, source)
    return _published(t, t.terminals, target)


def migrate_drivers(spark: SparkSession, source: str) -> DataFrame:
    """The tenant's driver dimension."""
    return Targets(spark, source).drivers


def migrate_vehicles(spark: SparkSession, source: str) -> DataFrame:
    """The tenant's vehicle dimension."""
    return Targets(spark, source).vehicles


def migrate_build_sites(spark: SparkSession, source: str, target: str | None = None,
                        approvals: DataFrame | None = None) -> DataFrame:
    """Replace the tenant's building-site dimension in ``target``.

    With discharge ``approvals`` (build_site_id, state) the sites also say whether they are permitted.
    """
    t = Targets(spark, source)
    sites = t.build_sites
    if approvals is not None:
        sites = flag_site_permits(sites.withColumn("permit_state", F.lit("0")), approvals)
    return _published(t, sites, target)


def migrate_disposal_sites(spark: SparkSession, source: str, target: str | None = None) -> DataFrame:
    """Replace the tenant's disposal-site dimension in ``target``."""
    t = Targets(spark, source)
    sites = t.table("tbl_dregs_dump_location")
    units = t.input("departments").withColumnRenamed("area_id", "deptid")
    return _published(t, build_disposal_sites(sites, site_permits(sites), units, t.input("users"), t.params), target)


def migrate_transport_contracts(spark: SparkSession, source: str, target: str | None = None) -> DataFrame:
    """Replace the tenant's transport contracts in ``target``."""
    t = Targets(spark, source)
    return _published(t, t.transport_contracts, target)


def migrate_register_cards(spark: SparkSession, source: str, target: str | None = None) -> DataFrame:
    """Replace the tenant's vehicle register cards in ``target``."""
    t = Targets(spark, source)
    return _published(t, t.register_cards, target)


def migrate_card_applications(spark: SparkSession, source: str, target: str | None = None) -> DataFrame:
    """The tenant's open register-card applications, with what their cards say of contract and vehicle."""
    t = Targets(spark, source)
    return _published(t, build_card_applications(
        t.table("tbl_twoway_regcard_apply"), t.register_cards, t.input("build_sites"), t.input("users"), t.params), target)


def migrate_card_states(spark: SparkSession, source: str, target: str | None = None) -> DataFrame:
    """How far the card of every vehicle on an open application has come."""
    t = Targets(spark, source)
    return _published(t, build_card_states(
        t.table("tbl_twoway_regcard_applydetail"), t.table("tbl_twoway_reg_card"),
        open_applications(t.table("tbl_twoway_regcard_apply")), t.params), target)


def migrate_roles(spark: SparkSession, source: str, target: str | None = None, menus: DataFrame | None = None,
                  grants: str | None = None) -> DataFrame:
    """Replace the tenant's roles in ``target``: legacy user groups and the administrator role.

    With the new platform's ``menus`` (``id``, ``auth_type``) the
    administrator's rows in the table ``grants`` are replaced as well.
    """
    t = Targets(spark, source)
    if menus is not None and grants is not None:
        replace_part(spark, grants, administrator_grants(menus, t.params), "sys_role_id", t.params.admin_role_id)
    return _published(t, build_roles(t.table("sys_group"), t.params), target, "sys_dept_id")


def fleet_snapshot(spark: SparkSession, source: str) -> DataFrame:
    """The per-vehicle state snapshot of the tenant's operating vehicles."""
    return Targets(spark, source).fleet_snapshot


def fleet_positions(spark: SparkSession, source: str) -> DataFrame:
    """The snapshot with each vehicle's newest terminal position."""
    targets = Targets(spark, source)
    return build_fleet_positions(targets.fleet_snapshot, targets.table("tbl_posinfo"))


def migrate_violation_register(spark: SparkSession, source: str) -> DataFrame:
    """The tenant's violation register, linked to haulier companies, drivers and vehicles."""
    t = Targets(spark, source)
    return build_violation_register(t.table("tbl_credit_illegal_details_interface"),
                                    t.input("companies"), t.input("drivers"), t.input("vehicles"),
                                    t.input("users"), t.params.tenant_id)


def migrate_violation_details(spark: SparkSession, source: str) -> DataFrame:
    """The tenant's violation details with photo URL lists and links."""
    t = Targets(spark, source)
    return build_violation_details(t.table("tbl_credit_illegal_details_interface"),
                                   t.table("tbl_credit_illegal_photo"), t.input("companies"),
                                   t.input("drivers"), t.input("vehicles"), t.input("users"),
                                   t.params.tenant_id)


def migrate_tenant(spark: SparkSession, source: str) -> DataFrame:
    """The whole migration for the tenant into a new target folder; one row per target."""
    return migrate_tenant_into(spark, source, run_folder(spark, "migration"), random_salt(),
                               datetime.now().strftime("%Y-%m-%d %H:%M:%S"))


MIGRATE_CARD_STATES_SQL = """
SELECT d.applyid AS apply_id, d.cid AS vehicle_id,
  CASE WHEN c.id IS NULL AND c.applyid IS NULL THEN 0 WHEN c.state = 1 THEN 3 ELSE 1 END AS state,
  d.reason AS return_cause, 2 AS dept_id
FROM tbl_twoway_regcard_applydetail d
LEFT JOIN tbl_twoway_reg_card c ON c.applyid = d.applyid AND c.cid = d.cid
WHERE d.state IN (0, 1) AND d.applyid IN (SELECT id FROM tbl_twoway_regcard_apply WHERE state IN (0, 1, 2))
"""

DEPARTMENTS_CTE = f"""
{USERS_CTE},
departments AS (
  SELECT s.id, s.unitname AS name, {int_or_zero_sql("s.parentid")} AS parent_id,
    s.lng AS longitude, s.lat AS latitude, s.deptid AS area_id,
    {timestamp_sql("s.addtime", strict=True)} AS create_time, c.id AS create_user,
    {timestamp_sql("s.modifytime", strict=True)} AS update_time, e.id AS update_user,
    {int_or_zero_sql("s.state")} AS is_deleted, {path_sql("s.id", "s.parentid")} AS path, 2 AS dept_id
  FROM tbl_supervisionunit s JOIN users c ON c.username = s.djuserid
  LEFT JOIN users e ON e.username = s.xguserid
)"""

MIGRATE_DEPARTMENTS_SQL = f"WITH {DEPARTMENTS_CTE} SELECT * FROM departments"

_SITE_LNG, _SITE_LAT = shift_sql("s.longitude", "s.latitude")

BUILD_SITES_CTE = f"""
{DEPARTMENTS_CTE},
site_departments AS (
  SELECT area_id, CAST(min(TRY_CAST(id AS BIGINT)) AS INTEGER) AS department_id FROM departments
  WHERE TRY_CAST(id AS BIGINT) IS NOT NULL AND area_id IS NOT NULL
    AND (TRY_CAST(id AS BIGINT) < 410002 OR TRY_CAST(id AS BIGINT) > 411001)
  GROUP BY area_id
),
build_sites AS (
  SELECT s.id AS build_site_id, s.name AS build_site_name, s.short_name AS build_site_short_name,
    CASE WHEN s.type = 1 THEN 4 WHEN s.type = 2 THEN 2 WHEN s.type IS NOT NULL THEN 0 END AS build_site_type,
    s.departmentid AS area_id, s.sgunitid AS construction_enterprise_id,
    s.jsunitid AS build_enterprise_id, s.address, {_SITE_LNG} AS lng, {_SITE_LAT} AS lat, s.radius,
    {polygon_sql("s.qyscope")} AS area_range,
    CASE WHEN s.state = 0 THEN 1 WHEN s.state = 1 THEN 0 END AS is_cancelled,
    u.id AS create_user, s.add_datetime AS create_time, s.cancel_datetime AS cancel_time,
    s.modifytime AS update_time, substr(s.departmentid, 1, 2) || '0000' AS province_id,
    substr(s.departmentid, 1, 4) || '00' AS city_id, d.department_id, 0 AS is_delete, 2 AS dept_id,
    1 AS audit_state,
    CASE WHEN s.grade_type = '一类民生工程' THEN 1 WHEN s.grade_type = '二类民生工程' THEN 2 ELSE 3 END
      AS grade_type
  FROM tbl_dregs_source_location s
  JOIN site_departments d ON d.area_id = s.departmentid
  LEFT JOIN users u ON u.username = s.djuserid
  WHERE s.departmentid LIKE '4101%' AND s.departmentid <> '410122'
)"""

MIGRATE_BUILD_SITES_SQL = f"WITH {BUILD_SITES_CTE} SELECT * FROM build_sites"

CONTRACTS_CTE = f"""
{BUILD_SITES_CTE},
contracts AS (
  SELECT t.id, t.buildingsiteid AS build_site_id, t.disposaltype AS disposal_type,
    {waste_sql("t.garbagetype")} AS garbage_type,
    {date_sql("t.transstartdate")} AS transport_start_date, {date_sql("t.tranenddate")} AS transport_end_date,
    {date_sql("t.startdate")} AS start_date, {date_sql("t.enddate")} AS end_date,
    c.id AS create_user, {timestamp_sql("t.addtime")} AS create_time,
    a.id AS audit_user, {timestamp_sql("t.confirmtime")} AS audit_time,
    1 AS audit_state, 2 AS dept_id, b.department_id
  FROM tbl_transportation_contract t
  LEFT JOIN users c ON c.username = t.djuserid
  LEFT JOIN users a ON a.username = t.qruserid
  LEFT JOIN build_sites b ON b.build_site_id = t.buildingsiteid
)"""

MIGRATE_TRANSPORT_CONTRACTS_SQL = f"WITH {CONTRACTS_CTE} SELECT * FROM contracts"

REGISTER_CARDS_CTE = f"""
{CONTRACTS_CTE}, {LATEST_CARDS_CTE},
register_cards AS (
SELECT l.id, l.cid AS vehicle_id, l.applyid AS apply_id, l.transid AS clean_contract_id,
  l.buildingsiteid AS build_site_id, {lines_sql("l.drivingline")} AS plan_line_desc,
  {routes_sql("l.lng", "l.lat")} AS coords,
  {date_sql("l.begindate")} AS start_date, {date_sql("l.enddate")} AS end_date,
  {date_sql("l.lssuingdate")} AS issuance_date, l.garbagetype AS garbage_type,
  CAST(l.start_type AS INTEGER) AS start_type, CAST(l.end_type AS INTEGER) AS end_type, l.state,
  2 AS dept_id, b.department_id,
  CASE WHEN k.disposal_type = 3 THEN 1 WHEN k.disposal_type IS NOT NULL THEN 0 END AS is_invol,
  CASE WHEN v.vtype = 16 THEN 0 WHEN v.vtype = 17 THEN 1 END AS vehicle_type_id
FROM latest l
LEFT JOIN build_sites b ON b.build_site_id = l.buildingsiteid
LEFT JOIN contracts k ON k.id = l.transid
LEFT JOIN tbl_vehicleinfo v ON v.cid = l.cid
)"""

MIGRATE_REGISTER_CARDS_SQL = f"WITH {REGISTER_CARDS_CTE} SELECT * FROM register_cards"

MIGRATE_CARD_APPLICATIONS_SQL = f"""
WITH {REGISTER_CARDS_CTE},
first_cards AS (
  SELECT apply_id, is_invol, vehicle_type_id FROM register_cards
  QUALIFY row_number() OVER (PARTITION BY apply_id
    ORDER BY vehicle_type_id NULLS LAST, is_invol NULLS LAST) = 1
)
SELECT a.id, a.transportunitid AS transport_enterprise_id, a.builderid AS build_enterprise_id,
  a.constructionid AS construction_enterprise_id, a.transid AS clean_contract_id,
  a.buildingsiteid AS build_site_id, a.disposaltype AS disposal_type, a.disposalsiteid AS disposal_site_id,
  a.disposalunitid AS disposal_enterprise_id, {lines_sql("a.drivingline")} AS plan_line_desc,
  {routes_sql("a.lng", "a.lat")} AS coords, a.garbagetype AS garbage_type,
  a.transportnum AS expect_transport_number, {date_sql("a.begindate")} AS start_date,
  a.disposalconid AS disposal_contract, a.taskplan AS transport_plan, a.greenpact AS environment_agreement,
  u.id AS apply_user_account, {timestamp_sql("a.applytime")} AS apply_date, a.state, b.department_id,
  a.url AS annex_path, k.is_invol, coalesce(k.vehicle_type_id, 0) AS vehicle_type_id, 2 AS dept_id
FROM tbl_twoway_regcard_apply a
LEFT JOIN users u ON u.username = a.applyuserid
LEFT JOIN build_sites b ON b.build_site_id = a.buildingsiteid
LEFT JOIN first_cards k ON k.apply_id = a.id
WHERE a.state IN (0, 1, 2)
"""
