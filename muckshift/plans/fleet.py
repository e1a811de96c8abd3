"""Fleet: GPS terminals, vehicles, drivers, bridge links, latest positions
and the wide per-vehicle state snapshot."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from muckshift.functions.codes import PASS, VEHICLE_NEW_ENERGY, decide, recode
from muckshift.functions.dates import parse_date, parse_timestamp, shift_years
from muckshift.functions.text import code_in_range
from muckshift.operators.flags import expire_cards
from muckshift.operators.joins import first_match, lookup_first, resolve_users
from muckshift.operators.keys import assign_keys
from muckshift.operators.latest import latest_per_key
from muckshift.params import DEFAULT_PARAMS, MigrationParams
from muckshift.plans.accounts import REGULATOR_TYPE, org_routing
from muckshift.sources.tables import scan_table

TERMINAL_COLUMNS = ("sn", "type", "status", "tflag", "dflag", "cfgid", "platformtype", "addtime")
POSITION_COLUMNS = ("lng", "lat", "speed", "direction", "time", "recvtime")


def latest_registrations(devices: DataFrame) -> DataFrame:
    """Each terminal's latest registration by ``addtime`` in whole seconds.

    Unreadable times lose; remaining ties go to the greatest remaining
    values, so exact repeated rows change nothing and reruns agree.
    """
    order = [parse_timestamp(F.col("addtime"), date_only_allowed=False)] + [
        F.col(c) for c in TERMINAL_COLUMNS]
    return latest_per_key(devices, ["devid"], order, payload=list(TERMINAL_COLUMNS))


def build_terminals(devices: DataFrame, bridge: DataFrame, companies: DataFrame | None = None,
                    params: MigrationParams = DEFAULT_PARAMS) -> DataFrame:
    """The terminal target: latest registration, owning company and its department.

    ``enterprise_id`` is the smallest non-NULL company id of the bridge rows
    of the terminal; ``companies`` is the company target, whose
    ``department_id`` the terminal inherits.
    """
    latest = latest_registrations(devices)
    owners = first_match(bridge.where(F.col("grpid").isNotNull()), "devid", "grpid",
                         "enterprise_id", key_as="_devid")
    out = latest.join(owners, latest["devid"] == owners["_devid"], "left").drop("_devid")
    if companies is not None:
        out = lookup_first(out, "enterprise_id", companies, "enterprise_id", "department_id",
                           "department_id", unique=True)
    else:
        out = out.withColumn("department_id", F.lit(None).cast("int"))
    return out.select(
        F.col("devid").alias("terminal_id"),
        F.col("sn").alias("terminal_sn"),
        F.col("type").alias("terminal_type"),
        F.col("status").alias("terminal_state"),
        F.col("tflag").alias("t_flag"),
        F.col("dflag").alias("d_flag"),
        F.col("cfgid").alias("cfg_id"),
        F.col("platformtype").alias("enterprise_name"),
        F.col("addtime").alias("add_date"),
        "enterprise_id",
        F.col("department_id").cast("int"),
        F.lit(params.tenant_id).cast("int").alias("dept_id"),
    )


def terminal_duplicate_registrations(spark: SparkSession, source: str) -> DataFrame:
    """Terminals registered more than once, before the latest row is chosen."""
    devices = scan_table(spark, source, "tbl_devinfo")
    whole_row = F.struct(*[F.col(c) for c in devices.columns])
    readable = parse_timestamp(F.col("addtime"), date_only_allowed=False).isNotNull()
    out = devices.groupBy("devid").agg(
        F.count(F.lit(1)).alias("registrations"),
        F.count_distinct(whole_row).alias("distinct_rows"),
        F.count_distinct("sn").alias("distinct_serials"),
        F.count_if(readable).alias("readable_times"),
    )
    return out.where(F.col("registrations") >= 2)


TERMINAL_DUPLICATE_REGISTRATIONS_SQL = r"""
SELECT devid, count(*) AS registrations,
       (SELECT count(*) FROM (SELECT DISTINCT * FROM tbl_devinfo d2 WHERE d2.devid = d.devid)) AS distinct_rows,
       count(DISTINCT sn) AS distinct_serials,
       count(*) FILTER (WHERE regexp_full_match(addtime, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}(\.\d+)?')
                        AND TRY_CAST(substr(addtime, 1, 19) AS TIMESTAMP) IS NOT NULL) AS readable_times
FROM tbl_devinfo d GROUP BY devid HAVING count(*) >= 2
"""


def latest_positions(positions: DataFrame) -> DataFrame:
    """Newest report of every terminal: greatest ``time``, then ``recvtime``.

    Rows still tied are equal in every ordering column, so the remaining
    columns only decide between reports that differ in position.
    """
    order = [F.col("time"), F.col("recvtime"), F.col("lng"), F.col("lat"), F.col("speed"),
             F.col("direction")]
    return latest_per_key(positions, ["devid"], order, payload=list(POSITION_COLUMNS))


def latest_device_positions(spark: SparkSession, source: str) -> DataFrame:
    """Newest GPS report of every terminal in the position table."""
    return latest_positions(scan_table(spark, source, "tbl_posinfo")).select(
        "devid", *POSITION_COLUMNS)


def vehicle_terminal_links(spark: SparkSession, source: str) -> DataFrame:
    """Each distinct bridge row with its vehicle's plate and its company's name."""
    bridge = scan_table(spark, source, "tbl_uservehicle").distinct()
    vehicles = scan_table(spark, source, "tbl_vehicleinfo").select(
        F.col("cid").alias("_vcid"), F.col("no").alias("plate"), F.lit(True).alias("vehicle_found"))
    companies = scan_table(spark, source, "tbl_enterprise_info").select(
        F.col("id").alias("_eid"), F.col("unitname").alias("company_name"),
        F.lit(True).alias("company_found"))
    out = (bridge.join(vehicles, bridge["cid"] == vehicles["_vcid"], "left")
           .join(companies, bridge["grpid"] == companies["_eid"], "left"))
    return out.select("cid", "devid", "grpid", "plate",
                      F.coalesce("vehicle_found", F.lit(False)).alias("vehicle_found"),
                      "company_name",
                      F.coalesce("company_found", F.lit(False)).alias("company_found"))


VEHICLE_TERMINAL_LINKS_SQL = """
SELECT b.cid, b.devid, b.grpid, v.no AS plate, v.cid IS NOT NULL AS vehicle_found,
       e.unitname AS company_name, e.id IS NOT NULL AS company_found
FROM (SELECT DISTINCT cid, devid, grpid FROM tbl_uservehicle) b
LEFT JOIN tbl_vehicleinfo v ON v.cid = b.cid
LEFT JOIN tbl_enterprise_info e ON e.id = b.grpid
"""


def manage_state(state, transfer):
    """Operating state: NULL state gives NULL; transfer 1 gives '2', transfer 2
    gives '3'; state 1 gives '4'; otherwise '1'."""
    return decide([(state.isNull(), F.lit(None).cast("string")), (transfer == 1, "2"),
                   (transfer == 2, "3"), (state == 1, "4")], default="1")


def vehicle_base(vehicles: DataFrame, bridge: DataFrame, companies: DataFrame,
                 params: MigrationParams = DEFAULT_PARAMS) -> DataFrame:
    """Vehicles linked through the bridge to a named company of the tenant.

    A vehicle with several bridge rows keeps the smallest terminal id among
    those of named tenant companies (NULL last), so each vehicle appears once.
    """
    named = companies.where((F.col("dept_id") == params.tenant_id)
                            & F.col("enterprise_name").isNotNull()).select(
        F.col("enterprise_id").alias("_eid"), F.col("enterprise_name"),
        F.col("department_id"))
    links = bridge.join(named, bridge["grpid"] == named["_eid"], "inner").select(
        F.col("cid").alias("_bcid"), "devid", "grpid", "enterprise_name", "department_id")
    chosen = latest_per_key(links, ["_bcid"],
                            [F.col("devid").isNull(), F.col("devid"), F.col("grpid")],
                            payload=["devid", "grpid", "enterprise_name", "department_id"],
                            smallest=True)
    return vehicles.join(chosen, vehicles["cid"] == chosen["_bcid"], "inner").drop("_bcid")


def build_vehicles(vehicles: DataFrame, bridge: DataFrame, companies: DataFrame,
                   terminals: DataFrame, users: DataFrame, drivers: DataFrame | None = None,
                   params: MigrationParams = DEFAULT_PARAMS) -> DataFrame:
    """The vehicle target: linked vehicles with company, creator, editor,
    terminal serial, driver and recoded states."""
    base = vehicle_base(vehicles, bridge, companies, params)
    base = resolve_users(base, users, {"create_user": "add_man", "update_user": "modify_man"})
    base = lookup_first(base, "devid", terminals, "terminal_id", "terminal_sn", "terminal_sn",
                        unique=True)
    if drivers is not None:
        base = lookup_first(base, "cid", drivers, "vehicle_id", "driver_id", "driver_id")
        names = drivers.select(F.col("driver_id").alias("_did"), "driver_name")
        base = base.join(names, base["driver_id"] == names["_did"], "left").drop("_did")
    else:
        base = base.withColumn("driver_id", F.lit(None).cast("bigint")).withColumn(
            "driver_name", F.lit(None).cast("string"))
    return base.select(
        F.col("cid").alias("vehicle_id"),
        F.col("no").alias("car_card_number"),
        F.col("vtype").alias("vehicle_model_id"),
        F.col("state").alias("vehicle_state"),
        F.col("transfer_state"),
        recode(F.col("isecocar"), VEHICLE_NEW_ENERGY, other=PASS, cast="int").alias("if_new_energy"),
        manage_state(F.col("state"), F.col("transfer_state")).alias("manage_state"),
        F.col("create_user").cast("bigint"),
        parse_timestamp(F.col("add_time"), date_only_allowed=False).alias("create_time"),
        F.col("update_user").cast("bigint"),
        parse_timestamp(F.col("modify_time"), date_only_allowed=False).alias("update_time"),
        F.col("grpid").alias("enterprise_id"),
        F.col("devid").alias("terminal_id"),
        "terminal_sn",
        "enterprise_name",
        F.col("department_id").cast("int"),
        F.col("driver_id").cast("bigint"),
        "driver_name",
        F.lit(1).cast("int").alias("audit_state"),
        F.lit(params.tenant_id).cast("int").alias("dept_id"),
        F.lit(0).cast("int").alias("is_delete"),
    )


def build_drivers(members: DataFrame, bridge: DataFrame, companies: DataFrame,
                  licence_years: int = 6, params: MigrationParams = DEFAULT_PARAMS) -> DataFrame:
    """The driver target, from member accounts.

    Drivers are the members of known companies with vehicles on the bridge. A
    driver is linked to a vehicle only where the company has just one; the
    tables don't say who drives which of several. Codes outside the valid
    district range are dropped. The licence starts on the join date and runs ``licence_years``.
    """
    t = F.col("ext_int_9")
    enterprise, _ = org_routing(t, F.col("ext_string_9"), params.root_department)
    low, high = params.driver_departments
    department = F.when(t == REGULATOR_TYPE, code_in_range(F.col("ext_string_9"), low, high)
                        ).otherwise(F.lit(0).cast("bigint"))
    base = members.select("user_id", "user_name", "mobile", "join_date",
                          enterprise.alias("_company"), department.alias("department_id"))
    known = companies.select(F.col("id").alias("_known"))
    fleet = bridge.join(known, bridge["grpid"] == known["_known"], "left_semi")
    only = F.when(F.min("cid") == F.max("cid"), F.min("cid"))
    cars = fleet.groupBy(F.col("grpid").alias("_grp")).agg(only.alias("vehicle_id"))
    out = base.join(cars, base["_company"] == cars["_grp"])
    out = out.where(F.col("department_id") != -1)
    out = assign_keys(out, "user_id", "driver_id", 0)
    return out.select(
        "driver_id",
        "user_id",
        F.col("user_name").alias("driver_name"),
        F.col("mobile").alias("driver_phone"),
        parse_date(F.col("join_date")).alias("valid_start_date"),
        shift_years(F.col("join_date"), F.lit(licence_years)).alias("valid_end_date"),
        F.col("_grp").alias("enterprise_id"),
        F.col("vehicle_id").cast("bigint"),
        F.col("department_id").cast("int"),
        F.lit(params.tenant_id).cast("int").alias("dept_id"),
    )


#: The columns of the snapshot table, in its order. Those that no legacy table feeds are NULL.
SNAPSHOT_COLUMNS = """
    vehicle_id bigint, car_card_number string, car_brand string, factory string, frame_number string,
    label_id string, label_issuance_date date, engine_type string, engine_number string,
    vice_engine_type_id string, vice_engine_number string, vehicle_model_id int, vehicle_type_id int,
    vehicle_type_state int, vehicle_state int, car_color string, if_new_energy int, locked int,
    transfer_state int, video string, change_mode string, invalid_date date, valid_end_date date,
    register_time timestamp_ntz, issuance_date date, vehicle_card_picture string, extend_info1 string,
    extend_info2 string, driver_id bigint, driver_name string, driver_phone string, notes string,
    outline_size string, chassis_model string, car_body_type string, refrigerator_model string,
    hook_number string, purchase_date date, car_original_value double, net_worth double, if_complete int,
    vehicle_weight double, approved_tonnage double, load_tonnage double, light_load_tonnage double,
    heavy_load_tonnage double, over_load_tonnage double, last_picture_id string, car_body_volume double,
    car_body_length double, car_body_width double, car_body_high double, load_state int, owner string,
    owner_phone string, address string, use_property string, car_model string, vehicle_team_number string,
    register_date date, oil_consumption double, gas_consumption double, power_comsumption double,
    work_mileage double, main_oil_consumption double, vice_oil_consumption double, create_user bigint,
    create_time timestamp_ntz, update_user bigint, update_time timestamp_ntz, delete_user bigint,
    delete_time timestamp_ntz, is_delete int, dept_id int, department_id int, enterprise_id string,
    terminal_id string, terminal_sn string, enterprise_name string, audit_user bigint,
    audit_time timestamp_ntz, audit_state int, manage_state string, stop_business_state int,
    manage_user bigint, manage_time timestamp_ntz, manage_reason string, province_id string,
    city_id string, area_id string, terminal_enterprise_name string"""


def build_fleet_snapshot(vehicles: DataFrame, companies: DataFrame, terminals: DataFrame,
                         cards: DataFrame | None = None,
                         params: MigrationParams = DEFAULT_PARAMS) -> DataFrame:
    """The per-vehicle state snapshot of audited, undeleted, operating vehicles.

    All of ``SNAPSHOT_COLUMNS`` and two card flags. Adds the company's region
    and, by terminal serial, the terminal vendor (one vendor per serial: the
    smallest). With register ``cards`` (vehicle_id, state) the register-card
    flag is reset for vehicles whose cards include none valid.
    """
    active = vehicles.where((F.col("dept_id") == params.tenant_id) & (F.col("is_delete") == 0)
                            & (F.col("audit_state") == 1) & (F.col("manage_state") == "1"))
    region = companies.select(F.col("enterprise_id").alias("_eid"), "province_id", "city_id",
                              "area_id").dropDuplicates(["_eid"])
    vendor = first_match(terminals, "terminal_sn", "enterprise_name", "terminal_enterprise_name",
                         key_as="_sn")
    out = (active.join(region, active["enterprise_id"] == region["_eid"], "left").drop("_eid")
           .join(vendor, active["terminal_sn"] == vendor["_sn"], "left").drop("_sn"))
    columns = [name.split() for name in SNAPSHOT_COLUMNS.split(",")]
    out = out.select(*[(F.col(name) if name in out.columns else F.lit(None)).cast(kind).alias(name)
                       for name, kind in columns],
                     F.lit(0).alias("transport_card_status"), F.lit(1).alias("register_card_status"))
    if cards is not None:
        out = expire_cards(out, "vehicle_id", "register_card_status", cards,
                           card_vehicle="vehicle_id", card_state="state")
    return out


def build_fleet_positions(snapshot: DataFrame, positions: DataFrame) -> DataFrame:
    """The snapshot with each vehicle's newest terminal position and its time."""
    newest = latest_positions(positions).select(
        F.col("devid").alias("_devid"), F.col("lng").alias("position_lng"),
        F.col("lat").alias("position_lat"), F.col("speed").alias("position_speed"),
        F.col("time").alias("position_time"))
    return snapshot.join(newest, snapshot["terminal_id"] == newest["_devid"], "left").drop("_devid")


LATEST_DEVICE_POSITIONS_SQL = """
SELECT devid, lng, lat, speed, direction, time, recvtime FROM (
  SELECT *, row_number() OVER (PARTITION BY devid ORDER BY time DESC, recvtime DESC,
    lng DESC NULLS LAST, lat DESC NULLS LAST, speed DESC NULLS LAST, direction DESC NULLS LAST) AS rn
  FROM tbl_posinfo) WHERE rn = 1
"""
