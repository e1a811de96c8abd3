"""Secondary migration targets: roles and grants, geofences, licences, bank
accounts, areas, site registrations and external ids, contracts, plans,
approvals and permits, fees, bulletins and notices, truck orders and
dispatches.

Each job takes the legacy table(s) as DataFrames plus the users target and,
where needed, the build-site target. Column mappings are stated as data: the
target column and the legacy column (or expression) it comes from.
"""

from __future__ import annotations

from collections.abc import Mapping
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from muckshift.functions.codes import (BULLETIN_TYPE, DISCHARGE_STATE, DISPOSAL_APPLICATION_STATE,
                                       FAIL, NOTICE_AUDIENCE, TRANSPORT_CARD_STATE,
                                       TRANSPORT_PERMIT_STATE, decide, recode)
from muckshift.functions.dates import parse_date, parse_timestamp
from muckshift.functions.geo import ring_json, routes_json
from muckshift.functions.text import classify_keywords, fill_ids, lines_json, pick_exclusive, recode_code_list
from muckshift.operators.joins import lookup_first, resolve_users
from muckshift.operators.keys import assign_keys
from muckshift.operators.latest import latest_per_key
from muckshift.operators.upsert import refresh_tenant
from muckshift.params import DEFAULT_PARAMS, MigrationParams


def rename(df: DataFrame, mapping: Mapping[str, str | Column],
           constants: Mapping[str, object] | None = None) -> DataFrame:
    """Select target columns from legacy columns or expressions, then add constants."""
    cols = [(F.col(src) if isinstance(src, str) else src).alias(dst) for dst, src in mapping.items()]
    cols += [F.lit(v).alias(k) for k, v in (constants or {}).items()]
    return df.select(*cols)


def _tenant(params: MigrationParams) -> dict:
    return {"dept_id": params.tenant_id}


def _tenant_users(df: DataFrame, users: DataFrame, login: str, as_col: str,
                  params: MigrationParams) -> DataFrame:
    """Rows whose ``login`` is a user of the tenant, with that user's id."""
    tenant = users.where(F.col("dept_id") == params.tenant_id).select(
        F.col("username").alias("_login"), F.col("id").alias(as_col))
    return df.join(tenant, df[login] == tenant["_login"], "inner").drop("_login")


# Roles, role links and grants -------------------------------------------------

#: The administrator role as the new platform has it.
ADMIN_ROLE = {
    "name": "系统管理员", "remark": "系统管理员，拥有最高权限", "auth_type": 1,
    "create_time": datetime(2020, 1, 8, 0, 21, 14), "update_time": datetime(2020, 7, 2, 0, 2, 29),
}


def build_roles(groups: DataFrame, params: MigrationParams = DEFAULT_PARAMS) -> DataFrame:
    """Roles from legacy groups, with an authority type from the name, plus
    the administrator role, which replaces a group with its id."""
    others = groups.where(~F.col("group_id").eqNullSafe(params.admin_role_id))
    roles = rename(others, {
        "id": F.col("group_id").cast("bigint"), "name": "name", "remark": "group_desc",
        "create_time": parse_timestamp(F.col("add_date")),
        "update_time": parse_timestamp(F.col("modify_date")),
        "auth_type": classify_keywords(F.col("name")).cast("int"),
    }, {"sys_dept_id": params.tenant_id})
    return seed_rows(roles, [ADMIN_ROLE | {"id": params.admin_role_id, "sys_dept_id": params.tenant_id}])


def seed_rows(df: DataFrame, rows: list[dict]) -> DataFrame:
    """Append literal rows; missing columns are NULL."""
    seeded = df.sparkSession.createDataFrame(
        [tuple(r.get(f.name) for f in df.schema.fields) for r in rows], df.schema)
    return df.unionByName(seeded)


def build_role_links(user_groups: DataFrame, users: DataFrame,
                     params: MigrationParams = DEFAULT_PARAMS) -> DataFrame:
    """(user id, role id) of the tenant's users from legacy group memberships."""
    linked = _tenant_users(user_groups, users, "user_id", "sys_user_id", params)
    return linked.select("sys_user_id", F.col("manager_group_id").cast("int").alias("sys_role_id"))


def administrator_grants(menus: DataFrame, params: MigrationParams = DEFAULT_PARAMS) -> DataFrame:
    """Grants of the administrator role: every menu whose authority type is not '2', '3' or NULL."""
    granted = menus.where(F.col("auth_type").isNotNull() & ~F.col("auth_type").isin("2", "3"))
    return granted.select(F.lit(params.admin_role_id).cast("int").alias("sys_role_id"),
                          F.col("id").cast("int").alias("sys_user_menu_id"))


def rebuild_grants(grants: DataFrame, menus: DataFrame,
                   params: MigrationParams = DEFAULT_PARAMS) -> DataFrame:
    """Replace the administrator role's grants; other roles' grants stay."""
    return refresh_tenant(grants, administrator_grants(menus, params), "sys_role_id", params.admin_role_id)


# Geofences ----------------------------------------------------------------------

def build_geofences(zones: DataFrame, users: DataFrame, start: int,
                    params: MigrationParams = DEFAULT_PARAMS) -> DataFrame:
    """Penalty zones operated by tenant users, rings shifted to the web map
    datum, with new keys above ``start``."""
    owned = _tenant_users(zones, users, "operator", "operator_account", params)
    fences = rename(owned, {
        "name": "reservename", "comment": "rangedesc", "area_id": "enclosureid",
        "coords": ring_json(F.col("lng"), F.col("lat")), "radius": "rad",
        "operator_account": "operator_account",
        "add_date": parse_timestamp(F.col("add_datetime")),
    }, _tenant(params))
    keyed = assign_keys(fences.withColumn("_order", F.concat_ws("|", "area_id", "name", "add_date")),
                        "_order", "id", start)
    return keyed.drop("_order")


def build_fence_rules(fences: DataFrame, params: MigrationParams = DEFAULT_PARAMS) -> DataFrame:
    """One penalty-fence rule per geofence of the tenant."""
    mine = fences.where(F.col("dept_id") == params.tenant_id)
    return rename(mine, {"condition_id": "id", "name": "name", "comment": "comment",
                         "operator_account": "operator_account", "add_date": "add_date"},
                  {"dept_id": params.tenant_id, "alarm_date": 2, "state": 0})


# Registries -----------------------------------------------------------------------

def build_business_licences(licences: DataFrame, params: MigrationParams = DEFAULT_PARAMS) -> DataFrame:
    return rename(licences, {
        "id": "id", "enterprise_id": "companyid", "business_scope": "scope",
        "license_number": "licensenum", "three_one_picture": "thinonepicture",
        "legal_person": "legalperson", "legal_person_id": "idnumber",
        "legal_person_id_picture": "idpicture", "legal_person_phone": "lgphone",
        "create_time": "addtime", "notes": "bak"}, _tenant(params))


def build_bank_accounts(accounts: DataFrame, params: MigrationParams = DEFAULT_PARAMS) -> DataFrame:
    return rename(accounts, {
        "id": "id", "enterprise_id": "dwid", "enterprise_name": "unitname",
        "open_bank_number": "banknum", "open_bank_name": "bankname", "open_bank_account": "account",
        "open_bank_date": parse_timestamp(F.col("opendate")), "open_bank_addr": "bankaddr",
        "create_time": "addtime", "notes": "bak"}, {"is_delete": 0, **_tenant(params)})


def build_areas(areas: DataFrame) -> DataFrame:
    return rename(areas, {
        "id": "id", "area_name": "name", "parent_id": "parent", "leader_name": "fzr",
        "contact_person": "lxr", "contact_phone": "phone", "address": "addr", "level": "llevel",
        "desc": "memo", "sort": "priority", "area_if_valid": "active", "lng": "longitude",
        "lat": "latitude", "moca_lng": "mocalongitude", "moca_lat": "mocalatitude",
        "registrant": "userid", "register_date": "ts", "area_code": "districtcode"})


def build_registrations(sites: DataFrame) -> DataFrame:
    return rename(sites, {"dept_name": "sitename", "area_id": "deptid", "username": "gluserid",
                          "create_time": parse_timestamp(F.col("addtime"))}, {"audit_state": 1})


def build_site_external_ids(sites: DataFrame, registry: DataFrame, departments: DataFrame,
                            params: MigrationParams = DEFAULT_PARAMS) -> DataFrame:
    """Every source site with its external registry number and department;
    one row per site: the latest registry row by creation time."""
    low, high = params.excluded_band
    numeric = F.col("id").try_cast("bigint")
    dept = (departments.where(numeric.isNotNull() & ((numeric < low) | (numeric > high)))
            .groupBy("area_id").agg(F.min(numeric).cast("int").alias("department_id")))
    reg = registry.select(F.col("prj_id").alias("_prj"), F.col("bsiteno").alias("external_site_id"),
                          "create_time")
    joined = (sites.join(reg, sites["prj_id"] == reg["_prj"], "left")
              .join(dept, sites["departmentid"] == dept["area_id"], "left"))
    latest = latest_per_key(joined.select(F.col("id").alias("site_id"), "external_site_id",
                                          "create_time", "department_id"),
                            ["site_id"], [F.col("create_time"), F.col("external_site_id")])
    return latest.withColumn("dept_id", F.lit(params.tenant_id))


# Contracts and plans --------------------------------------------------------------

def build_disposal_contracts(contracts: DataFrame, sites: DataFrame, users: DataFrame,
                             params: MigrationParams = DEFAULT_PARAMS) -> DataFrame:
    resolved = resolve_users(contracts, users, {"create_user": "djuserid", "audit_user": "qruserid"})
    with_site = lookup_first(resolved, "buildingsiteid", sites, "build_site_id", "department_id",
                             "department_id", unique=True)
    return rename(with_site, {
        "id": "id", "build_site_id": "buildingsiteid",
        "garbage_type": recode_code_list(F.col("garbagetype")),
        "disposal_start_date": parse_date(F.col("disposalstartdate")),
        "disposal_end_date": parse_date(F.col("disposalenddate")),
        "start_date": parse_date(F.col("startdate")), "end_date": parse_date(F.col("enddate")),
        "create_user": "create_user", "create_time": parse_timestamp(F.col("addtime")),
        "audit_user": "audit_user", "audit_time": parse_timestamp(F.col("confirmtime")),
        "audit_state": "state", "department_id": "department_id"}, _tenant(params))


def build_waste_plans(plans: DataFrame, sites: DataFrame, users: DataFrame,
                      params: MigrationParams = DEFAULT_PARAMS) -> DataFrame:
    resolved = resolve_users(plans, users, {"create_user": "djuserid"})
    with_site = lookup_first(resolved, "buildingsiteid", sites, "build_site_id", "department_id",
                             "department_id", unique=True)
    return rename(with_site, {
        "id": "id", "build_site_id": "buildingsiteid",
        "garbage_type": recode_code_list(F.col("garbagetype")),
        "start_date": parse_date(F.col("startdate")), "end_date": parse_date(F.col("enddate")),
        "create_user": "create_user", "create_time": parse_timestamp(F.col("addtime")),
        "department_id": "department_id"}, {**_tenant(params), "is_delete": 0, "audit_state": 1})


# Approvals and permits ------------------------------------------------------------

def build_discharge_approvals(permits: DataFrame, sites: DataFrame, users: DataFrame,
                              strict: bool = False,
                              params: MigrationParams = DEFAULT_PARAMS) -> DataFrame:
    """Discharge permits with issuer, site department and type, and the
    applying company: the site's contractor or developer when the other is
    blank. Unlisted states give NULL, or fail with ``strict``."""
    resolved = resolve_users(permits, users, {"issue_user": "djuserid"})
    site = sites.select(F.col("build_site_id").alias("_site"), "department_id", "build_site_type",
                        "construction_enterprise_id", "build_enterprise_id")
    joined = resolved.join(site, resolved["buildingsiteid"] == site["_site"], "left")
    return rename(joined, {
        "id": "id", "build_site_id": "buildingsiteid",
        "start_date": parse_date(F.col("startdate")), "end_date": parse_date(F.col("enddate")),
        "issue_user": "issue_user", "issue_time": parse_timestamp(F.col("addtime")),
        "invalid_time": parse_timestamp(F.col("cancel_datetime")),
        "state": recode(F.col("state"), DISCHARGE_STATE, other=FAIL if strict else None, cast="int"),
        "department_id": "department_id", "build_site_type": "build_site_type",
        "apply_enterprise_id": pick_exclusive(F.col("construction_enterprise_id"),
                                              F.col("build_enterprise_id")),
    }, {**_tenant(params), "area_id": params.city_code})


def build_transport_approvals(applications: DataFrame, permits: DataFrame, users: DataFrame,
                              params: MigrationParams = DEFAULT_PARAMS) -> DataFrame:
    """Every transport-permit application with its permit, if any; the state
    comes from the permit (no permit gives NULL)."""
    permit = resolve_users(permits, users, {"_issuer": "djuserid"}).select(
        F.col("applyid").alias("_app"), F.col("_issuer").alias("create_user"),
        F.col("addtime").alias("_permit_added"), F.col("startdate").alias("_start"),
        F.col("enddate").alias("_end"), F.col("cancel_datetime").alias("_cancel"),
        F.col("state").alias("_state"), F.col("issuingunit").alias("_unit"))
    joined = applications.join(permit, applications["id"] == permit["_app"], "left")
    resolved = resolve_users(joined, users, {"apply_user": "applyuserid",
                                             "approval_user": "approvalaccount"})
    return rename(resolved, {
        "id": "id", "area_id": "jgunitid", "apply_user": "apply_user",
        "apply_time": parse_timestamp(F.col("applydate")), "create_user": "create_user",
        "create_time": parse_timestamp(F.col("_permit_added")), "approval_user": "approval_user",
        "approval_time": parse_timestamp(F.col("approvaltime")),
        "start_date": parse_date(F.col("_start")), "end_date": parse_date(F.col("_end")),
        "invalid_time": parse_timestamp(F.col("_cancel")),
        "state": recode(F.col("_state"), TRANSPORT_PERMIT_STATE, other=0, cast="int"),
        "department_id": "_unit"}, _tenant(params))


def disposal_approval_state(application: Column, permit: Column) -> Column:
    """Either state NULL gives NULL; a revoked permit (1) gives 5; otherwise
    the application state's approval state (unlisted: NULL)."""
    return decide([(application.isNull() | permit.isNull(), F.lit(None).cast("int")),
                   (permit == 1, 5)],
                  default=recode(application, DISPOSAL_APPLICATION_STATE, cast="int"))


def build_disposal_approvals(applications: DataFrame, permits: DataFrame, users: DataFrame,
                             new_id: Column | None = None,
                             params: MigrationParams = DEFAULT_PARAMS) -> DataFrame:
    """Every disposal-site permit with its application, if any (a right
    join); permits without an id get a generated one."""
    app = applications.select(*[F.col(c).alias(f"a_{c}") for c in applications.columns])
    joined = app.join(permits, app["a_id"] == permits["applyid"], "right")
    resolved = resolve_users(joined, users, {"invalid_user": "djuserid", "apply_user": "a_applyuserid",
                                             "approval_user": "a_approvalaccount",
                                             "public_user": "a_publicaccount"})
    return rename(resolved, {
        "id": fill_ids(F.col("id"), new_id), "area_id": F.coalesce("a_jgunitid", F.lit(params.city_code)),
        "disposal_site_id": "disposalsiteid", "apply_user": "apply_user",
        "apply_time": parse_date(F.col("a_applydate")), "issue_time": parse_date(F.col("lssuingdate")),
        "create_time": parse_timestamp(F.col("a_addtime")), "approval_user": "approval_user",
        "start_date": parse_date(F.col("startdate")), "end_date": parse_date(F.col("enddate")),
        "public_user": "public_user", "public_time": parse_timestamp(F.col("a_publictime")),
        "invalid_user": "invalid_user", "invalid_time": parse_timestamp(F.col("cancel_datetime")),
        "state": disposal_approval_state(F.col("a_state"), F.col("state")),
        "department_id": "issuingunit"}, _tenant(params))


def build_transport_cards(cards: DataFrame, units: DataFrame, users: DataFrame,
                          params: MigrationParams = DEFAULT_PARAMS) -> DataFrame:
    """Vehicle transport permits issued by a known regulator outside the other
    cities' band and the excluded units; dates cut to days."""
    low, high = params.excluded_band
    numeric = F.col("_unit").try_cast("bigint")
    issuers = units.select(F.col("id").alias("_unit")).where(
        numeric.isNotNull() & ~numeric.between(low, high)
        & ~numeric.isin(list(params.excluded_departments)))
    issued = cards.join(issuers, cards["issuingunit"] == issuers["_unit"], "inner")
    resolved = resolve_users(issued, users, {"create_user": "djuserid"})
    return rename(resolved, {
        "vehicle_id": "cid", "transport_enterprise_id": "ysqyid",
        "issuance_enterprise_id": "_unit", "issuance_date": parse_date(F.col("lssuingdate")),
        "start_date": parse_date(F.col("startdate")), "end_date": parse_date(F.col("enddate")),
        "state": recode(F.col("state"), TRANSPORT_CARD_STATE, other=0, on_null=0, cast="int"),
        "invalid_date": parse_date(F.col("cancel_datetime")), "create_user": "create_user",
        "create_time": parse_date(F.col("addtime")), "department_id": "_unit"}, _tenant(params))


# Fees, bulletins, notices, orders and dispatches ---------------------------------------

def build_service_fees(fees: DataFrame, vehicles: DataFrame,
                       params: MigrationParams = DEFAULT_PARAMS) -> DataFrame:
    """Service fees with the vehicle's plate; fees without a plate are dropped."""
    plates = vehicles.select(F.col("cid").alias("_vcid"), F.col("no").alias("car_card_number"))
    joined = fees.join(plates, fees["cid"] == plates["_vcid"], "left")
    kept = joined.where(F.col("car_card_number") != "")
    return rename(kept, {"id": "id", "vehicle_id": "cid", "car_card_number": "car_card_number",
                         "payment_time": "payment_time", "service_fee": "service_fee"},
                  {"is_delete": 0, **_tenant(params)})


def build_bulletins(bulletins: DataFrame, users: DataFrame,
                    params: MigrationParams = DEFAULT_PARAMS) -> DataFrame:
    published = _tenant_users(bulletins, users, "publicaccount", "create_user", params)
    return rename(published, {
        "id": "id", "info_type": recode(F.col("infotype"), BULLETIN_TYPE, other=-1, cast="int"),
        "title": "title", "content": "content", "create_user": "create_user"},
        {"is_delete": 0, **_tenant(params)})


def build_notices(notices: DataFrame, users: DataFrame,
                  params: MigrationParams = DEFAULT_PARAMS) -> DataFrame:
    published = _tenant_users(notices, users, "publicaccount", "create_user", params)
    return rename(published, {
        "id": "id", "title": "title", "content": "content",
        "notice_object_type": recode(F.col("objecttype"), NOTICE_AUDIENCE, other=-1, cast="int"),
        "create_user": "create_user"}, {"is_delete": 0, **_tenant(params)})


def build_notice_recipients(notices: DataFrame, params: MigrationParams = DEFAULT_PARAMS) -> DataFrame:
    return rename(notices, {"notice_id": "id", "receive_user": "driveruserid"}, _tenant(params))


def build_truck_orders(orders: DataFrame, users: DataFrame,
                       params: MigrationParams = DEFAULT_PARAMS) -> DataFrame:
    placed = _tenant_users(orders, users, "aboutcaruser", "create_user", params)
    return rename(placed, {
        "id": "id", "transportation_contract_id": "qyhyid",
        "start_date": parse_date(F.col("startdate")), "end_date": parse_date(F.col("enddate")),
        "create_user": "create_user", "create_time": parse_timestamp(F.col("addtime"))},
        {"is_delete": 0, **_tenant(params)})


def dispatch_state(dispatch: Column, sign: Column) -> Column:
    """Dispatch state NULL gives NULL; sign-off 1 gives 4, 2 gives 5;
    dispatch 2 gives 3; otherwise 0."""
    return decide([(dispatch.isNull(), F.lit(None).cast("int")), (sign == 1, 4), (sign == 2, 5),
                   (dispatch == 2, 3)], default=0)


def build_truck_dispatches(dispatches: DataFrame, signs: DataFrame,
                           params: MigrationParams = DEFAULT_PARAMS) -> DataFrame:
    """Dispatch rows with their sign-off (joined on the order alone, as the
    legacy data links them) and the merged state."""
    sign = signs.select(F.col("sendcarid").alias("_order"), F.col("state").alias("_sign"),
                        F.col("endtime").alias("_end"))
    joined = dispatches.join(sign, dispatches["sendcarid"] == sign["_order"], "left")
    return rename(joined, {
        "transportation_contract_id": "qyhyid", "order_car_id": "sendcarid", "vehicle_id": "cid",
        "start_date": parse_date(F.col("startdate")), "end_date": parse_date(F.col("enddate")),
        "order_time": parse_timestamp(F.col("ordertime")),
        "end_time": parse_timestamp(F.col("_end")),
        "state": dispatch_state(F.col("state"), F.col("_sign")).cast("int")}, _tenant(params))


# Register-card applications and their per-vehicle states ---------------------------------

def open_applications(applications: DataFrame) -> DataFrame:
    """The card applications that move to the new platform: those in states 0 to 2."""
    return applications.where(F.col("state").isin(0, 1, 2))


def build_card_applications(applications: DataFrame, cards: DataFrame, sites: DataFrame,
                            users: DataFrame, params: MigrationParams = DEFAULT_PARAMS) -> DataFrame:
    """Register-card applications in states 0-2, with applicant, site
    department, JSON routes and the vehicle type and involvement flag of the
    application's cards (``cards`` is the register-card target after its
    unknown vehicle types were cleared); a missing type becomes 0.

    Of several cards the one with the smallest known type, then flag, counts,
    so an application never repeats.
    """
    resolved = resolve_users(open_applications(applications), users, {"apply_user_account": "applyuserid"})
    with_site = lookup_first(resolved, "buildingsiteid", sites, "build_site_id", "department_id",
                             "department_id", unique=True)
    kind, flag = F.col("vehicle_type_id"), F.col("is_invol")
    per_app = (cards.where(F.col("apply_id").isNotNull()).groupBy("apply_id")
               .agg(F.min(F.struct(kind.isNull().alias("_no_type"), kind, flag.isNull().alias("_no_flag"), flag))
                    .alias("_card")))
    joined = with_site.join(per_app, with_site["id"] == per_app["apply_id"], "left")
    return rename(joined, {
        "id": "id", "transport_enterprise_id": "transportunitid", "build_enterprise_id": "builderid",
        "construction_enterprise_id": "constructionid", "clean_contract_id": "transid",
        "build_site_id": "buildingsiteid", "disposal_type": "disposaltype",
        "disposal_site_id": "disposalsiteid", "disposal_enterprise_id": "disposalunitid",
        "plan_line_desc": lines_json(F.col("drivingline")),
        "coords": routes_json(F.col("lng"), F.col("lat")), "garbage_type": "garbagetype",
        "expect_transport_number": "transportnum", "start_date": parse_date(F.col("begindate")),
        "disposal_contract": "disposalconid", "transport_plan": "taskplan",
        "environment_agreement": "greenpact", "apply_user_account": "apply_user_account",
        "apply_date": parse_timestamp(F.col("applytime")), "state": "state",
        "department_id": "department_id", "annex_path": "url", "is_invol": F.col("_card.is_invol"),
        "vehicle_type_id": F.coalesce(F.col("_card.vehicle_type_id"), F.lit(0)).cast("int"),
    }, _tenant(params))


def build_card_states(details: DataFrame, cards: DataFrame, applications: DataFrame,
                      params: MigrationParams = DEFAULT_PARAMS) -> DataFrame:
    """State of each vehicle on an application, once for each card issued to
    it for that application: 3 for a card in state 1, else 1; a vehicle
    without a card has one row with state 0.

    ``applications`` is the application target; vehicles of others are left out.
    """
    known = applications.select(F.col("id").alias("applyid"))
    chosen = details.where(F.col("state").isin(0, 1)).join(known, "applyid", "left_semi").drop("state")
    issued = cards.select("applyid", "cid", F.col("state").alias("_state"), F.lit(True).alias("_issued"))
    state = decide([(F.col("_issued").isNull(), 0), (F.col("_state") == 1, 3)], default=1)
    return rename(chosen.join(issued, ["applyid", "cid"], "left"), {
        "apply_id": "applyid", "vehicle_id": "cid", "state": state.cast("int"), "return_cause": "reason"},
        _tenant(params))


# Disposal sites ---------------------------------------------------------------------------

def site_permits(dump_sites: DataFrame) -> DataFrame:
    """The permits listed in each disposal site's row, one row each, with the site's id as ``disposalsiteid``."""
    return dump_sites.select(F.col("id").alias("disposalsiteid"), F.explode("permits").alias("_permit")).select(
        "disposalsiteid", "_permit.*")


def build_disposal_sites(dump_sites: DataFrame, permits: DataFrame, units: DataFrame,
                         users: DataFrame, params: MigrationParams = DEFAULT_PARAMS) -> DataFrame:
    """In-city disposal sites, one row each, flagged by active permit.

    ``permit_state`` is 0 when a disposal permit in state 0 names the
    site, else 1. Sites of the excluded district stay only when they have
    such a permit. Creator, editor, enabler and stopper are resolved to user
    ids; the department is the smallest regulator unit of the site's area
    outside the other cities' band and the excluded units, by default the
    root department.
    """
    from muckshift.functions.codes import DISPOSAL_SITE_AUDIT
    from muckshift.functions.geo import shift_point
    from muckshift.functions.text import city_code, province_code
    from muckshift.operators.joins import keys_present

    active = permits.where(F.col("state") == 0)
    flagged = keys_present(dump_sites, "id", [(active, "disposalsiteid")], "_permitted")
    area = F.col("departmentid")
    kept = flagged.where(area.rlike(rf"^{params.city_prefix}[0-9]{{2}}\z")
                         & ((area != params.excluded_area) | F.col("_permitted")))
    low, high = params.excluded_band
    numeric = F.col("id").try_cast("bigint")
    regulators = (units.where(numeric.isNotNull() & ~numeric.between(low, high)
                              & ~numeric.isin(list(params.excluded_departments)))
                  .groupBy(F.col("deptid").alias("_area"))
                  .agg(F.min(numeric).alias("_dept")))
    joined = kept.join(regulators, kept["departmentid"] == regulators["_area"], "left")
    resolved = resolve_users(joined, users, {"create_user": "djuserid", "update_user": "xguserid",
                                             "enable_user": "enable_userid",
                                             "stop_user": "stop_userid"})
    lng, lat = shift_point(F.col("longitude"), F.col("latitude"))
    return rename(resolved, {
        "disposal_site_id": "id", "disposal_site_name": "name", "disposal_type": "type",
        "area_id": "departmentid", "disposal_enterprise_id": "czunitid", "address": "address",
        "lat": lat, "lng": lng, "radius": "radius", "area_range": "qyscope", "leader_name": "contact",
        "leader_phone": "phone", "disposal_picture": "imgurl", "create_time": "add_datetime",
        "create_user": F.col("create_user").cast("bigint"), "update_user": F.col("update_user").cast("bigint"),
        "update_time": "modifytime", "notes": "bak", "province_id": province_code(area), "city_id": city_code(area),
        "department_id": F.coalesce(F.col("_dept"), F.lit(int(params.root_department))).cast("int"),
        "audit_state": recode(F.col("state"), DISPOSAL_SITE_AUDIT, other=2, cast="int"),
        "dept_id": F.lit(params.tenant_id), "enable_time": "enable_time", "stop_time": "stop_time",
        "enable_user": F.col("enable_user").cast("bigint"), "stop_user": F.col("stop_user").cast("bigint"),
        "permit_state": F.when(F.col("_permitted"), 0).otherwise(1),
        "state": "state"})
