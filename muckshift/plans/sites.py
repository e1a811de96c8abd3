"""Building sites: coordinates, polygons, regions, applicants, keys, the
build-site target and its permit flag."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from muckshift.functions.codes import SITE_CANCELLED, SITE_GRADE, SITE_TYPE, recode
from muckshift.functions.geo import polygon_json, shift_point
from muckshift.functions.text import city_code, pick_exclusive, province_code
from muckshift.operators.joins import not_referenced_by, resolve_users, set_where_exists
from muckshift.operators.keys import assign_keys
from muckshift.params import DEFAULT_PARAMS, MigrationParams
from muckshift.plans._sql import polygon_sql
from muckshift.sources.tables import scan_table


def in_region(area, params: MigrationParams = DEFAULT_PARAMS):
    """In-city area codes, minus the excluded district."""
    return area.startswith(params.city_prefix) & (area != params.excluded_area)


def reproject_site_points(spark: SparkSession, source: str) -> DataFrame:
    """Each site's point shifted to the web map datum."""
    sites = scan_table(spark, source, "tbl_dregs_source_location")
    lng, lat = shift_point(F.col("longitude"), F.col("latitude"))
    return sites.select("id", lng.alias("lng"), lat.alias("lat"))


REPROJECT_SITE_POINTS_SQL = """
SELECT id,
  (sqrt(longitude*longitude + latitude*latitude) + 0.00002*sin(latitude*pi()*3000.0/180.0))
    * cos(atan2(latitude, longitude) + 0.000003*cos(longitude*pi()*3000.0/180.0)) + 0.0065 AS lng,
  (sqrt(longitude*longitude + latitude*latitude) + 0.00002*sin(latitude*pi()*3000.0/180.0))
    * sin(atan2(latitude, longitude) + 0.000003*cos(longitude*pi()*3000.0/180.0)) + 0.006 AS lat
FROM tbl_dregs_source_location
"""


def reproject_site_polygons(spark: SparkSession, source: str) -> DataFrame:
    """Each site's scope polygon as JSON of shifted points."""
    sites = scan_table(spark, source, "tbl_dregs_source_location")
    return sites.select("id", polygon_json(F.col("qyscope")).alias("area_range"))


def derive_site_regions(spark: SparkSession, source: str) -> DataFrame:
    """Province and city codes from each site's area code."""
    sites = scan_table(spark, source, "tbl_dregs_source_location")
    return sites.select("id", "departmentid",
                        province_code(F.col("departmentid")).alias("province_id"),
                        city_code(F.col("departmentid")).alias("city_id"))


DERIVE_SITE_REGIONS_SQL = """
SELECT id, departmentid,
       substr(departmentid, 1, 2) || '0000' AS province_id,
       substr(departmentid, 1, 4) || '00' AS city_id
FROM tbl_dregs_source_location
"""


def site_applicant(spark: SparkSession, source: str) -> DataFrame:
    """The applying company of each site: contractor or developer, when the other is blank."""
    sites = scan_table(spark, source, "tbl_dregs_source_location")
    return sites.select("id", "sgunitid", "jsunitid",
                        pick_exclusive(F.col("sgunitid"), F.col("jsunitid"))
                        .alias("apply_enterprise_id"))


SITE_APPLICANT_SQL = """
SELECT id, sgunitid, jsunitid,
       CASE WHEN jsunitid = '' THEN sgunitid WHEN sgunitid = '' THEN jsunitid END AS apply_enterprise_id
FROM tbl_dregs_source_location
"""


def sites_without_contracts(spark: SparkSession, source: str) -> DataFrame:
    """Building sites that no transport contract refers to."""
    sites = scan_table(spark, source, "tbl_dregs_source_location")
    contracts = scan_table(spark, source, "tbl_transportation_contract")
    out = not_referenced_by(sites, "id", contracts, "buildingsiteid")
    return out.select("id", "name", "departmentid")


SITES_WITHOUT_CONTRACTS_SQL = """
SELECT id, name, departmentid FROM tbl_dregs_source_location s
WHERE NOT EXISTS (SELECT 1 FROM tbl_transportation_contract c
                  WHERE c.buildingsiteid IS NOT NULL AND c.buildingsiteid = s.id)
"""


def site_roles(sites: DataFrame, params: MigrationParams = DEFAULT_PARAMS) -> DataFrame:
    """(company, site, role) for every in-region site naming a company as
    contractor (``sgunitid``) or developer (``jsunitid``)."""
    local = sites.where(in_region(F.col("departmentid"), params))
    # Both roles of a site come from one read of the row.
    both = F.array(
        F.struct(F.col("sgunitid").alias("company"), F.lit(True).alias("contractor"),
                 F.lit(False).alias("developer")),
        F.struct(F.col("jsunitid").alias("company"), F.lit(False).alias("contractor"),
                 F.lit(True).alias("developer")))
    roles = local.select(F.col("id").alias("site"), F.inline(both))
    roles = roles.select("company", "site", "contractor", "developer")
    return roles.where(F.col("company").isNotNull() & (F.col("company") != ""))


def companies_with_site_roles(spark: SparkSession, source: str,
                              params: MigrationParams = DEFAULT_PARAMS) -> DataFrame:
    """Companies acting as contractor or developer of at least one in-region site."""
    companies = scan_table(spark, source, "tbl_enterprise_info")
    sites = scan_table(spark, source, "tbl_dregs_source_location")
    per_company = (site_roles(sites, params).groupBy("company")
                   .agg(F.max("contractor").alias("as_contractor"),
                        F.max("developer").alias("as_developer"),
                        F.count_distinct("site").alias("site_count")))
    out = companies.select("id").join(per_company, F.col("id") == F.col("company"), "inner")
    return out.select("id", "as_contractor", "as_developer", "site_count")


COMPANIES_WITH_SITE_ROLES_SQL = """
WITH local AS (
  SELECT * FROM tbl_dregs_source_location
  WHERE departmentid LIKE '4101%' AND departmentid <> '410122'
), roles AS (
  SELECT sgunitid AS company, id AS site, true AS c, false AS d FROM local
  UNION ALL SELECT jsunitid, id, false, true FROM local
)
SELECT e.id, bool_or(r.c) AS as_contractor, bool_or(r.d) AS as_developer,
       count(DISTINCT r.site) AS site_count
FROM tbl_enterprise_info e JOIN roles r ON r.company = e.id
WHERE r.company <> ''
GROUP BY e.id
"""


def assign_site_keys(sites: DataFrame, start: int) -> DataFrame:
    """Dense integer keys for sites, above the target's highest key ``start``."""
    return assign_keys(sites.select("id"), "id", "site_key", start)


def site_departments(departments: DataFrame, params: MigrationParams = DEFAULT_PARAMS) -> DataFrame:
    """Area code -> smallest department id whose numeric id lies outside the
    band of other cities' regulators."""
    low, high = params.excluded_band
    numeric = F.col("id").try_cast("bigint")
    eligible = departments.where(numeric.isNotNull() & ((numeric < low) | (numeric > high)))
    return (eligible.where(F.col("area_id").isNotNull()).groupBy("area_id")
            .agg(F.min(numeric).cast("int").alias("department_id")))


def build_sites(sites: DataFrame, departments: DataFrame, users: DataFrame,
                params: MigrationParams = DEFAULT_PARAMS) -> DataFrame:
    """The build-site target: in-city sites that belong to a department.

    ``departments`` is the departments target, ``users`` the users target.
    """
    local = sites.where(in_region(F.col("departmentid"), params))
    areas = site_departments(departments, params)
    with_dept = local.join(areas, local["departmentid"] == areas["area_id"], "inner").drop("area_id")
    resolved = resolve_users(with_dept, users, {"create_user": "djuserid"})
    lng, lat = shift_point(F.col("longitude"), F.col("latitude"))
    return resolved.select(
        F.col("id").alias("build_site_id"),
        F.col("name").alias("build_site_name"),
        F.col("short_name").alias("build_site_short_name"),
        recode(F.col("type"), SITE_TYPE, other=0, cast="int").alias("build_site_type"),
        F.col("departmentid").alias("area_id"),
        F.col("sgunitid").alias("construction_enterprise_id"),
        F.col("jsunitid").alias("build_enterprise_id"),
        "address",
        lng.alias("lng"),
        lat.alias("lat"),
        "radius",
        polygon_json(F.col("qyscope")).alias("area_range"),
        recode(F.col("state"), SITE_CANCELLED, other=None, cast="int").alias("is_cancelled"),
        F.col("create_user").cast("bigint"),
        F.col("add_datetime").alias("create_time"),
        F.col("cancel_datetime").alias("cancel_time"),
        F.col("modifytime").alias("update_time"),
        province_code(F.col("departmentid")).alias("province_id"),
        city_code(F.col("departmentid")).alias("city_id"),
        "department_id",
        F.lit(0).cast("int").alias("is_delete"),
        F.lit(params.tenant_id).cast("int").alias("dept_id"),
        F.lit(1).cast("int").alias("audit_state"),
        recode(F.col("grade_type"), SITE_GRADE, other=3, on_null=3, cast="int").alias("grade_type"),
    )


def flag_site_permits(sites: DataFrame, approvals: DataFrame, approved_state: int = 5) -> DataFrame:
    """Set ``permit_state`` to '1' on sites holding an approval in ``approved_state``."""
    out = set_where_exists(sites, "build_site_id", approvals, "build_site_id", "permit_state", "1",
                           condition=F.col("state") == approved_state)
    return out.select(*sites.columns)


REPROJECT_SITE_POLYGONS_SQL = f"""
SELECT id, {polygon_sql("qyscope")} AS area_range FROM tbl_dregs_source_location
"""
