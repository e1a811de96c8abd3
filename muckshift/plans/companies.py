"""Companies: shifted points, short-name aliases and the company target."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from muckshift.functions.codes import decide
from muckshift.functions.geo import parse_number, shift_point
from muckshift.operators.joins import first_match, referenced_by, resolve_users
from muckshift.params import DEFAULT_PARAMS, MigrationParams
from muckshift.plans._sql import shift_sql
from muckshift.plans.sites import in_region
from muckshift.sources.tables import scan_table

HAULIER_TYPE = 3


def company_points(companies: DataFrame) -> DataFrame:
    """Company coordinates held as text, shifted to the web map datum.

    NULL, blank, 'null' or non-numeric text in either coordinate makes both
    outputs NULL.
    """
    x, y = parse_number(F.col("lng")), parse_number(F.col("lat"))
    lng, lat = shift_point(x, y)
    return companies.select("id", lng.alias("lng_shifted"), lat.alias("lat_shifted"))


def reproject_company_points(spark: SparkSession, source: str) -> DataFrame:
    """Each company's point shifted to the web map datum."""
    return company_points(scan_table(spark, source, "tbl_enterprise_info"))


def attach_aliases(companies: DataFrame, dictionary: DataFrame, name: str = "unitname") -> DataFrame:
    """Add ``aliases``: ``short,long`` names from ``dictionary`` by exact full name.

    ``dictionary`` has (full_name, short_name, long_name); a NULL long name
    leaves only the short name; an unknown company gets NULL. The dictionary
    is reduced to one entry per full name first, so no company row repeats.
    """
    entries = (dictionary.where(F.col("full_name").isNotNull())
               .groupBy("full_name")
               .agg(F.min(F.concat_ws(",", "short_name", "long_name")).alias("aliases")))
    out = companies.join(entries, companies[name] == entries["full_name"], "left")
    return out.drop("full_name")


def regulator_links(companies: DataFrame, units: DataFrame) -> DataFrame:
    """(company id, regulator unit id) for hauliers: the units whose area
    code equals the haulier's area code."""
    hauliers = companies.where(F.col("unittype") == HAULIER_TYPE).select(
        F.col("id").alias("tranid"), F.col("area").alias("_area"))
    regs = units.select(F.col("id").alias("unitid"), F.col("deptid").alias("_deptid"))
    return hauliers.join(regs, F.col("_area") == F.col("_deptid"), "inner").select("tranid", "unitid")


def build_companies(companies: DataFrame, sites: DataFrame, units: DataFrame, users: DataFrame,
                    departments: DataFrame, links: DataFrame | None = None,
                    dictionary: DataFrame | None = None,
                    params: MigrationParams = DEFAULT_PARAMS) -> DataFrame:
    """The company target.

    In-city companies (city or area equal to the city code) that are the
    contractor or developer of an in-region site or are a city regulator
    unit, plus the hauliers linked to the root regulator. One row per
    company id. ``links`` is the haulier-regulator link table (tranid,
    unitid); ``departments`` the departments target.
    """
    city = params.city_code
    local_sites = sites.where(in_region(F.col("departmentid"), params))
    city_units = units.where(F.col("deptid") == city)
    in_city = companies.where((F.col("city") == city) | (F.col("area") == city))
    # Contractor and developer of a site come from one read of the row.
    site_companies = local_sites.select(
        F.explode(F.array("sgunitid", "jsunitid")).alias("company"))
    tied = referenced_by(in_city, "id", [(site_companies, "company"), (city_units, "id")])
    links = links if links is not None else regulator_links(companies, units)
    root_hauliers = referenced_by(companies, "id", [
        (links.where(F.col("unitid") == params.root_department), "tranid")])
    chosen = tied.unionByName(root_hauliers).dropDuplicates(["id"])
    regulator = first_match(links, "tranid", "unitid", "regulator_id", key_as="_tranid")
    dept = first_match(departments, "area_id", "id", "department_id", key_as="_area")
    joined = (chosen.join(regulator, chosen["id"] == regulator["_tranid"], "left")
              .join(dept, chosen["area"] == dept["_area"], "left"))
    joined = resolve_users(joined, users, {"create_user": "gluserid"})
    if dictionary is not None:
        joined = attach_aliases(joined, dictionary)
    else:
        joined = joined.withColumn("aliases", F.lit(None).cast("string"))
    x, y = parse_number(F.col("lng")), parse_number(F.col("lat"))
    lng, lat = shift_point(x, y)
    audit = decide([
        (F.col("unittype").isNull(), F.lit(None).cast("int")),
        ((F.col("unittype") == HAULIER_TYPE)
         & F.coalesce(F.col("regulator_id").startswith(params.root_department), F.lit(False)), 0),
    ], default=1)
    return joined.select(
        F.col("id").alias("enterprise_id"),
        F.col("unitname").alias("enterprise_name"),
        F.col("unittype").alias("enterprise_type_id"),
        F.col("create_user").cast("bigint"),
        F.col("province").alias("province_id"),
        F.col("city").alias("city_id"),
        F.col("area").alias("area_id"),
        "address",
        lng.alias("lng"), lat.alias("lat"),
        F.col("addtime").alias("create_time"),
        F.col("xguserid").alias("update_user"),
        F.col("department_id").try_cast("int").alias("department_id"),
        F.lit(0).cast("int").alias("is_delete"),
        audit.cast("int").alias("audit_state"),
        F.lit(params.tenant_id).cast("int").alias("dept_id"),
        F.col("aliases").alias("short_name"),
    )


_X, _Y = "TRY_CAST(lng AS DOUBLE)", "TRY_CAST(lat AS DOUBLE)"
_LNG, _LAT = shift_sql(_X, _Y)

REPROJECT_COMPANY_POINTS_SQL = f"""
SELECT id,
  CASE WHEN isfinite({_X}) AND isfinite({_Y}) THEN {_LNG} END AS lng_shifted,
  CASE WHEN isfinite({_X}) AND isfinite({_Y}) THEN {_LAT} END AS lat_shifted
FROM tbl_enterprise_info
"""
