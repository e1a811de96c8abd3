"""Regulator units: departments target, one-level paths, the tree under the
city regulator and full ancestor paths."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from muckshift.functions.dates import parse_timestamp
from muckshift.functions.text import int_or_zero, one_level_path
from muckshift.operators.hierarchy import ancestor_paths, direct_children
from muckshift.operators.joins import resolve_users
from muckshift.params import DEFAULT_PARAMS, MigrationParams
from muckshift.sources.tables import scan_table


def unit_paths(units: DataFrame) -> DataFrame:
    """One-level path plus integer parent and deletion state of each unit.

    NULL or blank parent and state give 0; other non-numeric text NULL.
    """
    return units.select(
        "id",
        one_level_path(F.col("id"), F.col("parentid")).alias("path"),
        int_or_zero(F.col("parentid"), "bigint").alias("parent_id"),
        int_or_zero(F.col("state"), "int").alias("is_deleted"),
    )


def department_paths(spark: SparkSession, source: str) -> DataFrame:
    """Every regulator unit with its one-level path and cleaned parent and state."""
    return unit_paths(scan_table(spark, source, "tbl_supervisionunit"))


DEPARTMENT_PATHS_SQL = """
SELECT id,
       CASE WHEN parentid IS NOT NULL AND parentid <> '' THEN '/' || parentid || '/' || id || '/'
            ELSE '/' || id || '/' END AS path,
       CASE WHEN parentid IS NULL OR parentid = '' THEN 0
            WHEN regexp_full_match(parentid, '[0-9]+') THEN TRY_CAST(parentid AS BIGINT) END AS parent_id,
       CASE WHEN state IS NULL OR state = '' THEN 0
            WHEN regexp_full_match(state, '[0-9]+') THEN TRY_CAST(state AS INTEGER) END AS is_deleted
FROM tbl_supervisionunit
"""


def build_departments(units: DataFrame, users: DataFrame,
                      params: MigrationParams = DEFAULT_PARAMS) -> DataFrame:
    """The departments target: units created by a user of the tenant.

    ``users`` is the users target (``username``, ``id``, ``dept_id``).
    """
    tenant_users = users.where(F.col("dept_id") == params.tenant_id)
    creators = tenant_users.select(F.col("username").alias("_creator"))
    chosen = units.join(creators, units["djuserid"] == creators["_creator"], "left_semi")
    resolved = resolve_users(chosen, users, {"create_user": "djuserid", "update_user": "xguserid"})
    return resolved.select(
        "id",
        F.col("unitname").alias("name"),
        int_or_zero(F.col("parentid"), "int").alias("parent_id"),
        F.col("lng").alias("longitude"),
        F.col("lat").alias("latitude"),
        F.col("deptid").alias("area_id"),
        parse_timestamp(F.col("addtime"), date_only_allowed=False).alias("create_time"),
        F.col("create_user").cast("bigint"),
        parse_timestamp(F.col("modifytime"), date_only_allowed=False).alias("update_time"),
        F.col("update_user").cast("bigint"),
        int_or_zero(F.col("state"), "int").alias("is_deleted"),
        one_level_path(F.col("id"), F.col("parentid")).alias("path"),
        F.lit(params.tenant_id).cast("int").alias("dept_id"),
    )


def units_under_root(spark: SparkSession, source: str,
                     params: MigrationParams = DEFAULT_PARAMS) -> DataFrame:
    """The city regulator and its direct child units with joined names."""
    units = scan_table(spark, source, "tbl_supervisionunit")
    out = direct_children(units, params.root_department)
    return out.select("id", "unitname", "parentid", "parent_name", "full_name")


UNITS_UNDER_ROOT_SQL = """
SELECT u.id, u.unitname, u.parentid, p.unitname AS parent_name,
       CASE WHEN p.unitname IS NOT NULL AND u.unitname IS NOT NULL THEN p.unitname || u.unitname
            ELSE u.unitname END AS full_name
FROM tbl_supervisionunit u LEFT JOIN tbl_supervisionunit p ON p.id = u.parentid
WHERE u.id = '410001' OR u.parentid = '410001'
"""


def department_full_paths(spark: SparkSession, source: str) -> DataFrame:
    """Full ancestor path and depth of every regulator unit."""
    return ancestor_paths(scan_table(spark, source, "tbl_supervisionunit"))


DEPARTMENT_FULL_PATHS_SQL = """
WITH RECURSIVE walk(id, cur, path, depth, seen, stop) AS (
    SELECT id, parentid, id || '/', 1, [id], false FROM tbl_supervisionunit
    UNION ALL
    SELECT w.id, u.parentid, u.id || '/' || w.path, w.depth + 1, list_append(w.seen, u.id),
           list_contains(w.seen, u.id)
    FROM walk w JOIN tbl_supervisionunit u ON u.id = w.cur
    WHERE NOT w.stop
),
ends AS (
    SELECT w.*, EXISTS (SELECT 1 FROM tbl_supervisionunit u WHERE u.id = w.cur) AS cur_is_unit
    FROM walk w
),
cyclic AS (SELECT DISTINCT id FROM walk WHERE stop)
SELECT u.id,
       CASE WHEN c.id IS NOT NULL THEN NULL
            WHEN e.cur IS NULL OR e.cur = '' THEN '/' || e.path
            ELSE '/' || e.cur || '/' || e.path END AS path,
       CASE WHEN c.id IS NOT NULL THEN NULL ELSE e.depth END AS depth
FROM tbl_supervisionunit u
LEFT JOIN cyclic c ON c.id = u.id
LEFT JOIN ends e ON e.id = u.id AND NOT e.cur_is_unit AND NOT e.stop
"""
