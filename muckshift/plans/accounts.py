"""User accounts, roles and role links of the tenant."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from muckshift.functions.codes import USER_STATUS, recode
from muckshift.functions.digest import random_salt, reorder_digest, salted_password
from muckshift.functions.text import classify_keywords, code_in_range
from muckshift.operators.flags import remove_links_of, update_where
from muckshift.operators.keys import assign_keys
from muckshift.params import DEFAULT_PARAMS, MigrationParams
from muckshift.sources.tables import scan_table

REGULATOR_TYPE = 9


def org_routing(user_type: Column, org: Column, root_department: str) -> tuple[Column, Column]:
    """(company id, department id) of a member by user type.

    Type 9 users belong to the regulator department ``org``; any other known
    type belongs to company ``org`` and to the root department; a NULL type
    routes nowhere.
    """
    enterprise = F.when(user_type.isNotNull() & (user_type != REGULATOR_TYPE), org)
    department = (F.when(user_type == REGULATOR_TYPE, org)
                  .when(user_type.isNotNull(), F.lit(root_department)))
    return enterprise, department


def user_org_routing(spark: SparkSession, source: str,
                     params: MigrationParams = DEFAULT_PARAMS) -> DataFrame:
    """Each member's organisation id routed to a company or a department."""
    members = scan_table(spark, source, "member_info")
    enterprise, department = org_routing(F.col("ext_int_9"), F.col("ext_string_9"),
                                         params.root_department)
    return members.select("user_id", "ext_int_9", enterprise.alias("enterprise_id"),
                          department.alias("department_id"))


USER_ORG_ROUTING_SQL = """
SELECT user_id, ext_int_9,
       CASE WHEN ext_int_9 IS NOT NULL AND ext_int_9 <> 9 THEN ext_string_9 END AS enterprise_id,
       CASE WHEN ext_int_9 = 9 THEN ext_string_9
            WHEN ext_int_9 IS NOT NULL THEN '410001' END AS department_id
FROM member_info
"""


def validate_driver_departments(spark: SparkSession, source: str,
                                params: MigrationParams = DEFAULT_PARAMS) -> DataFrame:
    """Regulator users' department codes: missing 0, outside the district range -1."""
    members = scan_table(spark, source, "member_info").where(F.col("ext_int_9") == REGULATOR_TYPE)
    low, high = params.driver_departments
    return members.select("user_id", code_in_range(F.col("ext_string_9"), low, high)
                          .alias("department_code"))


VALIDATE_DRIVER_DEPARTMENTS_SQL = """
SELECT user_id,
       CASE WHEN ext_string_9 IS NULL OR ext_string_9 = '' THEN 0
            WHEN regexp_full_match(ext_string_9, '[0-9]+')
                 AND TRY_CAST(ext_string_9 AS HUGEINT) BETWEEN 410001001 AND 410001015
                 THEN TRY_CAST(ext_string_9 AS BIGINT)
            ELSE -1 END AS department_code
FROM member_info WHERE ext_int_9 = 9
"""


def password_digests(members: DataFrame, salt: Column | None = None) -> DataFrame:
    """Legacy digests converted to the salted format, one row per member.

    ``salt`` is a per-row expression for the six-hex-digit salt; by default
    a random one is drawn, as the new platform does for new accounts.
    """
    salted = members.withColumn("salt", salt if salt is not None else random_salt())
    return salted.select(
        "user_id",
        reorder_digest(F.col("pwd")).alias("reordered"),
        "salt",
        salted_password(F.col("pwd"), F.col("salt")).alias("password"),
    )


def classify_roles(names: DataFrame, name: str = "name") -> DataFrame:
    """Distinct non-NULL role names with their authority type."""
    distinct = names.select(F.col(name).alias("name")).where(F.col("name").isNotNull()).distinct()
    return distinct.select("name", classify_keywords(F.col("name")).cast("int").alias("auth_type"))


def build_users(members: DataFrame, companies: DataFrame, units: DataFrame, salt: Column,
                run_time: str, admin_phone: str | None = None,
                params: MigrationParams = DEFAULT_PARAMS) -> DataFrame:
    """The users target: one account per legacy member.

    ``companies`` and ``units`` are the legacy company and regulator tables;
    ``salt`` and ``run_time`` are injected so a rerun gives the same rows.
    After the load the administrator gets authority type 1 and
    ``admin_phone``.
    """
    t = F.col("ext_int_9")
    enterprise, department_id = org_routing(t, F.col("ext_string_9"), params.root_department)
    base = members.select(
        F.col("user_id").alias("username"),
        F.col("user_name").alias("real_name"),
        recode(F.col("state"), USER_STATUS, other=1, on_null=1, cast="int").alias("status"),
        F.col("join_date").alias("create_time"),
        F.col("msn").alias("email"),
        F.col("mobile").alias("phone"),
        enterprise.alias("enterprise_id"),
        F.when(t.between(1, 4), F.lit(1)).when(t == REGULATOR_TYPE, F.lit(0))
        .otherwise(t).cast("int").alias("department"),
        salt.alias("salt_code"),
        department_id.alias("department_id"),
        F.col("pwd"),
    )
    comp = companies.select(F.col("id").alias("_cid"), F.col("unitname").alias("_cname"),
                            F.col("area").alias("_carea"))
    unit = units.select(F.col("id").alias("_uid"), F.col("unitname").alias("_uname"),
                        F.col("deptid").alias("_uarea"))
    joined = (base.join(comp, base["enterprise_id"] == comp["_cid"], "left")
              .join(unit, base["enterprise_id"] == unit["_uid"], "left"))
    users = joined.select(
        "username", "real_name", "status", "create_time", "email", "phone", "enterprise_id",
        "department", "salt_code", "department_id",
        salted_password(F.col("pwd"), F.col("salt_code")).alias("password"),
        F.lit(0).alias("disabled"),
        F.lit(params.tenant_id).alias("dept_id"),
        F.lit(0).alias("auth_type"),
        F.coalesce("_cname", "_uname").alias("enterprise_name"),
        F.coalesce("_carea", "_uarea", F.lit(params.city_code)).alias("area_id"),
        F.lit(run_time).alias("last_login_time"),
    )
    users = assign_keys(users, "username", "id", 0)
    is_admin = F.col("username") == params.admin_username
    fixes: dict = {"auth_type": 1}
    if admin_phone is not None:
        fixes["phone"] = admin_phone
    users = update_where(users, is_admin, fixes)
    return users.select(
        F.col("id").cast("bigint"), "username", "real_name", "status", "create_time", "email",
        "phone", "enterprise_id", "department", "salt_code", "department_id", "password",
        F.col("disabled").cast("int"), F.col("dept_id").cast("int"), F.col("auth_type").cast("int"),
        "enterprise_name", "area_id", "last_login_time")


def remove_tenant_links(links: DataFrame, users: DataFrame,
                        params: MigrationParams = DEFAULT_PARAMS) -> DataFrame:
    """Role links left after removing those of the reloaded tenant's users.

    ``users`` must be the users target as it was before the reload.
    """
    return remove_links_of(links, "sys_user_id", users, "id",
                           F.col("dept_id") == params.tenant_id)

