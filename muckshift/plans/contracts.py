"""Transport contracts: legacy dates, waste-type lists and the contract target."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from muckshift.functions.dates import parse_date, parse_timestamp
from muckshift.functions.text import recode_code_list
from muckshift.operators.joins import lookup_first, resolve_users
from muckshift.params import DEFAULT_PARAMS, MigrationParams
from muckshift.plans._sql import waste_sql
from muckshift.sources.tables import scan_table


def parse_legacy_dates(spark: SparkSession, source: str) -> DataFrame:
    """Each contract's start date and creation time read by the legacy rules."""
    contracts = scan_table(spark, source, "tbl_transportation_contract")
    return contracts.select("id", parse_date(F.col("startdate")).alias("start_date"),
                            parse_timestamp(F.col("addtime")).alias("create_time"))


# Date: the leading y-M-d of the text; timestamp: y-M-d [H:m:s][.fraction].
PARSE_LEGACY_DATES_SQL = r"""
SELECT id,
  TRY_CAST(CASE WHEN regexp_matches(startdate, '^\d{4}-\d{1,2}-\d{1,2}')
       THEN regexp_extract(startdate, '^(\d{4})-', 1) || '-'
            || lpad(regexp_extract(startdate, '^\d{4}-(\d{1,2})-', 1), 2, '0') || '-'
            || lpad(regexp_extract(startdate, '^\d{4}-\d{1,2}-(\d{1,2})', 1), 2, '0') END AS DATE)
    AS start_date,
  CASE WHEN regexp_full_match(addtime, '\d{4}-\d{2}-\d{2}( \d{2}:\d{2}:\d{2}(\.\d+)?)?')
       THEN TRY_CAST(substr(addtime, 1, 19) AS TIMESTAMP) END AS create_time
FROM tbl_transportation_contract
"""


def recode_waste_lists(spark: SparkSession, source: str) -> DataFrame:
    """Each contract's legacy waste-type list translated to the new codes."""
    contracts = scan_table(spark, source, "tbl_transportation_contract")
    return contracts.select("id", "garbagetype",
                            recode_code_list(F.col("garbagetype")).alias("garbage_type"))


def build_transport_contracts(contracts: DataFrame, sites: DataFrame, users: DataFrame,
                              params: MigrationParams = DEFAULT_PARAMS) -> DataFrame:
    """The transport-contract target.

    ``sites`` is the build-site target (its ``department_id`` is the
    contract's), ``users`` the users target.
    """
    resolved = resolve_users(contracts, users, {"create_user": "djuserid", "audit_user": "qruserid"})
    with_site = lookup_first(resolved, "buildingsiteid", sites, "build_site_id", "department_id",
                             "department_id", unique=True)
    return with_site.select(
        "id",
        F.col("buildingsiteid").alias("build_site_id"),
        F.col("disposaltype").cast("int").alias("disposal_type"),
        recode_code_list(F.col("garbagetype")).alias("garbage_type"),
        parse_date(F.col("transstartdate")).alias("transport_start_date"),
        parse_date(F.col("tranenddate")).alias("transport_end_date"),
        parse_date(F.col("startdate")).alias("start_date"),
        parse_date(F.col("enddate")).alias("end_date"),
        F.col("create_user").cast("bigint"),
        parse_timestamp(F.col("addtime")).alias("create_time"),
        F.col("audit_user").cast("bigint"),
        parse_timestamp(F.col("confirmtime")).alias("audit_time"),
        F.lit(1).cast("int").alias("audit_state"),
        F.lit(params.tenant_id).cast("int").alias("dept_id"),
        F.col("department_id").cast("int"),
    )


RECODE_WASTE_LISTS_SQL = f"""
SELECT id, garbagetype, {waste_sql("garbagetype")} AS garbage_type FROM tbl_transportation_contract
"""
