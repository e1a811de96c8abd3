"""Vehicle register cards: latest card per vehicle and application, route
text and geometry as JSON, vehicle-type codes and the card target."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from muckshift.functions.codes import (CARD_VEHICLE_TYPE, INVOLVED_DISPOSAL,
                                       UNKNOWN_VEHICLE_TYPE, recode)
from muckshift.functions.dates import parse_date, parse_timestamp
from muckshift.functions.geo import routes_json
from muckshift.functions.text import lines_json
from muckshift.operators.flags import clear_sentinel, vehicles_without_valid_cards
from muckshift.operators.joins import lookup_first
from muckshift.operators.latest import latest_per_key
from muckshift.params import DEFAULT_PARAMS, MigrationParams
from muckshift.plans._sql import lines_sql, routes_sql, timestamp_sql
from muckshift.sources.tables import scan_table

CARD_KEY = ("cid", "applyid")


def latest_cards(cards: DataFrame, count_as: str | None = None) -> DataFrame:
    """Latest card per (vehicle, application) among cards with an application.

    Cards compare by ``addtime`` in whole seconds; unreadable times lose;
    the greater card id breaks ties.
    """
    with_app = cards.where(F.col("applyid").isNotNull())
    return latest_per_key(with_app, CARD_KEY, [parse_timestamp(F.col("addtime")), F.col("id")],
                          count_as=count_as)


def latest_register_cards(spark: SparkSession, source: str) -> DataFrame:
    """Latest register card of each vehicle and application, with the group size."""
    cards = scan_table(spark, source, "tbl_twoway_reg_card").select("id", "cid", "applyid", "addtime")
    out = latest_cards(cards, count_as="cards_in_group")
    return out.select("cid", "applyid", "id", "addtime", "cards_in_group")


def route_text_to_json(spark: SparkSession, source: str) -> DataFrame:
    """Each card's multi-line route description as a JSON string array."""
    cards = scan_table(spark, source, "tbl_twoway_reg_card")
    return cards.select("id", lines_json(F.col("drivingline")).alias("plan_line_desc"))


def reproject_card_routes(spark: SparkSession, source: str) -> DataFrame:
    """Each card's route geometry as nested JSON routes of shifted points."""
    cards = scan_table(spark, source, "tbl_twoway_reg_card")
    return cards.select("id", routes_json(F.col("lng"), F.col("lat")).alias("coords"))


def dormant_card_vehicles(spark: SparkSession, source: str) -> DataFrame:
    """Vehicles none of whose register cards is in the valid state 0."""
    cards = scan_table(spark, source, "tbl_twoway_reg_card").select("cid", "state")
    return vehicles_without_valid_cards(cards).select(
        "cid", "cards_state0", "cards_state1", "cards_total")


DORMANT_CARD_VEHICLES_SQL = """
SELECT cid, count(*) FILTER (WHERE state = 0) AS cards_state0,
       count(*) FILTER (WHERE state = 1) AS cards_state1, count(*) AS cards_total
FROM tbl_twoway_reg_card WHERE cid IS NOT NULL
GROUP BY cid HAVING count(*) FILTER (WHERE state = 0) = 0
"""


def card_vehicle_types(cards: DataFrame, vehicles: DataFrame) -> DataFrame:
    """(card id, vehicle_type_id): 0 for vehicle type 16, 1 for 17 and the
    unknown sentinel 3 for any other or missing vehicle."""
    vt = vehicles.select(F.col("cid").alias("_vcid"), "vtype")
    joined = cards.select("id", "cid").join(vt, F.col("cid") == F.col("_vcid"), "left")
    code = recode(F.col("vtype"), CARD_VEHICLE_TYPE, other=UNKNOWN_VEHICLE_TYPE,
                  on_null=UNKNOWN_VEHICLE_TYPE, cast="int")
    return joined.select("id", code.alias("vehicle_type_id"))


def clear_unknown_vehicle_types(df: DataFrame, column: str = "vehicle_type_id") -> DataFrame:
    """Replace the unknown vehicle-type sentinel 3 with NULL."""
    return clear_sentinel(df, column, UNKNOWN_VEHICLE_TYPE)


def build_register_cards(cards: DataFrame, contracts: DataFrame, vehicles: DataFrame,
                         sites: DataFrame, params: MigrationParams = DEFAULT_PARAMS) -> DataFrame:
    """The register-card target.

    ``contracts`` is the transport-contract target (its ``disposal_type``
    marks involved cards), ``sites`` the build-site target.
    """
    latest = latest_cards(cards)
    with_site = lookup_first(latest, "buildingsiteid", sites, "build_site_id", "department_id",
                             "department_id", unique=True)
    with_contract = lookup_first(with_site, "transid", contracts, "id", "disposal_type",
                                 "_disposal_type", unique=True)
    vt = vehicles.select(F.col("cid").alias("_vcid"), F.col("vtype").alias("_vtype"))
    joined = with_contract.join(vt, F.col("cid") == F.col("_vcid"), "left")
    vehicle_type = recode(F.col("_vtype"), CARD_VEHICLE_TYPE, other=UNKNOWN_VEHICLE_TYPE,
                          on_null=UNKNOWN_VEHICLE_TYPE, cast="int")
    out = joined.select(
        "id",
        F.col("cid").alias("vehicle_id"),
        F.col("applyid").alias("apply_id"),
        F.col("transid").alias("clean_contract_id"),
        F.col("buildingsiteid").alias("build_site_id"),
        lines_json(F.col("drivingline")).alias("plan_line_desc"),
        routes_json(F.col("lng"), F.col("lat")).alias("coords"),
        parse_date(F.col("begindate")).alias("start_date"),
        parse_date(F.col("enddate")).alias("end_date"),
        parse_date(F.col("lssuingdate")).alias("issuance_date"),
        F.col("garbagetype").alias("garbage_type"),
        F.col("start_type").cast("int").alias("start_type"),
        F.col("end_type").cast("int").alias("end_type"),
        F.col("state").cast("int"),
        F.lit(params.tenant_id).cast("int").alias("dept_id"),
        F.col("department_id").cast("int"),
        recode(F.col("_disposal_type"), INVOLVED_DISPOSAL, other=0, cast="int").alias("is_invol"),
        vehicle_type.alias("vehicle_type_id"),
    )
    return clear_unknown_vehicle_types(out)


ROUTE_TEXT_TO_JSON_SQL = f"""
SELECT id, {lines_sql("drivingline")} AS plan_line_desc FROM tbl_twoway_reg_card
"""

REPROJECT_CARD_ROUTES_SQL = f"""
SELECT id, {routes_sql("lng", "lat")} AS coords FROM tbl_twoway_reg_card
"""

LATEST_CARDS_CTE = f"""
cards AS (
  SELECT *, {timestamp_sql("addtime")} AS added FROM tbl_twoway_reg_card WHERE applyid IS NOT NULL
), ranked AS (
  SELECT *, row_number() OVER (PARTITION BY cid, applyid ORDER BY added DESC NULLS LAST, id DESC) AS rn,
         count(*) OVER (PARTITION BY cid, applyid) AS cards_in_group
  FROM cards
), latest AS (SELECT * FROM ranked WHERE rn = 1)
"""

LATEST_REGISTER_CARDS_SQL = f"""
WITH {LATEST_CARDS_CTE}
SELECT cid, applyid, id, addtime, cards_in_group FROM latest
"""
