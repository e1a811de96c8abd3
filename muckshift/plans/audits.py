"""Checks of the legacy data: references that lead nowhere, and driving without a register card."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from muckshift.functions.dates import parse_date
from muckshift.operators.intervals import uncovered
from muckshift.operators.joins import lookup_first
from muckshift.plans._sql import date_sql
from muckshift.sources.tables import scan_table

#: The columns of the legacy tables that name a row of another table, by that table and its key.
REFERENCES = {
    ("tbl_vehicleinfo", "cid"): [("tbl_uservehicle", "cid"), ("tbl_twoway_reg_card", "cid"),
                                 ("tbl_credit_illegal_details_interface", "cid")],
    ("tbl_devinfo", "devid"): [("tbl_uservehicle", "devid"), ("tbl_posinfo", "devid")],
    ("tbl_enterprise_info", "id"): [("tbl_uservehicle", "grpid"), ("tbl_dregs_source_location", "sgunitid"),
                                    ("tbl_dregs_source_location", "jsunitid")],
    ("member_info", "user_id"): [("tbl_dregs_source_location", "djuserid"), ("tbl_transportation_contract", "djuserid"),
                                 ("tbl_transportation_contract", "qruserid"),
                                 ("tbl_credit_illegal_details_interface", "user_id")],
    ("tbl_dregs_source_location", "id"): [("tbl_transportation_contract", "buildingsiteid"),
                                          ("tbl_twoway_reg_card", "buildingsiteid")],
    ("tbl_transportation_contract", "id"): [("tbl_twoway_reg_card", "transid")],
    ("tbl_twoway_regcard_apply", "id"): [("tbl_twoway_reg_card", "applyid")],
    ("tbl_credit_illegal_details_interface", "id"): [
        ("tbl_credit_illegal_photo", "credit_illegal_details_interface_id")],
}
#: Reports whose time lies further behind their arrival come from terminals with a broken clock.
CLOCK_DAYS = 30


def audit_references(spark: SparkSession, source: str) -> DataFrame:
    """Count for every legacy reference the rows that name nothing, or a row that does not exist.

    Keys and references of all tables become one long table of values, each
    table read once. A value is counted where it is read, so one that fills
    most of a table is a single row when its key is looked for.
    """
    keys = list(REFERENCES)
    references = [(table, column, number, place) for number, key in enumerate(keys)
                  for place, (table, column) in enumerate(REFERENCES[key])]
    most = max(map(len, REFERENCES.values()))
    # Of each table the columns to read, with the key they belong to and their place among its references.
    columns: dict[str, list] = {table: [(key, number, -1)] for number, (table, key) in enumerate(keys)}
    for table, column, number, place in references:
        columns.setdefault(table, []).append((column, number, place))
    values = reduce(DataFrame.unionByName, [
        scan_table(spark, source, table).select(F.explode(F.array(*[F.struct(
            F.lit(number).alias("key_no"), F.lit(place).alias("place"), F.col(column).cast("string").alias("value"))
            for column, number, place in read])).alias("_v")).select("_v.*") for table, read in columns.items()])
    found = values.groupBy("key_no", "value").agg(
        F.max(F.col("place") == -1).alias("is_key"),
        F.array(*[F.count_if(F.col("place") == place) for place in range(most)]).alias("rows"))
    missing = F.col("value").isNull() | (F.col("value") == "")
    unmatched = ~missing & ~F.col("is_key")
    counts = found.select("key_no", "value", "is_key", F.posexplode("rows").alias("place", "n")).where("n > 0").groupBy(
        "key_no", "place").agg(F.sum("n").alias("row_count"), F.sum(F.when(missing, F.col("n"))).alias("missing"),
                               F.sum(F.when(unmatched, F.col("n"))).alias("unmatched"),
                               F.count_if(unmatched).alias("unmatched_values"))
    names = spark.createDataFrame([(table, column, keys[number][0], number, place)
                                   for table, column, number, place in references],
                                  "table_name string, column_name string, key_table string, key_no int, place int")
    return names.join(counts, ["key_no", "place"], "left").drop("key_no", "place").fillna(0)


AUDIT_REFERENCES_SQL = " UNION ALL ".join(f"""
SELECT '{table}' AS table_name, '{column}' AS column_name, '{key_table}' AS key_table, count(*) AS row_count,
       count_if(v IS NULL OR v = '') AS missing, count_if(v <> '' AND NOT hit) AS unmatched,
       count(DISTINCT v) FILTER (v <> '' AND NOT hit) AS unmatched_values
FROM (SELECT {column}::VARCHAR AS v, coalesce({column} IN (SELECT {key} FROM {key_table}), false) AS hit FROM {table})
""" for (key_table, key), columns in REFERENCES.items() for table, column in columns)


def unlicensed_days(reports: DataFrame, bridge: DataFrame, cards: DataFrame, vehicles: DataFrame) -> DataFrame:
    """The days on which a vehicle moved without a valid register card.

    Reports shrink to one row per terminal and day before they meet the
    vehicles, so a terminal that sends most of them costs no more than others.
    """
    moving = reports.where((F.col("speed") > 0) & ~F.isnan("speed")
                           & (F.col("time") >= F.col("recvtime") - F.expr(f"INTERVAL {CLOCK_DAYS} DAYS")))
    daily = moving.groupBy("devid", F.to_date("time").alias("day")).agg(
        F.min("time").alias("first_time"), F.max("time").alias("last_time"), F.max("speed").alias("max_speed"))
    links = bridge.where("cid is not null").select("cid", "devid").distinct()
    driven = daily.join(links, "devid").groupBy("cid", "day").agg(
        F.min("first_time").alias("first_time"), F.max("last_time").alias("last_time"),
        F.max("max_speed").alias("max_speed"))
    licences = cards.where("state = 0").select(
        "cid", parse_date(F.col("begindate")).alias("start"), parse_date(F.col("enddate")).alias("end"))
    plated = lookup_first(uncovered(driven, licences, "cid", "day", "start", "end"), "cid", vehicles, "cid", "no", "plate")
    return plated.select("cid", "day", "plate", "first_time", "last_time", "max_speed")


def unlicensed_vehicle_days(spark: SparkSession, source: str) -> DataFrame:
    """The days on which a haulage vehicle drove without a valid register card, from all reports and cards."""
    return unlicensed_days(*[scan_table(spark, source, name) for name in (
        "tbl_posinfo", "tbl_uservehicle", "tbl_twoway_reg_card", "tbl_vehicleinfo")])


UNLICENSED_VEHICLE_DAYS_SQL = f"""
WITH d AS (
  SELECT cid, time::DATE AS day, min(time) AS first_time, max(time) AS last_time, max(speed) AS max_speed
  FROM tbl_posinfo JOIN (SELECT DISTINCT cid, devid FROM tbl_uservehicle WHERE cid IS NOT NULL) USING (devid)
  WHERE speed > 0 AND NOT isnan(speed) AND time >= recvtime - INTERVAL 30 DAYS GROUP BY ALL),
c AS (
  SELECT cid, {date_sql("begindate")} AS a, {date_sql("enddate")} AS b FROM tbl_twoway_reg_card WHERE state = 0)
SELECT cid, day, (SELECT min(no) FROM tbl_vehicleinfo v WHERE v.cid = d.cid) AS plate, first_time, last_time, max_speed
FROM d WHERE NOT EXISTS (SELECT 1 FROM c WHERE c.cid = d.cid AND day BETWEEN a AND b)
"""
