"""Trips of haulage vehicles from building sites to disposal sites."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from muckshift.operators.keys import assign_keys
from muckshift.operators.places import within_circles
from muckshift.plans.audits import CLOCK_DAYS
from muckshift.session import run_folder
from muckshift.sources.tables import scan_table


def vehicle_places(reports: DataFrame, bridge: DataFrame) -> DataFrame:
    """Where each vehicle was at each reported time: (cid, time, lng, lat).

    A report counts for every vehicle that is linked to its terminal. Of a
    vehicle's places at one time the westernmost counts, then the southernmost.
    Reports from terminals whose clock was far behind are left out.
    """
    timely = reports.where("lng is not null and lat is not null").where(
        F.col("time") >= F.col("recvtime") - F.expr(f"INTERVAL {CLOCK_DAYS} DAYS"))
    links = bridge.where("cid is not null").select("cid", "devid").distinct()
    # Few reports share a vehicle and a time, so all are moved as they are and sorted once, by those who receive them.
    moved = timely.join(links, "devid").select("cid", "time", "lng", "lat").repartition("cid", "time")
    return moved.groupBy("cid", "time").agg(
        F.min(F.struct("lng", "lat")).alias("_place")).select("cid", "time", "_place.*")


def site_visits(places: DataFrame, build_sites: DataFrame, disposal_sites: DataFrame) -> DataFrame:
    """The nearest site that a vehicle was at, for each time it was at any: (cid, time, is_disposal, site_id).

    In a dense city a place lies in many sites. Distance, in tenths of a
    millimetre, and site make one number, so that the least is found while the
    sites are matched, and memory is needed for each place but not for each match.
    """
    spark, folder = places.sparkSession, run_folder(places.sparkSession, "sites")
    circles = [sites.select(F.struct(F.lit(disposal).alias("is_disposal"), F.col("id").alias("site_id")).alias("site"),
                            F.col("longitude").alias("centre_lng"), F.col("latitude").alias("centre_lat"), "radius")
               for sites, disposal in ((build_sites, False), (disposal_sites, True))]
    assign_keys(circles[0].unionByName(circles[1]), "site", "number", -1, partitions=16).write.parquet(folder)
    numbered = spark.read.parquet(folder)
    count = max(numbered.count(), 1)
    found = within_circles(places, numbered.drop("site"))
    nearest = found.groupBy("cid", "time").agg(
        F.min(F.floor(F.col("distance") * 10_000) * count + F.col("number")).alias("_nearest"))
    return nearest.withColumn("number", F.col("_nearest") % count).join(
        numbered.select("number", "site"), "number").select("cid", "time", "site.is_disposal", "site.site_id")


def trips_between(visits: DataFrame) -> DataFrame:
    """Each pair of successive visits of a vehicle that leads from a building site to a disposal site.

    Visits are first followed within days. Only a day's first visit and its
    last one at a building site are then sorted over a vehicle's whole history,
    so no task has to hold all reports of a vehicle.
    """
    visit = F.struct("time", "is_disposal", "site_id")
    day = Window.partitionBy("cid", "day").orderBy("time")
    followed = visits.withColumn("day", F.to_date("time")).withColumns({
        "next": F.lead(visit).over(day), "is_first": F.lag("time").over(day).isNull()})
    may_start = ~F.col("is_disposal") & F.coalesce("next.is_disposal", F.lit(True))
    # Trips within a day have their end already and stay apart from the visits around midnight.
    within = F.when(~F.col("is_first") & F.col("next").isNotNull(), F.col("day"))
    nights = Window.partitionBy("cid", "within").orderBy("time")
    steps = followed.where(F.col("is_first") | may_start).withColumn("within", within).withColumn(
        "next", F.coalesce("next", F.lead(visit).over(nights)))
    return steps.where("not is_disposal and next.is_disposal").select(
        "cid", F.col("time").alias("start_time"), F.col("site_id").alias("build_site_id"),
        F.col("next.time").alias("end_time"), F.col("next.site_id").alias("disposal_site_id"))


def haul_trips(spark: SparkSession, source: str) -> DataFrame:
    """Every trip of a haulage vehicle from a building site to a disposal site, from all reports."""
    reports, bridge, build_sites, disposal_sites = [scan_table(spark, source, name) for name in (
        "tbl_posinfo", "tbl_uservehicle", "tbl_dregs_source_location", "tbl_dregs_dump_location")]
    return trips_between(site_visits(vehicle_places(reports, bridge), build_sites, disposal_sites))


HAUL_TRIPS_SQL = """
WITH places AS (
  SELECT cid, time, lng, lat
  FROM tbl_posinfo JOIN (SELECT DISTINCT cid, devid FROM tbl_uservehicle WHERE cid IS NOT NULL) USING (devid)
  WHERE lng IS NOT NULL AND lat IS NOT NULL AND time >= recvtime - INTERVAL 30 DAYS
  QUALIFY row_number() OVER (PARTITION BY cid, time ORDER BY lng, lat) = 1),
sites AS (
  SELECT false AS is_disposal, id, longitude AS x, latitude AS y, radius FROM tbl_dregs_source_location
  UNION ALL SELECT true, id, longitude, latitude, radius FROM tbl_dregs_dump_location),
near AS (
  SELECT *, 2 * 6371000 * asin(sqrt(least(1, sin(radians(lat - y) / 2) ** 2
    + cos(radians(lat)) * cos(radians(y)) * sin(radians(lng - x) / 2) ** 2))) AS distance
  FROM places, sites WHERE NOT isnan(radius) AND NOT isnan(x + y + lng + lat)),
visits AS (
  SELECT cid, time, is_disposal, id FROM near WHERE distance <= radius
  QUALIFY row_number() OVER (PARTITION BY cid, time ORDER BY distance, is_disposal, id) = 1),
steps AS (
  SELECT *, lead(time) OVER w AS end_time, lead(is_disposal) OVER w AS ends, lead(id) OVER w AS disposal_site_id
  FROM visits WINDOW w AS (PARTITION BY cid ORDER BY time))
SELECT cid, time AS start_time, id AS build_site_id, end_time, disposal_site_id FROM steps WHERE NOT is_disposal AND ends
"""
