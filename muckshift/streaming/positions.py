"""Terminal GPS reports as a stream.

Two Structured Streaming jobs read the report feed (Parquet files in arrival
order) with its declared schema:

* ``ingest_positions`` keeps a day-partitioned positions table with one row
  per distinct report, the earliest receive time among resent copies;
* ``track_latest_positions`` keeps one row per terminal with its newest
  report, held exactly in the streaming state store and upserted into a
  bucketed table.

Both sinks are idempotent ``foreachBatch`` merges: the checkpoint records
progress, a replayed micro-batch after a restart or a lost executor merges
to the same table, and only the partitions a batch touches are rewritten,
always from a staged copy, never over the files being read.

Batch jobs over the resulting tables (daily activity, approximate active
terminals per day) follow at the end.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from muckshift.operators.latest import latest_per_key
from muckshift.session import is_file, path_exists
from muckshift.sources.schemas import LEGACY_SCHEMAS

POSITION_SCHEMA: T.StructType = LEGACY_SCHEMAS["tbl_posinfo"]
REPORT_KEY = ("devid", "time", "lng", "lat", "speed", "direction")
REPORT_COLUMNS = ("devid", "lng", "lat", "speed", "direction", "time", "recvtime")
LATEST_BUCKETS = 64


def _same_key(left: DataFrame, right: DataFrame, cols) -> Column:
    return reduce(lambda a, b: a & b, [left[c].eqNullSafe(right[c]) for c in cols])


def read_reports(spark: SparkSession, source_path: str,
                 max_files_per_trigger: int | None = None) -> DataFrame:
    """The report feed as a stream with the declared position schema.

    ``source_path`` is a folder of report files or a single file; a single
    file is named through a glob so the stream source can watch its folder.
    """
    if is_file(spark, source_path):
        folder, name = source_path.rstrip("/").rsplit("/", 1)
        source_path = f"{folder}/{{{name}}}"
    reader = spark.readStream.schema(POSITION_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(source_path)


def distinct_reports(batch: DataFrame) -> DataFrame:
    """Distinct reports of a batch (NULLs equal), earliest receive time, with day."""
    return (batch.groupBy(*REPORT_KEY).agg(F.min("recvtime").alias("recvtime"))
            .withColumn("day", F.to_date("time"))
            .select(*REPORT_COLUMNS, "day"))


def _finish_staged(spark: SparkSession, schema: T.StructType, staging_path: str, table_path: str, part: str) -> None:
    """Put a complete staged copy in place of the parts it holds; without one nothing happens.

    A batch that is run again after a stop starts with this: the stop may have
    come after an old part was removed and before its new rows were there.
    """
    if path_exists(spark, f"{staging_path}/_SUCCESS"):
        (spark.read.schema(schema).parquet(staging_path).write.mode("overwrite")
         .option("partitionOverwriteMode", "dynamic").partitionBy(part).parquet(table_path))


def merge_reports(fresh: DataFrame, table_path: str, staging_path: str) -> None:
    """Merge distinct reports into the day-partitioned positions table.

    New reports are appended to their day. A report already stored with a
    later receive time is corrected by rewriting just its day from a staged
    merge. Reapplying the same reports changes nothing.
    """
    spark = fresh.sparkSession
    table_schema = T.StructType(POSITION_SCHEMA.fields + [T.StructField("day", T.DateType())])
    if not path_exists(spark, table_path):
        fresh.write.partitionBy("day").parquet(table_path)
        return
    _finish_staged(spark, table_schema, staging_path, table_path, "day")
    fresh = fresh.persist()
    try:
        # Bounded by the calendar days present in one micro-batch.
        days = [row["day"] for row in fresh.select("day").distinct().collect()]
        existing = spark.read.schema(table_schema).parquet(table_path).where(
            F.col("day").isin(days) if days else F.lit(False))
        old = existing.alias("old")
        new = fresh.alias("new")
        cond = _same_key(new, old, REPORT_KEY + ("day",))
        improved = (new.join(old, cond, "inner")
                    .where(F.col("new.recvtime") < F.col("old.recvtime"))
                    .select("new.day").distinct())
        fix_days = [row["day"] for row in improved.collect()]
        if fix_days:
            touched = existing.where(F.col("day").isin(fix_days)).unionByName(
                fresh.where(F.col("day").isin(fix_days)))
            merged = distinct_reports(touched.drop("day"))
            merged.write.mode("overwrite").partitionBy("day").parquet(staging_path)
            _finish_staged(spark, table_schema, staging_path, table_path, "day")
        rest = fresh.where(~F.col("day").isin(fix_days)) if fix_days else fresh
        # Listed again: a rewrite above replaced the files of the corrected days.
        stored = spark.read.schema(table_schema).parquet(table_path).where(
            F.col("day").isin(days) if days else F.lit(False)).alias("old")
        fresh_rest = rest.alias("new")
        additions = fresh_rest.join(stored, _same_key(fresh_rest, stored, REPORT_KEY + ("day",)),
                                    "left_anti")
        additions.write.mode("append").partitionBy("day").parquet(table_path)
    finally:
        fresh.unpersist()


def ingest_positions(spark: SparkSession, source_path: str, table_path: str,
                     checkpoint_path: str, max_files_per_trigger: int | None = None,
                     available_now: bool = True) -> StreamingQuery:
    """Start the ingest stream into ``table_path``; progress lives in
    ``checkpoint_path`` so a restart resumes without loss or duplicates."""
    staging_root = f"{checkpoint_path.rstrip('/')}/staging"

    def each_batch(batch: DataFrame, batch_id: int) -> None:
        merge_reports(distinct_reports(batch), table_path, f"{staging_root}/batch={batch_id}")

    writer = (read_reports(spark, source_path, max_files_per_trigger).writeStream
              .foreachBatch(each_batch).option("checkpointLocation", checkpoint_path))
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def upsert_latest(updates: DataFrame, table_path: str, staging_path: str,
                  buckets: int = LATEST_BUCKETS) -> None:
    """Upsert per-terminal latest reports into the bucketed latest table.

    Only buckets holding an updated terminal are rewritten. A stored report
    is replaced only by a newer one (greater time, then receive time).
    """
    spark = updates.sparkSession
    bucketed = updates.withColumn("bucket", F.pmod(F.xxhash64("devid"), F.lit(buckets)).cast("int"))
    schema = T.StructType(POSITION_SCHEMA.fields + [T.StructField("bucket", T.IntegerType())])
    if not path_exists(spark, table_path):
        bucketed.select(*schema.fieldNames()).write.partitionBy("bucket").parquet(table_path)
        return
    _finish_staged(spark, schema, staging_path, table_path, "bucket")
    touched = [row["bucket"] for row in bucketed.select("bucket").distinct().collect()]
    existing = spark.read.schema(schema).parquet(table_path).where(F.col("bucket").isin(touched))
    combined = existing.unionByName(bucketed.select(*schema.fieldNames()))
    order = [F.col(c) for c in ("time", "recvtime", "lng", "lat", "speed", "direction")]
    merged = latest_per_key(combined, ["devid"], order,
                            payload=[c for c in REPORT_COLUMNS if c != "devid"] + ["bucket"])
    merged.write.mode("overwrite").partitionBy("bucket").parquet(staging_path)
    _finish_staged(spark, schema, staging_path, table_path, "bucket")


def track_latest_positions(spark: SparkSession, source_path: str, table_path: str,
                           checkpoint_path: str, max_files_per_trigger: int | None = None,
                           available_now: bool = True) -> StreamingQuery:
    """Start the stream that keeps the per-terminal latest-position table.

    The newest report per terminal is a streaming aggregation (exact, held
    in the state store of the checkpoint); each micro-batch's changed
    terminals are upserted into ``table_path``.
    """
    staging_root = f"{checkpoint_path.rstrip('/')}/staging"
    best = F.max(F.struct(*[F.col(c) for c in ("time", "recvtime", "lng", "lat", "speed",
                                                "direction")])).alias("best")
    latest = (read_reports(spark, source_path, max_files_per_trigger)
              .groupBy("devid").agg(best)
              .select("devid", *[F.col(f"best.{c}").alias(c) for c in REPORT_COLUMNS if c != "devid"]))

    def each_batch(batch: DataFrame, batch_id: int) -> None:
        # Stored first, so that the stateful step runs once and not for each use.
        changed = f"{staging_root}/changed={batch_id}"
        batch.write.mode("overwrite").parquet(changed)
        upsert_latest(spark.read.schema(POSITION_SCHEMA).parquet(changed), table_path,
                      f"{staging_root}/batch={batch_id}")

    writer = (latest.writeStream.outputMode("update").foreachBatch(each_batch)
              .option("checkpointLocation", checkpoint_path))
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def read_positions_table(spark: SparkSession, table_path: str) -> DataFrame:
    schema = T.StructType(POSITION_SCHEMA.fields + [T.StructField("day", T.DateType())])
    return spark.read.schema(schema).parquet(table_path).select(*REPORT_COLUMNS, "day")


def read_latest_table(spark: SparkSession, table_path: str) -> DataFrame:
    return spark.read.parquet(table_path).select(*REPORT_COLUMNS)


def daily_activity(reports: DataFrame) -> DataFrame:
    """Per terminal and day: reports, first and last time, top speed and
    reports with a 0/0 fix. ``reports`` holds distinct reports with ``day``."""
    return reports.groupBy("devid", "day").agg(
        F.count(F.lit(1)).alias("reports"),
        F.min("time").alias("first_time"),
        F.max("time").alias("last_time"),
        F.max("speed").alias("max_speed"),
        F.count_if((F.col("lng") == 0) & (F.col("lat") == 0)).alias("zero_fix"),
    )


def active_terminals_per_day(reports: DataFrame) -> DataFrame:
    """Distinct terminals reporting per calendar day of ``time``.

    Days and terminals are made distinct first, which combines within each
    task, so a terminal that sends most reports costs no more than others.
    """
    return (reports.select(F.to_date("time").alias("day"), "devid").distinct()
            .groupBy("day").agg(F.count("devid").alias("active_terminals")))


def _run(query: StreamingQuery) -> None:
    query.awaitTermination()
    if query.exception() is not None:
        raise RuntimeError(f"stream failed: {query.exception()}")


def ingest_positions_stream(spark: SparkSession, source: str) -> DataFrame:
    """Run the ingest stream over the report table of ``source`` until it is
    caught up, in a new run folder under the checkpoint root, and return
    the positions table."""
    from muckshift.session import run_folder
    from muckshift.sources.tables import table_path

    run = run_folder(spark, "ingest_positions")
    _run(ingest_positions(spark, table_path(source, "tbl_posinfo"), f"{run}/positions",
                          f"{run}/checkpoint"))
    return read_positions_table(spark, f"{run}/positions")


def latest_device_positions_stream(spark: SparkSession, source: str) -> DataFrame:
    """Run the latest-position stream over ``source`` until caught up and
    return the per-terminal latest-position table."""
    from muckshift.session import run_folder
    from muckshift.sources.tables import table_path

    run = run_folder(spark, "latest_positions")
    _run(track_latest_positions(spark, table_path(source, "tbl_posinfo"), f"{run}/latest",
                                f"{run}/checkpoint"))
    return read_latest_table(spark, f"{run}/latest")


def daily_terminal_activity(spark: SparkSession, source: str) -> DataFrame:
    """Daily activity per terminal over the ingested, de-duplicated reports."""
    return daily_activity(ingest_positions_stream(spark, source))


def active_terminals_daily_approx(spark: SparkSession, source: str) -> DataFrame:
    """Approximate active terminals per day over the report table."""
    from muckshift.sources.tables import scan_table

    return active_terminals_per_day(scan_table(spark, source, "tbl_posinfo"))
