"""Staging of legacy source tables.

Every source table is read with its declared schema and written as Parquet
to a staging folder, from the executors, in as many tasks as the scan has
splits (Parquet row groups and files, or JDBC range partitions). The report
is computed from the staged copies, so it describes what later jobs read.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from muckshift.sources.schemas import LEGACY_SCHEMAS, LEGACY_TABLES
from muckshift.sources.tables import lower_columns, scan_table


def stage_frames(spark: SparkSession, frames: Mapping[str, DataFrame], staging_root: str) -> DataFrame:
    """Write each frame to ``staging_root/<name>`` and report its rows and columns."""
    root = staging_root.rstrip("/")
    report = None
    for name, df in frames.items():
        staged_path = f"{root}/{name}"
        lower_columns(df).write.mode("errorifexists").parquet(staged_path)
        staged = spark.read.schema(LEGACY_SCHEMAS[name]).parquet(staged_path) \
            if name in LEGACY_SCHEMAS else spark.read.parquet(staged_path)
        row = staged.agg(F.count(F.lit(1)).alias("row_count")).select(
            F.lit(name).alias("table_name"), "row_count",
            F.lit(len(staged.columns)).cast("int").alias("column_count"))
        report = row if report is None else report.unionByName(row)
    return report


def stage_tables(spark: SparkSession, source: str, staging_root: str,
                 tables: Iterable[str] = LEGACY_TABLES) -> DataFrame:
    """Stage the listed legacy tables of the Parquet folder ``source``."""
    frames = {name: scan_table(spark, source, name) for name in tables}
    return stage_frames(spark, frames, staging_root)


def stage_legacy_tables(spark: SparkSession, source: str) -> DataFrame:
    """Stage every legacy table into a new run folder and report the counts."""
    from muckshift.session import run_folder

    return stage_tables(spark, source, run_folder(spark, "staging"))
