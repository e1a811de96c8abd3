"""Scans and writers for legacy and target tables.

Sources are either a folder of Parquet tables (``<folder>/<name>.parquet``) or
a JDBC database. Both return DataFrames with lower-case column names and the
declared types, so the jobs never see the difference.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from muckshift.sources.schemas import LEGACY_SCHEMAS


def table_path(source: str, name: str) -> str:
    return f"{source.rstrip('/')}/{name}.parquet"


def lower_columns(df: DataFrame) -> DataFrame:
    """Rename every column to lower case; legacy names differ only by case."""
    if all(c == c.lower() for c in df.columns):
        return df
    return df.toDF(*[c.lower() for c in df.columns])


def scan_table(spark: SparkSession, source: str, name: str,
               schema: T.StructType | None = None) -> DataFrame:
    """Read legacy table ``name`` from the Parquet folder ``source``.

    The declared schema of the table is used when one exists, so the scan
    needs no inference and filters on the raw columns reach the Parquet
    reader as pushed predicates.
    """
    declared = schema or LEGACY_SCHEMAS.get(name)
    reader = spark.read
    if declared is not None:
        reader = reader.schema(declared)
    return lower_columns(reader.parquet(table_path(source, name)))


def read_jdbc(spark: SparkSession, url: str, table: str, *,
              partition_column: str | None = None, lower_bound: int | None = None,
              upper_bound: int | None = None, num_partitions: int | None = None,
              fetch_size: int = 10_000, properties: dict[str, str] | None = None,
              schema: T.StructType | None = None) -> DataFrame:
    """Read a table over JDBC, split into ``num_partitions`` range scans.

    Without a partition column the database is read by a single task, which
    is what limits a naive migration to one connection per table.
    """
    reader = spark.read.format("jdbc").option("url", url).option("dbtable", table)
    reader = reader.option("fetchsize", str(fetch_size))
    for key, value in (properties or {}).items():
        reader = reader.option(key, value)
    if partition_column is not None:
        if lower_bound is None or upper_bound is None or not num_partitions:
            raise ValueError("a partitioned JDBC read needs bounds and a partition count")
        reader = (reader.option("partitionColumn", partition_column)
                  .option("lowerBound", str(lower_bound))
                  .option("upperBound", str(upper_bound))
                  .option("numPartitions", str(num_partitions)))
    df = lower_columns(reader.load())
    if schema is not None:
        df = conform(df, schema)
    return df


def write_table(df: DataFrame, path: str, *, mode: str = "errorifexists",
                partition_by: Sequence[str] | None = None) -> None:
    """Write ``df`` as Parquet from the executors; nothing passes the driver."""
    writer = df.write.mode(mode)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def write_jdbc(df: DataFrame, url: str, table: str, *, mode: str = "append",
               batch_size: int = 1_000, properties: dict[str, str] | None = None) -> None:
    """Load ``df`` into a database table with batched inserts per partition."""
    writer = (df.write.format("jdbc").mode(mode).option("url", url)
              .option("dbtable", table).option("batchsize", str(batch_size)))
    for key, value in (properties or {}).items():
        writer = writer.option(key, value)
    writer.save()


def conform(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Keep exactly the columns of ``schema``, by name, cast to their types.

    Missing columns become NULL; values that do not fit the declared type
    become NULL instead of failing the job.
    """
    present = {c.lower(): c for c in df.columns}
    cols: list[Column] = []
    for field in schema.fields:
        source = present.get(field.name.lower())
        if source is None:
            cols.append(F.lit(None).cast(field.dataType).alias(field.name))
        elif df.schema[source].dataType == field.dataType:
            cols.append(F.col(source).alias(field.name))
        else:
            cols.append(F.col(source).try_cast(field.dataType).alias(field.name))
    return df.select(*cols)


def frames(spark: SparkSession, source: str, names: Iterable[str]) -> dict[str, DataFrame]:
    """Scan several legacy tables at once, keyed by name."""
    return {name: scan_table(spark, source, name) for name in names}
