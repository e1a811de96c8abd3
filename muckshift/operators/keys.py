"""Stable integer keys for new rows.

The target database generated ids on insert. Here a row's key is its rank in
the binary order of a unique text column, offset by the target's current
highest key, so keys are dense, unique and the same on every run and under
any partitioning.

The rank is computed without a global single-partition sort: the column is
range-partitioned and sorted within each partition, every row takes its
position in its partition, the frame is checkpointed once into the shared
checkpoint folder (so the counts and the numbering read the same rows even
after an executor is lost), per-partition counts become offsets (one small
row per partition), and each row's key is its offset plus its position.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from muckshift.session import checkpoint_root


def assign_keys(df: DataFrame, order_by: str, key_name: str, start: int,
                partitions: int | None = None) -> DataFrame:
    """Add ``key_name`` = ``start`` + 1 + number of rows with a smaller ``order_by``.

    ``order_by`` should be unique and non-NULL (an id column); equal values
    still get distinct consecutive keys.
    """
    spark = df.sparkSession
    checkpoint_root(spark)
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions", "200"))
    # Each range partition is sorted and its rows take their position in it
    # (the low bits of monotonically_increasing_id). The range bounds come
    # from a sample of the input, so the frame is checkpointed: a recomputed
    # partition could otherwise hold different rows than the one counted.
    ranged = (df.repartitionByRange(max(n, 1), F.col(order_by))
              .sortWithinPartitions(F.col(order_by))
              .withColumn("_part", F.spark_partition_id())
              .withColumn("_pos", F.monotonically_increasing_id()
                          - F.shiftleft(F.col("_part").cast("bigint"), 33))
              .checkpoint(eager=True))
    counts = ranged.groupBy("_part").count()
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    # One row per range partition: the number of rows in all earlier partitions.
    offsets = counts.select("_part", F.coalesce(F.sum("count").over(before), F.lit(0))
                            .alias("_offset"))
    numbered = ranged.join(F.broadcast(offsets), "_part").withColumn(
        key_name, (F.lit(start) + F.col("_offset") + F.col("_pos") + 1).cast("bigint"))
    return numbered.drop("_part", "_offset", "_pos")


def extend_keys(known: DataFrame, values: DataFrame, column: str, key_name: str) -> DataFrame:
    """The key map ``known`` (``column``, ``key_name``) with keys for all ``values`` that it lacks.

    A known value keeps its key, even if ``values`` no longer has it. New ones
    are numbered after the greatest known key, in binary order; so the result,
    taken as the known keys of the next run, changes nothing.
    """
    last = known.agg(F.max(key_name)).first()[0] or 0
    new = values.select(column).where(F.col(column).isNotNull()).distinct().join(known, column, "left_anti")
    return known.select(column, key_name).unionByName(assign_keys(new, column, key_name, last).select(column, key_name))


def extend_key_map(spark: SparkSession, known_path: str, values: DataFrame, column: str, key_name: str,
                   out_path: str) -> DataFrame:
    """Extend the stored key map at ``known_path`` and write the result to the new location ``out_path``."""
    extend_keys(spark.read.parquet(known_path), values, column, key_name).write.parquet(out_path)
    return spark.read.parquet(out_path)
