"""Steps that several corpus operators share: stored intermediates, text keys, running totals."""

from __future__ import annotations

import string
from collections.abc import Iterator, Sequence
from typing import TypeVar

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from muckshift.session import run_folder
from muckshift.sources.tables import table_path

Item = TypeVar("Item")

WORD = r"[^\x20\x09-\x0D]+"
#: A group is frequent if it holds more than one in so many rows.
FREQUENT = 1_000
#: Bits for each key by which rows without a partner are found, and most bits in all.
KEY_BITS, MOST_KEY_BITS = 64, 1 << 28


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Table ``name`` of a folder of Parquet tables, read by Spark wherever the folder is."""
    return spark.read.parquet(table_path(folder, name))


def stored(df: DataFrame, job: str) -> DataFrame:
    """Write ``df`` to a new shared run folder and return the table that reads it.

    Later steps then scan the files instead of repeating the work, a lost
    executor costs nothing, and the planner knows the real size, so that it
    broadcasts a side only when that is small.
    """
    spark = df.sparkSession
    folder = run_folder(spark, job)
    df.write.parquet(folder)
    return spark.read.schema(df.schema).parquet(folder)


def then_release(results: Iterator[Item]) -> Iterator[Item]:
    """The results of a task; after the last one, memory that is free again goes back to the system.

    A Python worker outlives its task. What it keeps would add to the memory
    of every later stage on the same executor.
    """
    yield from results
    pa.default_memory_pool().release_unused()
    # This pool stands for the C library's allocator, which the tokenizers and numpy use too.
    pa.system_memory_pool().release_unused()


def lower_ascii(text: Column) -> Column:
    """The text with A-Z in lower case, every other character as it is; NULL counts as empty."""
    return F.translate(F.coalesce(text, F.lit("")), string.ascii_uppercase, string.ascii_lowercase)


def word_count(text: Column) -> Column:
    """Runs of characters other than space and the control characters 9 to 13; NULL has none."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("bigint")


def spread_for(rows: int) -> int:
    """Buckets per group so that both the buckets and the rows in each stay near the square root."""
    return max(1, int(rows ** 0.5))


def running_totals(rows: DataFrame, group: str, bucket: str, order: Sequence[str], value: str,
                   name: str) -> DataFrame:
    """Add ``name``: the sum of ``value`` over the earlier rows of the row's ``group``.

    Rows are ordered by ``bucket``, then by ``order``. Only one bucket of a
    group is sorted in one task; the buckets' own totals, one short row each,
    give the offsets. So a group that holds most rows is still spread out.
    ``group`` and ``bucket`` must not be NULL.
    """
    totals = rows.groupBy(group, bucket).agg(F.sum(value).alias("_total"))
    earlier = Window.partitionBy(group).orderBy(bucket).rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(group, bucket, F.coalesce(F.sum("_total").over(earlier), F.lit(0)).alias("_offset"))
    within = (Window.partitionBy(group, bucket).orderBy(*order)
              .rowsBetween(Window.unboundedPreceding, -1))
    return (rows.withColumn(name, F.coalesce(F.sum(value).over(within), F.lit(0)))
            .join(offsets, [group, bucket])
            .withColumn(name, F.col(name) + F.col("_offset")).drop("_offset"))


def likely_matches(rows: DataFrame, keys: DataFrame, on: Sequence[str]) -> DataFrame:
    """The rows that may have a partner in ``keys``, by a hash of the columns ``on``; few others stay.

    A join after it then shuffles little more than the rows it returns. The
    hashes are marked in bitmaps, which take eight bytes a key and are broadcast.
    """
    bits = min(MOST_KEY_BITS, max(1, keys.count()) * KEY_BITS)
    place = F.pmod(F.xxhash64(*on), F.lit(bits)) + 1
    bucket, position = F.bitmap_bucket_number(place), F.bitmap_bit_position(place)
    marked = keys.groupBy(bucket.alias("_bucket")).agg(F.bitmap_construct_agg(position).alias("_marks"))
    byte = F.conv(F.hex(F.substring("_marks", (F.floor(position / 8) + 1).cast("int"), F.lit(1))), 16, 10).cast("int")
    return rows.join(F.broadcast(marked), (bucket == F.col("_bucket"))
                     & (F.getbit(byte, (position % 8).cast("int")) == 1), "left_semi")


def with_group_values(rows: DataFrame, key: str, job: str, **values: Column) -> DataFrame:
    """Add aggregates of each row's group, such as ``least=F.min("id")``; a NULL ``key`` gets NULLs.

    Groups of more than one in ``FREQUENT`` rows are broadcast, so that none
    of them lands in one task; there are at most ``FREQUENT``. The others are
    joined as usual.
    """
    groups = stored(rows.where(F.col(key).isNotNull()).groupBy(key).agg(
        F.count("*").alias("_rows"), *[value.alias(name) for name, value in values.items()]), job)
    total = groups.agg(F.sum("_rows")).first()[0] or 0
    is_frequent = F.col("_rows") * FREQUENT > total
    frequent, rare = groups.where(is_frequent).drop("_rows"), groups.where(~is_frequent).drop("_rows")
    return rows.join(F.broadcast(frequent), key).unionByName(
        rows.join(F.broadcast(frequent.select(key)), key, "left_anti").join(rare, key, "left"))
