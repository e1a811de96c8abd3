"""Target tables whose parts are replaced by whole loads.

Every load goes to a new folder of its own. When all of its files are there,
one short row in the table's log makes it current. A load that stops halfway
is in no log and changes nothing, and readers see the old rows or the new
ones, never some of both. One writer at a time may load a table.
"""

from __future__ import annotations

import json
import uuid
from functools import reduce
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from muckshift.session import path_exists

LOG_SCHEMA = "number long, folder string, part string, columns string, run string"


def _log(spark: SparkSession, table: str) -> list:
    """The table's loads in order; one short row each."""
    if not path_exists(spark, f"{table}/log"):
        return []
    return spark.read.schema(LOG_SCHEMA).parquet(f"{table}/log").orderBy("number").collect()


def _load(spark: SparkSession, table: str, rows: DataFrame, part: str | None, run: str | None = None) -> None:
    folder, number = uuid.uuid4().hex, len(_log(spark, table)) + 1
    rows.write.parquet(f"{table}/rows/{folder}")
    spark.createDataFrame([(number, folder, part, rows.schema.json(), run)], LOG_SCHEMA).coalesce(1).write.mode(
        "append").parquet(f"{table}/log")


def write_target(spark: SparkSession, table: str, rows: DataFrame, column: str) -> DataFrame:
    """Replace all rows of the table; its parts are the values of ``column``."""
    _load(spark, table, rows, None)
    return read_target(spark, table, column)


def replace_part(spark: SparkSession, table: str, rows: DataFrame, column: str, value: Any,
                 run: str | None = None) -> DataFrame:
    """Replace the rows whose ``column`` is ``value``, as a whole; all others stay. Returns the table.

    The table is made if there is none. No ``rows`` leaves the part empty.
    """
    _load(spark, table, rows.where(F.col(column) == value), str(value), run)
    return read_target(spark, table, column)


def loaded_by(spark: SparkSession, table: str, value: Any, run: str) -> bool:
    """Whether ``run`` has finished its load of the part ``value``."""
    return any(load.part == str(value) and load.run == run for load in _log(spark, table))


def read_target(spark: SparkSession, table: str, column: str) -> DataFrame:
    """The current rows of the table: for each part its last load."""
    current: dict[str | None, Any] = {}
    for load in _log(spark, table):
        current = {None: load} if load.part is None else current | {load.part: load}
    parts = []
    for part, load in current.items():
        schema = T.StructType.fromJson(json.loads(load.columns))
        rows = spark.read.schema(schema).parquet(f"{table}/rows/{load.folder}")
        replaced = [value for value in current if value is not None]
        if part is None and replaced:
            rows = rows.where(F.col(column).isNull() | ~F.col(column).cast("string").isin(replaced))
        parts.append(rows)
    return reduce(DataFrame.unionByName, parts)
