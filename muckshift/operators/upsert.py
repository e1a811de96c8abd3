"""Keyed upsert, column defaults and per-tenant reloads of target tables.

The legacy loader sent ``REPLACE INTO`` per row and deleted a tenant's rows
before a reload. On files the same effects are set operations: an anti join
plus a union for the upsert, a filtered union for the reload. Results go to a
new location, never over the input they were computed from.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from muckshift.operators.latest import latest_per_key
from muckshift.session import local_path


def apply_defaults(df: DataFrame, defaults: Mapping[str, Any]) -> DataFrame:
    """Replace NULL in each listed column by that column's default."""
    return df.withColumns({
        name: F.coalesce(F.col(name), F.lit(value).cast(df.schema[name].dataType))
        for name, value in defaults.items()})


def upsert(target: DataFrame, updates: DataFrame, keys: Sequence[str],
           order: Sequence[Column] | None = None,
           defaults: Mapping[str, Any] | None = None) -> DataFrame:
    """Merge ``updates`` into ``target`` by ``keys``.

    An update wholly replaces the target row with its key; its NULLs take the
    column defaults, never the old value. When ``updates`` repeats a key, the
    last row by ``order`` wins. Rows of other keys are unchanged, so running
    the merge twice gives the same table.
    """
    keys = list(keys)
    fresh = updates
    if order is not None:
        fresh = latest_per_key(fresh, keys, order, payload=[c for c in fresh.columns if c not in keys])
    if defaults:
        fresh = apply_defaults(fresh, defaults)
    fresh = fresh.select(*target.columns)
    kept = target.join(fresh.select(*keys).distinct(), keys, "left_anti")
    return kept.unionByName(fresh)


def refresh_tenant(target: DataFrame, fresh: DataFrame, column: str, value: Any) -> DataFrame:
    """Every target row of another tenant (NULL included) plus every fresh row."""
    others = target.where(~F.col(column).eqNullSafe(F.lit(value)))
    return others.unionByName(fresh.select(*target.columns))


def _same_location(a: str, b: str) -> bool:
    return local_path(a).rstrip("/") == local_path(b).rstrip("/")


def upsert_table(spark: SparkSession, target_path: str, updates: DataFrame,
                 keys: Sequence[str], out_path: str, order: Sequence[Column] | None = None,
                 defaults: Mapping[str, Any] | None = None) -> DataFrame:
    """Upsert ``updates`` into the Parquet table at ``target_path``, writing
    the merged table to the new location ``out_path``."""
    if _same_location(target_path, out_path):
        raise ValueError("the merged table must go to a new location, not over its input")
    target = spark.read.parquet(target_path)
    merged = upsert(target, updates, keys, order=order, defaults=defaults)
    merged.write.mode("errorifexists").parquet(out_path)
    return spark.read.parquet(out_path)
