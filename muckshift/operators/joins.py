"""Lookups and existence tests between legacy tables.

Legacy joins on names, areas and regulators fan out when the dimension
repeats a key. Every lookup here first reduces the dimension to one row per
join key (the smallest id, plus how many rows matched), so a keyed target
never gains rows, and the reduced side is small enough for adaptive
execution to broadcast it at run time when its measured size allows.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def first_match(dim: DataFrame, key: str, value: str, value_as: str,
                count_as: str | None = None, key_as: str | None = None) -> DataFrame:
    """Reduce ``dim`` to one row per non-NULL ``key``: the smallest ``value``
    (binary order for text) and, optionally, the number of rows with that key."""
    aggs = [F.min(value).alias(value_as)]
    if count_as:
        aggs.append(F.count(F.lit(1)).alias(count_as))
    reduced = dim.where(F.col(key).isNotNull()).groupBy(key).agg(*aggs)
    return reduced.withColumnRenamed(key, key_as) if key_as else reduced


def lookup_first(df: DataFrame, on: str, dim: DataFrame, dim_key: str, value: str,
                 value_as: str, count_as: str | None = None, unique: bool = False) -> DataFrame:
    """Left-enrich ``df`` with the smallest matching ``dim.value`` for exact
    equality of ``df.on`` and ``dim.dim_key``; NULL never matches.

    With ``count_as`` the number of matching dimension rows is added, 0 when
    none match. ``unique`` declares ``dim_key`` a key of ``dim`` (a target's
    primary key), which makes the reduction unnecessary.
    """
    tag = f"_k_{value_as}"
    if unique and not count_as:
        reduced = dim.select(F.col(dim_key).alias(tag), F.col(value).alias(value_as))
    else:
        reduced = first_match(dim, dim_key, value, value_as, count_as, key_as=tag)
    out = df.join(reduced, df[on] == reduced[tag], "left").drop(tag)
    if count_as:
        out = out.withColumn(count_as, F.coalesce(F.col(count_as), F.lit(0).cast("bigint")))
    return out


def resolve_users(df: DataFrame, users: DataFrame, roles: Mapping[str, str],
                  login: str = "username", user_id: str = "id", unique: bool = True) -> DataFrame:
    """Turn login-name columns into user ids, one left join per role.

    ``roles`` maps an output column to the login column of ``df``. Logins
    are matched exactly; unknown, blank or NULL logins give NULL. Logins are
    the users target's key (``unique``); otherwise the smallest id is taken.
    """
    if unique:
        dim = users.select(F.col(login).alias("_login"), F.col(user_id).alias("_uid"))
    else:
        dim = first_match(users, login, user_id, "_uid", key_as="_login")
    out = df
    for out_col, login_col in roles.items():
        side = dim.withColumnRenamed("_uid", out_col).withColumnRenamed("_login", f"_l_{out_col}")
        out = out.join(side, out[login_col] == side[f"_l_{out_col}"], "left").drop(f"_l_{out_col}")
    return out


def keys_present(df: DataFrame, key: str, refs: Sequence[tuple[DataFrame, str]],
                 flag: str) -> DataFrame:
    """Add boolean ``flag``: whether ``df.key`` equals any non-NULL reference key.

    The reference key sets are unioned and de-duplicated first, so the join
    adds no rows.
    """
    keysets = None
    for ref, col in refs:
        part = ref.select(F.col(col).alias("_ref")).where(F.col("_ref").isNotNull())
        keysets = part if keysets is None else keysets.unionByName(part)
    marks = keysets.distinct().withColumn(flag, F.lit(True))
    out = df.join(marks, df[key] == marks["_ref"], "left").drop("_ref")
    return out.withColumn(flag, F.coalesce(F.col(flag), F.lit(False)))


def referenced_by(df: DataFrame, key: str, refs: Sequence[tuple[DataFrame, str]]) -> DataFrame:
    """Rows whose ``key`` appears in any reference column (semi join)."""
    keysets = None
    for ref, col in refs:
        part = ref.select(F.col(col).alias("_ref")).where(F.col("_ref").isNotNull())
        keysets = part if keysets is None else keysets.unionByName(part)
    return df.join(keysets, df[key] == keysets["_ref"], "left_semi")


def not_referenced_by(df: DataFrame, key: str, ref: DataFrame, ref_key: str) -> DataFrame:
    """Rows whose ``key`` equals no non-NULL ``ref.ref_key`` (anti join).

    NULL references are dropped first, so unlike SQL ``NOT IN`` a single
    NULL reference does not remove every row.
    """
    keys = ref.select(F.col(ref_key).alias("_ref")).where(F.col("_ref").isNotNull())
    return df.join(keys, df[key] == keys["_ref"], "left_anti")


def set_where_exists(df: DataFrame, key: str, other: DataFrame, other_key: str,
                     column: str, value, condition: Column | None = None) -> DataFrame:
    """Set ``column`` to ``value`` on rows whose ``key`` has a matching row in
    ``other`` (optionally only rows meeting ``condition``); keep the old value
    elsewhere. Repeated matches change nothing."""
    matches = other if condition is None else other.where(condition)
    keys = (matches.select(F.col(other_key).alias("_hit")).where(F.col("_hit").isNotNull())
            .distinct())
    joined = df.join(keys, df[key] == keys["_hit"], "left")
    target_type = df.schema[column].dataType
    updated = F.when(F.col("_hit").isNotNull(), F.lit(value).cast(target_type)).otherwise(F.col(column))
    return joined.withColumn(column, updated).drop("_hit")
