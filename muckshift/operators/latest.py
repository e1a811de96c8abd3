"""Latest row per key.

Legacy jobs keep, for each key, the row with the greatest modification time.
Here that is one sorted aggregation with ``max_by`` over an ordering struct:
Spark aggregates each map partition before the shuffle, so a key that holds
a third of the table still sends one row per map task across the network,
and no group is ever collected into one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def latest_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[Column],
                   payload: Sequence[str] | None = None,
                   count_as: str | None = None, smallest: bool = False) -> DataFrame:
    """One row per ``keys``: the row whose ``order`` values are greatest.

    ``order`` is compared left to right; a NULL value loses to any non-NULL
    one, and a group whose values are all NULL still keeps one row. Put a
    unique column last in ``order`` to make ties deterministic. NULL keys
    form a group of their own. ``payload`` lists the columns copied from
    the kept row (default: all others); ``count_as`` adds the group size.
    With ``smallest`` the row with the smallest ``order`` values is kept
    instead (NULL then wins, so order by ``col.isNull()`` first to avoid it).
    """
    keys = list(keys)
    columns = list(payload) if payload is not None else [c for c in df.columns if c not in keys]
    ranking = F.struct(*[c.alias(f"o{i}") for i, c in enumerate(order)])
    pick = F.min_by if smallest else F.max_by
    aggs = [pick(F.struct(*[F.col(c) for c in columns]), ranking).alias("kept")]
    if count_as:
        aggs.append(F.count(F.lit(1)).alias(count_as))
    out = df.groupBy(*keys).agg(*aggs)
    tail = [count_as] if count_as else []
    return out.select(*keys, *[F.col(f"kept.{c}").alias(c) for c in columns], *tail)
