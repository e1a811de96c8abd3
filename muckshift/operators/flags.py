"""Set-based fix-ups that the legacy loader ran as live UPDATE statements.

Each is a DataFrame transform applied before the write: count what a vehicle
or site holds per key (one aggregation, combined map-side), join the counts
back, and set the flag where the rule holds.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def state_counts(cards: DataFrame, key: str, state: str = "state") -> DataFrame:
    """Per non-NULL ``key``: cards in state 0, in state 1 and in total."""
    return (cards.where(F.col(key).isNotNull())
            .groupBy(key)
            .agg(F.count_if(F.col(state) == 0).alias("cards_state0"),
                 F.count_if(F.col(state) == 1).alias("cards_state1"),
                 F.count(F.lit(1)).alias("cards_total")))


def vehicles_without_valid_cards(cards: DataFrame, key: str = "cid") -> DataFrame:
    """Vehicles whose cards include none in the valid state 0."""
    return state_counts(cards, key).where(F.col("cards_state0") == 0)


def expire_cards(snapshot: DataFrame, vehicle: str, flag: str, cards: DataFrame,
                 card_vehicle: str = "cid", card_state: str = "state") -> DataFrame:
    """Reset ``flag`` from 1 to 0 on vehicles that have cards but none valid.

    Vehicles without any card, and flags other than 1, keep their value.
    """
    counts = state_counts(cards.select(F.col(card_vehicle).alias("_v"),
                                       F.col(card_state).alias("state")), "_v")
    joined = snapshot.join(counts.select("_v", "cards_state0", "cards_total"),
                           snapshot[vehicle] == F.col("_v"), "left")
    expired = (F.col(flag) == 1) & (F.col("cards_total") > 0) & (F.col("cards_state0") == 0)
    new_flag = F.when(expired, F.lit(0).cast(snapshot.schema[flag].dataType)).otherwise(F.col(flag))
    return joined.withColumn(flag, new_flag).drop("_v", "cards_state0", "cards_total")


def clear_sentinel(df: DataFrame, column: str, sentinel) -> DataFrame:
    """Replace the sentinel value of ``column`` by NULL; other values stay."""
    return df.withColumn(column, F.nullif(F.col(column), F.lit(sentinel)))


def update_where(df: DataFrame, condition: Column, values: dict) -> DataFrame:
    """Set the listed columns on rows meeting ``condition``; others keep theirs."""
    return df.withColumns({
        name: F.when(condition, (value if isinstance(value, Column) else F.lit(value))
                     .cast(df.schema[name].dataType)).otherwise(F.col(name))
        for name, value in values.items()})


def remove_links_of(links: DataFrame, link_user: str, users: DataFrame, user_id: str,
                    scope: Column) -> DataFrame:
    """Links whose user is not a user in ``scope``; repeated and NULL-user links stay."""
    doomed = users.where(scope).select(F.col(user_id).alias("_uid")).where(
        F.col("_uid").isNotNull()).distinct()
    return links.join(doomed, links[link_user] == doomed["_uid"], "left_anti")
