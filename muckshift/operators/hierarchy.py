"""Parent-pointer hierarchies of regulator units.

``direct_children`` follows parent links one level, as the legacy jobs do.
``ancestor_paths`` follows them to the top by pointer jumping: in each round
every unit jumps to its current target's target, concatenating path
segments, so a chain of length d is resolved in about log2(d) rounds of one
self-join each, with lineage cut by a checkpoint after every round.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from muckshift.session import checkpoint_root


def direct_children(units: DataFrame, root: str, id_col: str = "id",
                    parent_col: str = "parentid", name_col: str = "unitname") -> DataFrame:
    """The unit ``root`` and the units whose parent is exactly ``root``, each
    with its parent's name and the parent and child names joined."""
    parents = units.select(F.col(id_col).alias("_pid"), F.col(name_col).alias("parent_name"))
    chosen = units.where((F.col(id_col) == root) | (F.col(parent_col) == root))
    out = chosen.join(parents, chosen[parent_col] == parents["_pid"], "left").drop("_pid")
    full = (F.when(F.col("parent_name").isNotNull() & F.col(name_col).isNotNull(),
                   F.concat(F.col("parent_name"), F.col(name_col)))
            .otherwise(F.col(name_col)))
    return out.withColumn("full_name", full)


def _follow(nodes: DataFrame, segment: Column, total: int) -> DataFrame:
    """Let every unit jump along its chain until it ends or is longer than there are units.

    ``seg`` collects ``segment`` of all units passed, top first.
    """
    state = nodes.select("id", "next", segment.alias("seg"), F.lit(1).cast("bigint").alias("depth"))
    state = state.checkpoint(eager=True)
    while True:
        hop = state.select(F.col("id").alias("h_id"), F.col("next").alias("h_next"),
                           F.col("seg").alias("h_seg"), F.col("depth").alias("h_depth"))
        jump = F.col("h_id").isNotNull() & (F.col("depth") <= total)
        state = state.join(hop, state["next"] == hop["h_id"], "left").select(
            "id",
            F.when(jump, F.col("h_next")).otherwise(F.col("next")).alias("next"),
            F.when(jump, F.concat(F.col("h_seg"), F.col("seg"))).otherwise(F.col("seg")).alias("seg"),
            F.when(jump, F.col("depth") + F.col("h_depth")).otherwise(F.col("depth")).alias("depth"),
        ).checkpoint(eager=True)
        waiting = state.where(F.col("depth") <= total).join(
            nodes.select(F.col("id").alias("next")), "next", "left_semi")
        if waiting.isEmpty():
            return state


def ancestor_paths(units: DataFrame, id_col: str = "id", parent_col: str = "parentid") -> DataFrame:
    """Full top-down path and depth of every unit.

    The chain from a unit follows parent links until a parent that is NULL,
    blank or not a unit id; a non-blank such parent is still written as the
    first path element. ``path`` is ``/top/.../unit/``; ``depth`` counts the
    units on the chain. A chain that revisits a unit gives NULL for both.
    Such chains are found first, by depth alone, so text is only built for
    chains that end.
    """
    checkpoint_root(units.sparkSession)
    nodes = units.select(F.col(id_col).alias("id"), F.col(parent_col).alias("next"))
    total = nodes.count()
    endless = _follow(nodes, F.lit(""), total).where(F.col("depth") > total).select("id")
    ending = _follow(nodes.join(endless, "id", "left_anti"), F.concat("id", F.lit("/")), total)
    blank = F.col("next").isNull() | (F.col("next") == "")
    path = (F.when(blank, F.concat(F.lit("/"), F.col("seg")))
            .otherwise(F.concat(F.lit("/"), F.col("next"), F.lit("/"), F.col("seg"))))
    return ending.select(F.col("id").alias(id_col), path.alias("path"), F.col("depth").cast("int").alias("depth")).unionByName(
        endless.select(F.col("id").alias(id_col), F.lit(None).cast("string").alias("path"),
                       F.lit(None).cast("int").alias("depth")))
