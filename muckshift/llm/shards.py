"""Split a corpus into shards of near-equal bytes by a k-d tree over document metadata.

A node of the tree is split at the weighted median of the metadata column in
which it is widest, until each leaf is one shard. Documents of one language,
source and length so lie together, and a reader can skip shards. Medians are
found by histograms that Spark aggregates, each finer than the last; only a
node's summary, one short row, reaches the driver.

Texts with many copies are placed first, whole, where they fit best; the tree
then fills the room that they leave.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from muckshift.llm.common import read_table, running_totals, spread_for, stored

SHARDS = 16
#: Units with more than this share of a shard's target are placed before the others.
LARGE_SHARE = 0.03
#: A split may miss its target by this share of a shard.
TOLERANCE = 0.002
BINS = 1_024
_KEY_BITS = 30


def with_rank(rows: DataFrame, column: str, name: str) -> DataFrame:
    """Add ``name``: the number of the row's value among the column's distinct values in order, NULL first."""
    values = rows.select(F.col(column).alias("_value")).distinct()
    ranks = stored(values.withColumn(
        name, F.row_number().over(Window.orderBy(F.col("_value").asc_nulls_first())).cast("double")), "shards")
    return rows.join(ranks, F.col(column).eqNullSafe(F.col("_value"))).drop("_value")


def _units(rows: DataFrame, dims: list[str], target: float) -> DataFrame:
    """Give each row the ``unit`` that moves as a whole: all copies of its text, or itself where those exceed a shard.

    ``unit_size`` has the unit's bytes.
    """
    # Stored, so that the join below stands alone and Spark can split a text with many copies.
    groups = stored(rows.groupBy("text_key").agg(
        F.sum("size").alias("_bytes"), *[F.min(d).alias(f"_{d}") for d in dims]), "shards")
    alone = F.col("_bytes") > target
    # Copies take the least metadata of their group, so that all fall on one side of a split.
    return rows.join(groups, "text_key").select(
        "doc_id", "size", "text_crc32", "row",
        F.when(alone, F.xxhash64("text_key", "row")).otherwise(F.xxhash64("text_key")).alias("unit"),
        F.when(alone, F.col("size")).otherwise(F.col("_bytes")).alias("unit_size"),
        *[F.when(alone, F.col(d)).otherwise(F.col(f"_{d}")).alias(d) for d in dims])


def place_large(sizes: dict[int, int], shards: int, target: float) -> tuple[dict[int, int], list[int]]:
    """A shard for each large unit, and the bytes in each shard then.

    From the largest down, a unit goes to the fullest shard that it fits
    into, or to the emptiest if it fits into none.
    """
    found, loads = {}, [0] * shards
    for unit, size in sorted(sizes.items(), key=lambda u: (-u[1], u[0])):
        fitting = [s for s in range(shards) if loads[s] + size <= target]
        found[unit] = max(fitting, key=lambda s: loads[s]) if fitting else loads.index(min(loads))
        loads[found[unit]] += size
    return found, loads


def room_left(loads: list[int], rest: float) -> list[float]:
    """How many of the ``rest`` bytes each shard takes, so that the emptiest are filled to one level."""
    level, below = 0.0, sorted(loads)
    while below:
        level = (rest + sum(below)) / len(below)
        if level >= below[-1]:
            break
        below.pop()
    return [max(0.0, level - load) for load in loads]


def _key(low: Column, high: Column, value: Column) -> Column:
    """Place of the value in the node's range, then the unit's hash, as one number that orders the node's rows."""
    place = F.when(high > low, (value - low) / (high - low)).otherwise(0.0)
    return (F.floor(place * (1 << _KEY_BITS)) * (1 << _KEY_BITS)
            + F.pmod(F.xxhash64("unit"), F.lit(1 << _KEY_BITS)))


def _medians(rows: DataFrame, wanted: dict[int, float], slack: float) -> dict[int, int]:
    """For each node the last key of its left side, so that the left side weighs ``wanted``.

    ``rows`` has ``node``, ``key`` and ``size``. Each pass sums the weights in
    ``BINS`` bins of the range that holds the median, and goes on in the one
    bin that holds it. A range narrows to the keys that occur, so rows with
    equal values don't slow it.
    """
    spark = rows.sparkSession
    ranges = {node: (0, (1 << (2 * _KEY_BITS + 1)), goal) for node, goal in wanted.items()}
    found: dict[int, int] = {}
    while ranges:
        table = F.broadcast(spark.createDataFrame(
            [(n, low, high, max(1, -(-(high - low + 1) // BINS))) for n, (low, high, _) in ranges.items()],
            "node int, lo long, hi long, width long"))
        bins = (rows.join(table, "node").where("key between lo and hi")
                .groupBy("node", F.expr("(key - lo) div width").alias("bin"))
                .agg(F.sum("size").alias("weight"), F.min("key").alias("first"), F.max("key").alias("last")))
        parts: dict[int, list] = {node: [] for node in ranges}
        for row in sorted(bins.collect(), key=lambda r: r["bin"]):
            parts[row["node"]].append(row)
        for node, (low, _, goal) in list(ranges.items()):
            before, previous = 0, low - 1
            for part in parts[node][:-1]:
                if before + part["weight"] >= goal:
                    break
                before, previous = before + part["weight"], part["last"]
            else:
                part = parts[node][-1]
            short, over = goal - before, before + part["weight"] - goal
            if min(short, over) <= slack or part["first"] == part["last"]:
                found[node] = previous if short < over else part["last"]
            else:
                ranges[node] = (part["first"], part["last"], short)
        ranges = {n: r for n, r in ranges.items() if n not in found}
    return found


def kd_shards(docs: DataFrame, dims: list[str], room: Sequence[float]) -> DataFrame:
    """Add ``shard`` to rows with ``unit``, ``size`` and the numeric columns ``dims``.

    Rows of a unit must agree in ``dims``. ``room`` has the bytes wanted in
    each shard; each split gives both sides what their shards call for, so
    any number of shards works.
    """
    shards = len(room)
    spark = docs.sparkSession
    rows = docs.withColumn("node", F.lit(0))
    leaves = {0: shards}
    whole = None
    while any(n > 1 for n in leaves.values()):
        ends = [f(d).alias(f"{f.__name__}_{d}") for d in dims for f in (F.min, F.max)]
        nodes = {r["node"]: r for r in rows.groupBy("node").agg(F.sum("size").alias("size"), *ends).collect()}
        if not nodes:
            break
        whole = whole or nodes[0]
        cuts, goals = {}, {}
        for node, count in leaves.items():
            if count == 1 or node not in nodes:
                continue
            row = nodes[node]
            spans = [(row[f"max_{d}"] - row[f"min_{d}"]) / ((whole[f"max_{d}"] - whole[f"min_{d}"]) or 1.0) for d in dims]
            dim = spans.index(max(spans))
            cuts[node] = (dim, row[f"min_{dims[dim]}"], row[f"max_{dims[dim]}"])
            left, both = sum(room[node:node + count // 2]), sum(room[node:node + count])
            goals[node] = row["size"] * (left / both if both else count // 2 / count)
        if not cuts:
            break
        table = spark.createDataFrame([(n, *c) for n, c in cuts.items()], "node int, dim int, low double, high double")
        value = F.element_at(F.array(*[F.col(d).cast("double") for d in dims]), F.col("dim") + 1)
        keyed = stored(rows.join(F.broadcast(table), "node", "left")
                       .withColumn("key", F.when(F.col("dim").isNotNull(), _key(F.col("low"), F.col("high"), value)))
                       .drop("dim", "low", "high"), "shards")
        last = _medians(keyed.where("key is not null"), goals, whole["size"] / shards * TOLERANCE)
        following = {}
        moves = []
        for node, count in leaves.items():
            if node not in last:
                following[node] = 1 if node not in nodes else count
                continue
            right = node + count // 2
            following[node], following[right] = count // 2, count - count // 2
            moves.append((node, last[node], right))
        table = spark.createDataFrame(moves, "node int, last long, right int")
        rows = (keyed.join(F.broadcast(table), "node", "left")
                .withColumn("node", F.when(F.col("key") > F.col("last"), F.col("right")).otherwise(F.col("node")))
                .drop("key", "last", "right"))
        leaves = following
    return rows.withColumnRenamed("node", "shard")


def shard_documents(docs: DataFrame, shards: int = SHARDS) -> DataFrame:
    """Every document's shard and its place there.

    Returns ``doc_id``, ``size`` (UTF-8 bytes of the text plus 1, NULL has
    none), ``text_crc32``, ``law`` (``bytes``: shards have near-equal sizes),
    ``shard``, ``slot`` (gapless from 0) and ``grown_shard`` (always NULL:
    another number of shards moves rows freely). Equal texts share a shard
    unless they hold more bytes than one. Where such groups can't be packed
    into the shards, one shard holds more than the others. An empty table
    gives no rows.
    """
    spark = docs.sparkSession
    text = F.coalesce(F.col("text"), F.lit(""))
    rows = stored(docs.select(
        "doc_id", (F.octet_length(text) + 1).cast("bigint").alias("size"),
        F.crc32(F.encode(text, "UTF-8")).alias("text_crc32"), F.xxhash64(text).alias("text_key"),
        "source", "lang",
        F.octet_length(text).cast("double").alias("by_size"),
        F.monotonically_increasing_id().alias("row")), "shards")
    total, count = rows.agg(F.coalesce(F.sum("size"), F.lit(0)), F.count("*")).first()
    rows = with_rank(with_rank(rows, "source", "by_source"), "lang", "by_lang")
    dims = ["by_lang", "by_source", "by_size"]
    target = total / shards
    units = stored(_units(rows, dims, target), "shards")
    large = F.col("unit_size") > target * LARGE_SHARE
    # Fewer than shards / LARGE_SHARE units are large.
    sizes = {r["unit"]: r["unit_size"] for r in units.where(large).select("unit", "unit_size").distinct().collect()}
    first, loads = place_large(sizes, shards, target)
    table = spark.createDataFrame(list(first.items()), "unit long, shard int")
    placed = (kd_shards(units.where(~large), dims, room_left(loads, total - sum(loads)))
              .select("doc_id", "size", "text_crc32", "row", "shard")
              .unionByName(units.where(large).join(F.broadcast(table), "unit")
                           .select("doc_id", "size", "text_crc32", "row", "shard")))
    spread = spread_for(count)
    dealt = placed.withColumn("_one", F.lit(1)).withColumn("_part", F.pmod(F.xxhash64("row"), F.lit(spread)))
    return running_totals(dealt, "shard", "_part", ["row"], "_one", "slot").select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"))


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Every document of the corpus with its shard."""
    return shard_documents(read_table(spark, folder, "documents"))
