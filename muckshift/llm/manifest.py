"""Merkle manifest of a document table: one root digest, and for every row a proof that it belongs to it.

The rows of each language form a binary hash tree, and the roots of these
trees form another. A tree is an append-only log of digests in postorder:
a node is written as soon as its children are complete. So the place of a
node follows from its height and number alone, and siblings are found in the
log without pointers. Trees are built in aligned blocks of leaves, each by a
task of its own; the blocks' roots are the leaves of the next, far smaller tree.
"""

from __future__ import annotations

from hashlib import sha256

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from muckshift.llm.common import read_table, stored, with_group_values
from muckshift.operators.keys import assign_keys

#: Height of a full block; it has two to this power leaves.
BLOCK_HEIGHT = 10
FIELDS = ("doc_id", "source", "lang", "n_chars", "text")
#: Every document whose id has a CRC-32 that this number divides is changed, to see that its proof then fails.
TAMPER_EVERY = 7

_DIGEST = 64
_PATH = pa.list_(pa.struct([("left", pa.string()), ("right", pa.string())]))


def _hash(*digests: str) -> str:
    return sha256("".join(digests).encode()).hexdigest()


def append_log(leaves: list[str], height: int) -> list[str]:
    """The digests of a tree in postorder, its root last; ``height`` is at least that of the leaves.

    Every two nodes of a level in a row have one parent. A last node without
    a partner has a parent of its own.
    """
    log, complete = [], []
    for i, node in enumerate(leaves):
        log.append(node)
        while i & 1:
            node = _hash(complete.pop(), node)
            log.append(node)
            i >>= 1
        complete.append(node)
    last = None
    for level in range(height):
        run = [complete.pop()] if len(leaves) >> level & 1 else []
        run += [last] if last else []
        if run:
            last = _hash(*run)
            log.append(last)
    return log


def log_position(leaves: int, level: int, number: int) -> int:
    """Place in the log of node ``number`` of a ``level``, where level 0 are the ``leaves``.

    Before a leaf come all earlier leaves and the subtrees that they complete.
    The nodes that lack leaves come after all others, from the lowest up.
    """
    last = ((number + 1) << level) - 1
    if last < leaves:
        return 2 * last - last.bit_count() + level
    lowest = (leaves & -leaves).bit_length()
    return 2 * leaves - leaves.bit_count() + level - lowest


def siblings(log: str, leaves: int, height: int, leaf: int) -> list[tuple[str, str]]:
    """For each level the digests left and right of the node above ``leaf``, empty where there is none."""
    path = []
    for level in range(height):
        other = (leaf >> level) ^ 1
        if other << level >= leaves:
            path.append(("", ""))
            continue
        start = _DIGEST * log_position(leaves, level, other)
        digest = log[start:start + _DIGEST]
        path.append(("", digest) if other & 1 else (digest, ""))
    return path


def write_logs(nodes: DataFrame) -> DataFrame:
    """Build the trees over ``nodes`` (``tree``, ``number``, ``digest``) block by block.

    Returns one row per block: its ``tree``, ``block`` number, count of
    ``leaves``, ``height``, ``log`` of joined digests and ``root``.
    """
    def build(block: pa.Table) -> pa.Table:
        block = block.sort_by("number")
        leaves = block.column("digest").to_pylist()
        # The first block is full or the only one; the last of several climbs to the height of the others.
        height = BLOCK_HEIGHT if block.column("block")[0].as_py() else (len(leaves) - 1).bit_length()
        log = append_log(leaves, height)
        return pa.table({"tree": block.column("tree")[:1], "block": block.column("block")[:1], "leaves": [len(leaves)],
                         "height": [height], "log": ["".join(log)], "root": [log[-1]]})

    blocks = nodes.select("tree", "number", "digest", _block())
    return stored(blocks.groupBy("tree", "block").applyInArrow(
        build, "tree long, block long, leaves long, height long, log string, root string"), "manifest")


def _block() -> Column:
    return F.shiftright("number", BLOCK_HEIGHT).alias("block")


def _with_siblings(nodes: DataFrame, logs: DataFrame) -> DataFrame:
    """Add each node's siblings in its block as ``own_path``."""
    def find(rows: pa.Table, logs: pa.Table) -> pa.Table:
        log, leaves, height = (logs.column(c)[0].as_py() for c in ("log", "leaves", "height"))
        first = rows.column("block")[0].as_py() << BLOCK_HEIGHT
        sides = [side for number in rows.column("number").to_pylist()
                 for side in siblings(log, leaves, height, number - first)]
        steps = pa.StructArray.from_arrays([pa.array([s[i] for s in sides], pa.string()) for i in (0, 1)],
                                           ["left", "right"])
        ends = pa.array(range(0, height * len(rows) + 1, height) if height else [0] * (len(rows) + 1), pa.int32())
        return rows.append_column("own_path", pa.ListArray.from_arrays(ends, steps).cast(_PATH))

    nodes = nodes.withColumn("block", _block())
    schema = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in nodes.schema)
    return nodes.groupBy("tree", "block").cogroup(logs.groupBy("tree", "block")).applyInArrow(
        find, schema + ", own_path array<struct<left: string, right: string>>")


def tree_paths(nodes: DataFrame) -> DataFrame:
    """Each node's ``path`` of siblings from its level up, and the ``root`` of its tree.

    ``nodes`` has ``tree``, ``number`` (from 0 without gaps) and ``digest``.
    """
    logs = write_logs(nodes)
    return _with_siblings(nodes, logs).join(_paths_above(logs), ["tree", "block"]).select(
        "tree", "number", F.concat("own_path", "path").alias("path"), "root")


def _paths_above(logs: DataFrame) -> DataFrame:
    """For each block the ``path`` from its root to that of the tree, and that ``root``."""
    if logs.where("block > 0").isEmpty():
        return logs.select("tree", "block", F.array().cast("array<struct<left: string, right: string>>").alias("path"), "root")
    tops = logs.select("tree", F.col("block").alias("number"), F.col("root").alias("digest"))
    return stored(tree_paths(tops).withColumnRenamed("number", "block"), "manifest")


def row_digest(**changed: Column) -> Column:
    """SHA-256 of a document's fields, each as its length in bytes and its value, or a dash for NULL."""
    values = [changed.get(name, F.col(name)).cast("string") for name in FIELDS]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(v).cast("string"), F.lit(":"), v), F.lit("-"))
                             for v in values]), 256)


def _folded(leaf: Column, path: Column) -> Column:
    """The root that ``leaf`` and its siblings give."""
    return F.aggregate(path, leaf, lambda node, side: F.sha2(F.concat(side["left"], node, side["right"]), 256))


def prove_rows(docs: DataFrame) -> DataFrame:
    """Every document's digest, proof and roots, and whether a copy with some rows changed still fits.

    Returns ``doc_id``, ``leaf``, ``subroot`` (of its language), ``root``,
    ``proof_sha256`` (a digest of all siblings), ``folded_root`` (from the
    changed row and the original siblings) and ``verified``. A change adds 1
    to ``n_chars``; a NULL stays as it is. Repeated ids lie side by side, in
    order of their digests. An empty table gives no rows.
    """
    is_changed = F.crc32(F.col("doc_id").cast("string").cast("binary")) % TAMPER_EVERY == 0
    leaves = docs.select("doc_id", "lang", row_digest().alias("leaf"), F.when(
        is_changed, row_digest(n_chars=F.col("n_chars").cast("bigint") + 1)).alias("changed"))
    placed = stored(assign_keys(leaves.withColumn("_order", F.struct("lang", "doc_id", "leaf")), "_order", "place", -1)
                    .drop("_order"), "manifest")
    # A tree goes by the place of its first leaf; rows without a language come first of all.
    nodes = with_group_values(placed, "lang", "manifest", tree=F.min("place")).select(
        F.coalesce("tree", F.lit(0)).alias("tree"), (F.col("place") - F.coalesce("tree", F.lit(0))).alias("number"),
        F.col("leaf").alias("digest"), "doc_id", "changed")
    trees = stored(assign_keys(nodes.select("tree").distinct(), "tree", "rank", -1), "manifest")
    logs = write_logs(nodes)
    above = _paths_above(logs)
    subroots = above.where("block = 0").join(trees, "tree").select(
        F.lit(0).cast("bigint").alias("tree"), F.col("rank").alias("number"), F.col("root").alias("digest"),
        F.col("tree").alias("of_tree"))
    tops = stored(subroots.select("number", "of_tree").join(tree_paths(subroots.drop("of_tree")), "number").select(
        F.col("of_tree").alias("tree"), F.col("path").alias("top_path"), F.col("root").alias("top_root")), "manifest")
    blocks = above.join(tops, "tree").select(
        "tree", "block", F.concat("path", "top_path").alias("_above"), F.col("root").alias("subroot"),
        F.col("top_root").alias("root"))
    path = F.concat("own_path", "_above")
    rows = _with_siblings(nodes, logs).join(blocks, ["tree", "block"]).select(
        "doc_id", F.col("digest").alias("leaf"), "subroot", "root",
        F.sha2(F.array_join(F.transform(path, lambda side: F.concat(side["left"], side["right"])), ""), 256).alias(
            "proof_sha256"), _folded(F.coalesce("changed", "digest"), path).alias("folded_root"))
    return rows.withColumn("verified", F.col("folded_root") == F.col("root"))


def document_proofs(spark: SparkSession, folder: str) -> DataFrame:
    """A proof for every document of the corpus, checked against a copy with some rows changed."""
    return prove_rows(read_table(spark, folder, "documents"))
