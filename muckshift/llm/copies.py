"""Exact duplicates: find texts that are equal but for the case of A-Z and keep one row of each.

Copies are very uneven: one text may fill a third of the corpus. A
Misra-Gries sketch finds the digests that are frequent. Their counts and
winners are then verified exactly and broadcast, a bounded number of short
rows, so every other row with such a digest is settled where it is read. Only
the remaining digests, none of which is frequent, are shuffled and grouped.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from muckshift.llm.common import lower_ascii, read_table, stored

#: At most this many frequent digests are broadcast; a text outside them has fewer than 1 in so many rows.
MAX_FREQUENT = 1_000
#: Counters of the sketch in each task.
SKETCH_COUNTERS = 20_000


def text_digest(text: Column) -> Column:
    """SHA-256 of the text with A-Z in lower case, in UTF-8, as lower-case hexadecimal digits."""
    return F.sha2(lower_ascii(text), 256)


def frequent_winners(rows: DataFrame, digest: str, rank: str, max_frequent: int = MAX_FREQUENT,
                     counters: int = SKETCH_COUNTERS) -> DataFrame:
    """The frequent digests of ``rows``, each with its exact count and its largest ``rank``."""
    sketch = rows.select(F.expr(f"approx_top_k({digest}, {max_frequent}, {counters})").alias("_top"))
    frequent = sketch.select(F.explode("_top").alias("_item")).select(F.col("_item.item").alias(digest))
    return (rows.join(F.broadcast(frequent), digest).groupBy(digest)
            .agg(F.count("*").alias("_copies"), F.max(rank).alias("_winner"))
            .where("_copies > 1"))


def copy_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: its group of equal texts and whether it is the row that stays.

    Returns the id, ``keep_id`` (largest id of the group), ``group_size``,
    ``kept`` and ``text_sha256``. A NULL text equals an empty one. A NULL id
    stays only where the group has no other. Of repeated rows with the winning
    id exactly one is kept. An empty table gives no rows.
    """
    rows = stored(docs.select(F.col(id_col), text_digest(F.col(text_col)).alias("text_sha256"),
                              F.monotonically_increasing_id().alias("_row")), "copies")
    rows = rows.withColumn("_rank", F.struct(F.col(id_col), F.col("_row")))
    winners = stored(frequent_winners(rows, "text_sha256", "_rank"), "copies")
    group = Window.partitionBy("text_sha256")
    hot = rows.join(F.broadcast(winners), "text_sha256")
    rare = (rows.join(F.broadcast(winners.select("text_sha256")), "text_sha256", "left_anti")
            .withColumn("_copies", F.count("*").over(group))
            .withColumn("_winner", F.max("_rank").over(group)))
    return hot.unionByName(rare).select(
        F.col(id_col), F.col(f"_winner.{id_col}").alias("keep_id"), F.col("_copies").alias("group_size"),
        (F.col("_row") == F.col("_winner._row")).alias("kept"), "text_sha256")


def drop_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The documents without their exact copies, all columns as they were.

    The rule is that of ``copy_groups``. Copies of frequent texts are dropped
    where they are read; the others are combined before the shuffle.
    """
    whole = docs.select(F.struct(*docs.columns).alias("_doc"), text_digest(F.col(text_col)).alias("_digest"),
                        F.col(id_col).alias("_id"))
    winners = stored(frequent_winners(stored(whole.select("_digest", "_id"), "copies"), "_digest", "_id"), "copies")
    left = (whole.join(F.broadcast(winners), "_digest", "left")
            .where(F.col("_copies").isNull() | F.col("_id").eqNullSafe(F.col("_winner"))))
    order = F.struct(F.col("_id"), F.xxhash64(*[F.col(f"_doc.`{c}`") for c in docs.columns]))
    return left.groupBy("_digest").agg(F.max_by("_doc", order).alias("_doc")).select("_doc.*")


def document_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with its group of exact copies."""
    return copy_groups(read_table(spark, folder, "documents"))


COPY_GROUPS_SQL = """
WITH t AS (
  SELECT doc_id, sha256(translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ',
                                  'abcdefghijklmnopqrstuvwxyz')) AS text_sha256
  FROM documents)
SELECT doc_id, max(doc_id) OVER g AS keep_id, count(*) OVER g AS group_size,
       doc_id = max(doc_id) OVER g AS kept, text_sha256
FROM t WINDOW g AS (PARTITION BY text_sha256)
"""
