"""Mix sources to target weights along a low-discrepancy schedule.

The mix is a sequence of slots. The slot's number gives a point in [0, 1) of
the golden-ratio sequence, and the source whose share of the cumulative
targets holds that point fills the slot: any stretch of the mix then has
nearly the target weights. Each source's documents are put in a random order
and cut into as many equal blocks of words as the source has slots; its k-th
slot takes its k-th block. A source whose target exceeds its size starts over.
"""

from __future__ import annotations

from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from muckshift.llm.common import read_table, running_totals, spread_for, stored, word_count

WEIGHTS = (5.0, 2.0, 1.0)
#: Words of the mix as a share of all words, and most times that a source is repeated.
SHARE, MAX_REPEATS = 1.5, 2
#: Words in a slot, about.
BLOCK_WORDS = 256
#: Cells of [0, 1) by which a point finds its source.
CELLS = 1_024

_GOLDEN = Fraction(0.6180339887498949)
_STEP = 1 << 20


def source_targets(sizes: DataFrame, weights: Sequence[float] = WEIGHTS, share: float = SHARE,
                   max_repeats: int = MAX_REPEATS) -> DataFrame:
    """One row per source: its number, size, and how many words the mix takes of it.

    ``sizes`` has ``source`` and ``size``. Sources in order of their code
    points, NULL last, get the ``weights`` in turn. They share ``share`` of
    all words by weight; a target stops at ``max_repeats`` times the source,
    and the excess goes to the others by weight. Sorted by size per weight,
    the stopped sources come first, so running sums find them without a loop.
    """
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    number = F.row_number().over(by_name) - 1
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]), (number % len(weights) + 1).cast("int"))
    capped = (sizes.withColumn("source_no", number.cast("bigint")).withColumn("weight", weight)
              .withColumn("cap", F.col("size") * max_repeats))
    order = Window.orderBy(F.col("cap") / F.col("weight"), "source_no")
    before, rest = order.rowsBetween(Window.unboundedPreceding, -1), order.rowsBetween(0, Window.unboundedFollowing)
    every = Window.partitionBy()
    level = ((F.sum("size").over(every) * share - F.coalesce(F.sum("cap").over(before), F.lit(0)))
             / F.sum("weight").over(rest))
    stopped = F.col("cap") <= F.col("_level") * F.col("weight")
    # Among the others the level falls from row to row; the first one's holds for all.
    open_level = F.max(F.when(~stopped, F.col("_level"))).over(every)
    return capped.withColumn("_level", level).select(
        "source", "source_no", F.col("size").alias("source_size"),
        F.when(stopped, F.col("cap").cast("double")).otherwise(open_level * F.col("weight")).alias("target"))


def _point(slot: Column) -> Column:
    """Fraction of the slot's number times the golden ratio, exact enough for any number of slots."""
    coarse = float(_GOLDEN * _STEP % 1)
    whole = F.floor(slot / _STEP)
    return ((whole * coarse) % 1 + (slot - whole * _STEP) * float(_GOLDEN)) % 1


def schedule(spark: SparkSession, targets: DataFrame, block_words: int = BLOCK_WORDS) -> DataFrame:
    """The slots of the mix: ``slot``, ``source_no``, and ``block``, the slot's rank in its source.

    After the last point every source gets one more slot, so that none is left out.
    """
    total = targets.agg(F.sum("target")).first()[0] or 0.0
    slots = int(total // block_words)
    order = Window.orderBy("source_no").rowsBetween(Window.unboundedPreceding, -1)
    start = F.coalesce(F.sum("target").over(order), F.lit(0.0))
    shares = (targets.where("target > 0").withColumn("_from", start / (total or 1.0))
              .withColumn("_to", F.lead("_from", 1, 1.0).over(Window.orderBy("source_no"))))
    cells = stored(shares.select("source_no", "_from", "_to", F.explode(F.sequence(
        F.floor(F.col("_from") * CELLS), F.floor(F.col("_to") * CELLS))).alias("_cell")), "mixture")
    length = spread_for(slots)
    points = spark.range(slots).select(F.col("id").alias("slot"), _point(F.col("id")).alias("_point"))
    drawn = (points.withColumn("_cell", F.floor(F.col("_point") * CELLS)).join(cells, "_cell")
             .where("_point >= _from and _point < _to").select("slot", "source_no"))
    last = targets.where("target > 0").select((F.col("source_no") + slots).alias("slot"), "source_no")
    taken = drawn.unionByName(last).withColumn("_one", F.lit(1)).withColumn("_part", F.floor(F.col("slot") / length))
    return running_totals(taken, "source_no", "_part", ["slot"], "_one", "block").select("slot", "source_no", "block")


def place(docs: DataFrame, targets: DataFrame, rows: int, seed: int = 0) -> DataFrame:
    """Shuffle each source's documents and add ``start``: the words of its source before each.

    ``docs`` needs ``source``, ``size`` and ``doc_id``. The order depends on
    the seed and the rows alone, so reruns agree.
    """
    known = docs.join(targets.withColumnRenamed("source", "_source"), F.col("source").eqNullSafe(F.col("_source")))
    keyed = (known.drop("_source").withColumn("_order", F.xxhash64("doc_id", "size", F.lit(seed)))
             .withColumn("_part", F.pmod("_order", F.lit(spread_for(rows)))))
    return running_totals(keyed, "source_no", "_part", ["_order", "doc_id", "size"], "size", "start").drop(
        "_part", "_order")


def _block_size(targets: DataFrame, slots: DataFrame) -> DataFrame:
    """Split each source's target into its blocks: ``words`` in each, one more in the first ``longer``."""
    counts = slots.groupBy("source_no").agg(F.count("*").alias("_blocks"))
    goal = F.round("target").cast("bigint")
    return targets.join(counts, "source_no").select(
        "source_no", goal.alias("goal"), F.floor(goal / F.col("_blocks")).alias("words"),
        (goal % F.col("_blocks")).alias("longer"))


def mix(placed: DataFrame, targets: DataFrame, block_words: int = BLOCK_WORDS) -> DataFrame:
    """The contents of the mix: which words of which document fill each slot.

    ``placed`` is the result of ``place``, ``targets`` that of
    ``source_targets``. Each row is a slot's piece of a document: ``slot``,
    ``source_no``, ``doc_id``, ``start`` (the document's place in its source),
    ``first_word`` in the document, and ``n_words``.
    """
    slots = stored(schedule(placed.sparkSession, targets, block_words), "mixture")
    blocks = stored(_block_size(targets, slots), "mixture")
    turns = (placed.where("size > 0").join(blocks, "source_no")
             .withColumn("turn", F.explode(F.sequence(F.lit(0), F.floor(
                 (F.col("goal") - 1 - F.col("start")) / F.col("source_size")))))
             .where("turn >= 0 and start + turn * source_size < goal")
             .withColumn("_from", F.col("start") + F.col("turn") * F.col("source_size"))
             .withColumn("_to", F.least(F.col("_from") + F.col("size"), F.col("goal"))))
    long_part = F.col("longer") * (F.col("words") + 1)

    def block_of(word: Column) -> Column:
        return F.when(word < long_part, F.floor(word / (F.col("words") + 1))).otherwise(
            F.col("longer") + F.floor((word - long_part) / F.greatest(F.col("words"), F.lit(1))))

    first = F.col("block") * F.col("words") + F.least("block", "longer")
    after = first + F.col("words") + F.when(F.col("block") < F.col("longer"), 1).otherwise(0)
    pieces = (turns.withColumn("block", F.explode(F.sequence(block_of(F.col("_from")), block_of(F.col("_to") - 1))))
              .withColumn("_first", F.greatest(F.col("_from"), first))
              .withColumn("n_words", F.least(F.col("_to"), after) - F.col("_first"))
              .withColumn("first_word", F.col("_first") - F.col("_from")))
    return (pieces.join(slots, ["source_no", "block"])
            .select("slot", "source_no", "doc_id", "start", "first_word", "n_words"))


def _targets(sizes: DataFrame) -> DataFrame:
    return stored(source_targets(sizes.groupBy("source").agg(F.sum("size").alias("size"))), "mixture")


def mixed_words(docs: DataFrame) -> DataFrame:
    """How many words of each document the mix takes, repeats counted.

    Returns ``doc_id``, ``size`` (its words), ``source_size``, ``target`` and
    ``taken``. Documents without words, NULL text included, take part with
    size 0; a NULL source is a source of its own. No document is taken more
    than twice its size. Repeated rows count one by one. An empty table gives
    no rows.
    """
    sizes = stored(docs.select("doc_id", "source", word_count(F.col("text")).alias("size")), "mixture")
    targets = _targets(sizes)
    placed = stored(place(sizes, targets, sizes.count()), "mixture")
    taken = mix(placed, targets).groupBy("source_no", "start").agg(F.sum("n_words").alias("taken"))
    # Documents with words have places of their own; the others take nothing.
    full = placed.where("size > 0").join(taken, ["source_no", "start"], "left")
    empty = placed.where("size = 0").withColumn("taken", F.lit(0))
    columns = ["doc_id", "size", "source_size", "target", F.coalesce("taken", F.lit(0)).cast("bigint").alias("taken")]
    return full.select(*columns).unionByName(empty.select(*columns))


def mix_documents(docs: DataFrame) -> DataFrame:
    """The documents in the order and proportions of the mix, columns as they were.

    A document comes whole in each slot of the mix that takes its first word:
    never, once or twice. So a source may exceed its target, by less than its
    last document. A document without words comes with the one after it in
    its source, the first following the last.
    """
    # Short rows are placed and scheduled; the texts follow once, when their slots are known.
    whole = stored(docs.select(F.struct(*docs.columns).alias("_doc"), F.monotonically_increasing_id().alias("_row")), "mixture")
    sizes = stored(whole.select("_row", F.col("_doc.doc_id"), F.col("_doc.source"),
                                word_count(F.col("_doc.text")).alias("size")), "mixture")
    targets, rows = _targets(sizes), sizes.count()
    placed = stored(place(sizes, targets, rows), "mixture")
    starts = mix(placed, targets).where("first_word = 0").select("slot", "source_no", F.col("start").alias("_place"))
    slots = stored(placed.withColumn("_place", F.col("start") % F.greatest("source_size", F.lit(1)))
                   .join(starts, ["source_no", "_place"]).select("_row", "slot", "start"), "mixture")
    return whole.join(slots, "_row").orderBy("slot", "start").select("_doc.*")


def document_mixture(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with the number of its words that the production mix takes."""
    return mixed_words(read_table(spark, folder, "documents"))
