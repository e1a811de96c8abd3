"""Audit how text filters interact: what each one removes, in every order in which they can run.

Each filter has a table of the row numbers that fail it. Left-semi and
left-anti joins with these tables split the failing documents into regions:
the documents that fail the same filters. No filter run divides a region, so
what survives a sequence of filters, what the next one removes and what it
would have removed are sums over at most 32 regions of short rows. So five
filters need ten joins, not one for each of their 120 orders.
"""

from __future__ import annotations

from itertools import permutations
from math import factorial

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from muckshift.llm.common import read_table, stored, with_group_values

#: Fewest words, least share of different words, and largest share of capital letters, in per cent.
MIN_WORDS, MIN_DISTINCT, MAX_CAPITALS = 50, 65, 5
SYMBOLS = r"[#$%&*|]"
_CAPITALS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def text_failures(text: Column) -> dict[str, Column]:
    """The filters that look at one text: each letter with the condition of failing it."""
    words = F.array_remove(F.split(F.translate(text, "\t\n\v\f\r", " " * 5), " "), "")
    capitals = F.length(text) - F.length(F.translate(text, _CAPITALS, ""))
    return {"A": F.size(words) < MIN_WORDS,
            "B": 100 * F.size(F.array_distinct(words)) < MIN_DISTINCT * F.size(words),
            "C": 100 * capitals > MAX_CAPITALS * F.length(text),
            "D": text.rlike(SYMBOLS)}


def failing_rows(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                 part_col: str = "source") -> DataFrame:
    """One row per document: ``row`` number, ``id``, ``part``, and for each filter whether it fails.

    Filter E fails for every document whose text also has a smaller id. NULL
    text counts as empty, a NULL part as an empty string; a NULL id is no
    smaller than any.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    rows = stored(docs.select(
        F.monotonically_increasing_id().alias("row"), F.col(id_col).alias("id"),
        F.coalesce(F.col(part_col), F.lit("")).alias("part"), F.sha2(text, 256).alias("_text"),
        *[fails.alias(letter) for letter, fails in text_failures(text).items()]), "filter_audit")
    first = with_group_values(rows, "_text", "filter_audit", _first=F.min("id"))
    return first.withColumn("E", F.coalesce(F.col("id") > F.col("_first"), F.lit(False))).drop("_text", "_first")


def regions(rows: DataFrame, filters: str) -> DataFrame:
    """Documents counted by ``part`` and ``region``: the filters they fail, the first one as bit 0.

    ``rows`` has a column for each letter of ``filters``, and ``good`` and
    ``toxic``. Documents that fail nothing survive every filter and are only
    counted.
    """
    fails_any = F.greatest(*[F.col(letter) for letter in filters])
    failing_ids = {letter: stored(rows.where(letter).select("row"), "filter_audit") for letter in filters}
    split = rows.where(fails_any).select("row", "part", "good", "toxic", F.lit(0).alias("region"))
    for bit, letter in enumerate(filters):
        failing = split.join(failing_ids[letter], "row", "left_semi").withColumn("region", F.col("region") + (1 << bit))
        split = stored(failing.unionByName(split.join(failing_ids[letter], "row", "left_anti")), "filter_audit")
    clean = rows.where(~fails_any).select("part", "good", "toxic", F.lit(0).alias("region"))
    return split.drop("row").unionByName(clean).groupBy("part", "region").agg(
        F.count("*").alias("n"), F.sum("good").alias("good"), F.sum("toxic").alias("toxic"))


def audit(counted: DataFrame, filters: str) -> DataFrame:
    """The effect of each filter in every order, from the counts that ``regions`` gives.

    One row per ``part``, ``filter_order`` and ``step``. Counts are documents
    of the part: ``kept`` after the step, ``removed`` by it, ``redundant``
    (they fail its filter, but are gone already), ``unique_fails`` (they fail
    no other), ``good_lost`` and ``toxic_lost`` among the removed, and
    ``shapley``, what its filter removes summed over all orders.
    """
    orders = [(sum(1 << filters.index(f) for f in order[:i]), 1 << filters.index(order[i]), "".join(order), i + 1)
              for order in permutations(filters) for i in range(len(order))]
    steps = counted.sparkSession.createDataFrame(orders, "before int, filter int, filter_order string, step int")
    # How many orders run exactly the filters of ``before`` ahead of ``filter``.
    cases = {(before, bit): factorial(before.bit_count()) * factorial(len(filters) - 1 - before.bit_count())
             for before, bit, _, _ in orders}
    case = F.explode(F.array(*[F.struct(F.lit(before).alias("before"), F.lit(bit).alias("filter"),
                                        F.lit(times).alias("times")) for (before, bit), times in cases.items()]))
    region, before, bit = F.col("region"), F.col("before"), F.col("filter")
    reaches, fails = region.bitwiseAND(before) == 0, region.bitwiseAND(bit) > 0

    def total(condition: Column, count: str = "n") -> Column:
        return F.sum(F.when(condition, F.col(count)).otherwise(0))

    effects = counted.select("*", case.alias("_case")).select("*", "_case.*").groupBy("part", "before", "filter").agg(
        F.max("times").alias("times"), total(reaches & ~fails).alias("kept"), total(reaches & fails).alias("removed"),
        total(~reaches & fails).alias("redundant"), total(region == bit).alias("unique_fails"),
        total(reaches & fails, "good").alias("good_lost"), total(reaches & fails, "toxic").alias("toxic_lost"))
    shapley = F.sum(F.col("removed") * F.col("times")).over(Window.partitionBy("part", "filter"))
    return effects.withColumn("shapley", shapley).join(F.broadcast(steps), ["before", "filter"]).select(
        "part", "filter_order", "step", "kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost",
        "shapley")


def audit_filters(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The effect of five text filters on the documents of each source, in every order; see ``audit``.

    ``labels`` (``doc_id``, ``quality``, ``toxic``) may lack documents and
    repeat them: one label of 1 is enough. Repeated documents count each time.
    An empty ``docs`` gives no rows.
    """
    marks = labels.where("doc_id is not null").groupBy(F.col("doc_id").alias("id")).agg(*[
        F.coalesce(F.max(F.when(F.col(label) == 1, 1)), F.lit(0)).alias(name)
        for name, label in (("good", "quality"), ("toxic", "toxic"))])
    rows = stored(failing_rows(docs).join(marks, "id", "left").fillna(0, ["good", "toxic"]), "filter_audit")
    return audit(regions(rows, "ABCDE"), "ABCDE")


def document_filter_audit(spark: SparkSession, folder: str) -> DataFrame:
    """How the five quality filters interact on the corpus, by source and order."""
    return audit_filters(read_table(spark, folder, "documents"), read_table(spark, folder, "labels"))


FILTER_AUDIT_SQL = """
WITH d AS (
  SELECT doc_id, coalesce(source, '') AS part, coalesce(text, '') AS text FROM documents),
w AS (
  SELECT *, list_filter(string_split_regex(text, '[\\x20\\x09-\\x0D]+'), lambda x: x <> '') AS words,
         min(doc_id) OVER (PARTITION BY text) AS first_id FROM d),
f AS (
  SELECT part, doc_id, concat(
    CASE WHEN len(words) < 50 THEN 'A' ELSE '' END,
    CASE WHEN 100 * len(list_distinct(words)) < 65 * len(words) THEN 'B' ELSE '' END,
    CASE WHEN 100 * length(regexp_replace(text, '[^A-Z]', '', 'g')) > 5 * length(text) THEN 'C' ELSE '' END,
    CASE WHEN regexp_matches(text, '[#$%&*|]') THEN 'D' ELSE '' END,
    CASE WHEN doc_id > first_id THEN 'E' ELSE '' END) AS fails FROM w),
r AS (
  SELECT part, fails, count(*) AS n, count(*) FILTER (quality = 1) AS good, count(*) FILTER (toxic = 1) AS toxic
  FROM f LEFT JOIN labels USING (doc_id) GROUP BY ALL),
l AS (SELECT unnest(['A', 'B', 'C', 'D', 'E']) AS x),
o AS (
  SELECT concat(a.x, b.x, c.x, d.x, e.x) AS filter_order FROM l a, l b, l c, l d, l e
  WHERE len(list_distinct([a.x, b.x, c.x, d.x, e.x])) = 5),
s AS (
  SELECT filter_order, step, filter_order[step] AS filter, filter_order[1:step - 1] AS before
  FROM o, (SELECT unnest([1, 2, 3, 4, 5]) AS step)),
e AS (
  SELECT part, filter_order, step, filter, n, good, toxic, fails, contains(fails, filter) AS hit,
         length(translate(fails, before, '')) < length(fails) AS gone FROM s, r)
SELECT part, filter_order, step::INTEGER AS step,
       coalesce(sum(n) FILTER (NOT gone AND NOT hit), 0)::BIGINT AS kept,
       coalesce(sum(n) FILTER (NOT gone AND hit), 0)::BIGINT AS removed,
       coalesce(sum(n) FILTER (gone AND hit), 0)::BIGINT AS redundant,
       coalesce(sum(n) FILTER (fails = filter), 0)::BIGINT AS unique_fails,
       coalesce(sum(good) FILTER (NOT gone AND hit), 0)::BIGINT AS good_lost,
       coalesce(sum(toxic) FILTER (NOT gone AND hit), 0)::BIGINT AS toxic_lost,
       (sum(coalesce(sum(n) FILTER (NOT gone AND hit), 0)) OVER (PARTITION BY part, filter))::BIGINT AS shapley
FROM e GROUP BY part, filter_order, step, filter
"""
