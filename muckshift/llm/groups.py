"""Connected components of a large graph of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from muckshift.llm.common import stored


def components(links: DataFrame) -> DataFrame:
    """Each linked ``node`` with the ``label`` that its component shares.

    ``links`` has the columns ``a`` and ``b``. In each round every node joins
    its smallest neighbour and the links between joined nodes go. Node ids
    must be hash values: with random ids a fixed share of the nodes goes in
    each round, so the rounds grow with the logarithm of the graph.
    """
    edges = stored(links.select("a", "b").where("a <> b").distinct(), "components")
    labels = edges.select(F.col("a").alias("node"), F.col("a").alias("label")).limit(0)
    first = True
    while not edges.isEmpty():
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        parents = stored(both.groupBy(F.col("a").alias("label")).agg(F.min("b").alias("_least"))
                         .select("label", F.least("label", "_least").alias("_parent")), "components")
        if first:
            labels, first = parents.select(F.col("label").alias("node"), F.col("_parent").alias("label")), False
        else:
            labels = stored(labels.join(parents, "label", "left").select(
                "node", F.coalesce("_parent", "label").alias("label")), "components")
        ends = {side: parents.select(F.col("label").alias(side), F.col("_parent").alias(f"_{side}")) for side in "ab"}
        edges = stored(edges.join(ends["a"], "a").join(ends["b"], "b")
                       .select(F.least("_a", "_b").alias("a"), F.greatest("_a", "_b").alias("b"))
                       .where("a <> b").distinct(), "components")
    return labels
