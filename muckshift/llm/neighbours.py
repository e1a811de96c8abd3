"""Approximate nearest neighbours with a permutation index.

A vector is described by the order in which it sees a set of pivots, nearest
first. It is posted in the inverted files of its first few pivots. A query
looks into the files of its own first pivots, ranks what is there by the
footrule distance between the two orders, and compares the best of each file
by the true measure.

Files of popular pivots are cut into blocks, and so are their queries, so no
task holds more than one block of each.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from muckshift.llm.common import read_table, stored

#: Pivots, a sample of the vectors that bounds what the index is fitted on.
PIVOTS = 128
#: Pivots whose order describes a vector.
ORDER = 64
#: Files in which a vector is posted, and files that a query visits.
POSTED, VISITED = 8, 24
#: Share of a file that is compared by the true measure.
RERANKED = 0.25
#: Vectors and queries in a block.
BLOCK = 4_000
NEAREST = 5


def usable(vector: Column) -> Column:
    """Whether a vector has a direction: no NULL or non-finite component, and not all zero."""
    wrong = F.exists(vector, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return F.coalesce(~wrong & F.exists(vector, lambda x: x != 0), F.lit(False))


def _unit(batch: pa.Array) -> np.ndarray:
    flat = batch.flatten().to_numpy(zero_copy_only=False).astype(float)
    vectors = flat.reshape(len(batch), -1) if len(batch) else np.zeros((0, 1))
    return vectors / np.abs(vectors).max(axis=1, keepdims=True, initial=1e-300)


def squares(vectors: np.ndarray) -> np.ndarray:
    """Inner product of each vector with itself."""
    return np.einsum("...d,...d->...", vectors, vectors)


def cosines(queries: np.ndarray, vectors: np.ndarray, known_squares: np.ndarray | None = None) -> np.ndarray:
    """Cosine of each query with its own row of ``vectors``, in double precision.

    ``known_squares`` are the ``squares`` of the vectors, for callers that compare them many times.
    """
    own = squares(vectors) if known_squares is None else known_squares
    return np.einsum("...d,...d->...", queries, vectors) / np.sqrt(squares(queries) * own)


def footrules(places: np.ndarray, own: np.ndarray) -> np.ndarray:
    """Footrule distance between the order ``own`` and each column of ``places``.

    A row for each pivot lets whole rows be added, which takes less time than a sum within each vector.
    Places are at most ``ORDER``, so a byte holds their differences.
    """
    return np.abs(places - own[:, None]).sum(axis=0, dtype=np.int16).astype(np.int32)


def best_of(scores: np.ndarray, ids: np.ndarray, k: int) -> np.ndarray:
    """Positions of the ``k`` highest scores, best first; equal ones by the smaller id."""
    near = np.arange(len(scores))
    if len(scores) > k:
        # Scores that are not a number are never worse than the last one here, and come last in the sort.
        near = np.flatnonzero(~(-scores > np.partition(-scores, k - 1)[k - 1]))
    return near[np.lexsort((ids[near], -scores[near]))[:k]]


def choose_pivots(vectors: DataFrame, id_col: str, vector_col: str, count: int = PIVOTS) -> np.ndarray:
    """``count`` different vectors, chosen by a hash of their components."""
    rows = (vectors.select(F.xxhash64(vector_col).alias("_h"), F.col(vector_col)).dropDuplicates(["_h"])
            .orderBy("_h").limit(count).collect())
    pivots = np.array([row[1] for row in rows], float).reshape(len(rows), -1 if rows else 1)
    return pivots / np.linalg.norm(pivots, axis=1, keepdims=True)


def _with_order(vectors: DataFrame, pivots: np.ndarray, files: int, id_col: str, vector_col: str) -> DataFrame:
    """Each vector with its first ``files`` pivots and the place it gives to every pivot."""
    length = min(ORDER, len(pivots))

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            units = _unit(batch.column(1))
            units /= np.linalg.norm(units, axis=1, keepdims=True)
            order = np.argsort(-(units @ pivots.T), axis=1, kind="stable")[:, :length]
            places = np.full((len(units), len(pivots)), length, np.uint8)
            np.put_along_axis(places, order, np.arange(length, dtype=np.uint8)[None], axis=1)
            seen = order[:, :files]
            ends = np.arange(len(units) + 1, dtype=np.int32) * seen.shape[1]
            yield pa.RecordBatch.from_arrays(
                [pa.ListArray.from_arrays(ends, seen.ravel().astype(np.int32)), batch.column(0), batch.column(1),
                 pa.array([p.tobytes() for p in places], pa.binary())], ["pivots", id_col, vector_col, "places"])

    kind = {f.name: f.dataType.simpleString() for f in vectors.schema}
    return vectors.select(id_col, vector_col).mapInArrow(
        describe, f"pivots array<int>, `{id_col}` {kind[id_col]}, `{vector_col}` {kind[vector_col]}, places binary")


def _blocks(rows: DataFrame, sizes: DataFrame, own: str, other: str, id_col: str) -> DataFrame:
    """Put each row in one of its file's ``own`` blocks, and repeat it for each of the ``other`` blocks."""
    known = sizes.select(*[F.col(c).alias(c) for c in sizes.columns])
    return (rows.join(F.broadcast(known), "pivot")
            .withColumn(own, F.pmod(F.xxhash64(id_col), F.col(f"n_{own}")).cast("int"))
            .withColumn(other, F.explode(F.sequence(F.lit(0), F.col(f"n_{other}").cast("int") - 1))))


def nearest(vectors: DataFrame, queries: DataFrame, k: int = NEAREST, id_col: str = "vec_id",
            vector_col: str = "embedding", pivots: int = PIVOTS) -> DataFrame:
    """Each query's ``k`` nearest other vectors by cosine: ``query_id``, ``rank``, ``vec_id`` and ``score``.

    Vectors that are NULL, zero or not finite take no part. Equal scores rank
    by the smaller id. Of equal vectors only the k + 1 with the smallest ids
    are indexed: no other can be among a query's nearest.
    """
    vectors, queries = vectors.where(usable(F.col(vector_col))), queries.where(usable(F.col(vector_col)))
    chosen = choose_pivots(vectors, id_col, vector_col, pivots)
    if not len(chosen):
        return vectors.select(F.col(id_col).alias("query_id"), F.lit(0).alias("rank"), F.col(id_col).alias("vec_id"),
                              F.lit(0.0).alias("score")).limit(0)
    copies = Window.partitionBy(F.xxhash64(vector_col)).orderBy(id_col)
    first = vectors.withColumn("_n", F.row_number().over(copies)).where(F.col("_n") <= k + 1).drop("_n")
    # Stored once for each vector, and repeated for its files only when they are put together.
    posted, asked = [stored(_with_order(rows, chosen, files, id_col, vector_col), "neighbours")
                     .withColumn("pivot", F.explode("pivots")).drop("pivots")
                     for rows, files in ((first, POSTED), (queries, VISITED))]
    # One row per pivot.
    sizes = (posted.groupBy("pivot").agg(F.ceil(F.count("*") / BLOCK).alias("n_part"))
             .join(asked.groupBy("pivot").agg(F.ceil(F.count("*") / BLOCK).alias("n_turn")), "pivot"))

    def search(key: tuple, file: pa.Table, visitors: pa.Table) -> pa.Table:
        file, visitors = file.combine_chunks(), visitors.combine_chunks()
        ids, asking = (t.column(id_col).to_numpy() for t in (file, visitors))
        found: list[tuple[np.ndarray, ...]] = []
        if len(ids) and len(asking):
            places, own = (np.frombuffer(b"".join(t.column("places").to_pylist()), np.uint8)
                           .reshape(len(t), -1).astype(np.int8) for t in (file, visitors))
            places = np.ascontiguousarray(places.T)
            inside, outside = (np.stack(t.column(vector_col).to_numpy()).astype(float) for t in (file, visitors))
            inside_squares = squares(inside)
            count = min(len(ids), max(10 * k, int(RERANKED * len(ids))))
            for i, query in enumerate(asking):
                best = np.argpartition(footrules(places, own[i]), count - 1)[:count]
                best = best[ids[best] != query]
                scores = cosines(outside[i], inside[best], inside_squares[best])
                top = best_of(scores, ids[best], k)
                found.append((np.full(len(top), query), ids[best][top], scores[top]))
        columns = [np.concatenate(c) for c in zip(*found, strict=True)] if found else [[], [], []]
        return pa.table({"query_id": pa.array(columns[0], pa.int64()), "vec_id": pa.array(columns[1], pa.int64()),
                         "score": pa.array(columns[2], pa.float64())})

    keys = ["pivot", "part", "turn"]
    hits = (_blocks(posted, sizes, "part", "turn", id_col).groupBy(*keys)
            .cogroup(_blocks(asked, sizes, "turn", "part", id_col).groupBy(*keys))
            .applyInArrow(search, "query_id long, vec_id long, score double"))
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (hits.distinct().withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The five nearest embeddings of every fiftieth one."""
    vectors = read_table(spark, folder, "embeddings").select("vec_id", "embedding")
    return nearest(vectors, vectors.where(F.col("vec_id") % 50 == 0))
