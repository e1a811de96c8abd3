"""Near duplicates by circulant MinHash: all coordinates of a signature from two permutations.

The first permutation scatters the shingles over the numbers below 2**32. The
second, moved on by one place for each coordinate, orders them anew, and the
smallest number of a set is that coordinate. Documents that agree in all
coordinates of a band are candidates, and full shingle sets decide.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from muckshift.llm.common import read_table
from muckshift.llm.linking import linked_groups
from muckshift.llm.words import scramble

#: With these, two sets with a similarity of 0.8 share no band once in 40,000 pairs.
BANDS, BAND_ROWS = 20, 4

_FIRST = np.uint64(0x9E3779B97F4A7C15)


def _second_permutation(values: np.ndarray) -> np.ndarray:
    """Put the 32-bit numbers ``values`` into another order, in place; no two become equal."""
    values ^= values >> np.uint32(16)
    values *= np.uint32(0x85EBCA6B)
    values ^= values >> np.uint32(13)
    values *= np.uint32(0xC2B2AE35)
    values ^= values >> np.uint32(16)
    return values


def coordinates(sets: list[np.ndarray], count: int = BANDS * BAND_ROWS) -> np.ndarray:
    """One row of ``count`` MinHash values for each of the non-empty ``sets`` of 64-bit hashes."""
    places = (scramble(np.concatenate(sets) ^ _FIRST) >> np.uint64(32)).astype(np.uint32)
    starts = np.cumsum([0, *map(len, sets[:-1])])
    return np.stack([np.minimum.reduceat(_second_permutation(places + np.uint32(shift)), starts)
                     for shift in range(count)], axis=1)


def band_signatures(sets: list[np.ndarray]) -> list[np.ndarray]:
    """For each set a 64-bit hash of each band; an empty set has none."""
    filled = [i for i, shingles in enumerate(sets) if len(shingles)]
    found = [np.zeros(0, np.uint64)] * len(sets)
    if filled:
        bands = coordinates([sets[i] for i in filled]).reshape(len(filled), BANDS, BAND_ROWS).astype(np.uint64)
        keys = np.arange(BANDS, dtype=np.uint64) * np.ones((len(filled), 1), np.uint64)
        for row in range(BAND_ROWS):
            keys = scramble(keys * _FIRST + bands[:, :, row])
        for i, row in zip(filled, keys, strict=True):
            found[i] = row
    return found


def near_duplicates(docs: DataFrame, width: int = 5, similarity: float = 0.8, id_col: str = "doc_id",
                    text_col: str = "text") -> DataFrame:
    """Each document's group of near duplicates, and whether it is the one that is kept.

    Returns the id, ``n_shingles``, ``component_id`` and ``kept``, by the
    rules of ``linked_groups``; a NULL id is not kept unless it stands alone.
    """
    groups = linked_groups(docs, width, similarity, band_signatures, id_col, text_col)
    return groups.withColumn("kept", F.col(id_col).eqNullSafe(F.col("component_id")))


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The corpus in groups linked by four-word shingles with a similarity of 0.8 or more."""
    return near_duplicates(read_table(spark, folder, "documents"), width=4, similarity=0.8)
