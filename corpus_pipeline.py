"""Turn the ``documents`` table into packed training sequences, one stage after the other.

Each stage gets the documents that the one before has kept, with the same
columns; the last returns the place of every piece in the sequences.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from muckshift.llm import copies, mixture, near_copies, packing, toxicity
from muckshift.llm.common import read_table, stored


def without_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the documents that a classifier trained on the ``labels`` table calls toxic."""
    return toxicity.drop_toxic(docs, toxicity.trained_model(docs, read_table(spark, sf_dir, "labels")))


def without_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of equal texts."""
    return copies.drop_copies(docs)


def without_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    return near_copies.drop_near_copies(docs)


def mixed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deal whole documents to the slots of the mix, so that the sources have nearly their target weights."""
    return mixture.mix_documents(docs)


def packed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Put the documents' tokens into sequences of a fixed length, in the order of the mix."""
    return packing.packed_documents(docs, in_order=True)


STAGES = [
    ("drop toxic documents", without_toxic),
    ("drop exact copies", without_copies),
    ("drop near copies", without_near_copies),
    ("mix sources", mixed),
    ("pack sequences", packed),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents of ``sf_dir``; each stage's result is stored and read again."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), "pipeline")
    return docs
