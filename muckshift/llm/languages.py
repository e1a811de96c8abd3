"""Identify the language of a text by how well samples of each language help to compress it.

Each language has a few zstandard dictionaries of raw sample text. A text is
compressed with each of them; its language is the one that leaves it
smallest. Where the runner-up comes close, the answer is marked as uncertain.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from muckshift.llm.common import read_table

#: Dictionaries of each language and the bytes in each: the bound of what is learned from.
DICTIONARIES, DICTIONARY_BYTES = 3, 32_000
#: Sample texts of each language that are read for them, about.
SAMPLE_TEXTS = 150
#: A text is compressed in parts of so many bytes, each next to the dictionary.
PART_BYTES = 8_000
#: An answer is certain if the runner-up is larger by this share at least.
MARGIN = 0.02
UNKNOWN = "und"

Dictionaries = dict[str, list[bytes]]


def held_out(id_col: Column) -> Column:
    """Whether a document is kept apart for tests: its language is never learned."""
    return F.crc32(id_col.cast("string")) % 3 == 1


def has_letter(text: Column) -> Column:
    """Whether the text has anything to tell a language by."""
    return text.rlike(r"\p{L}")


def different_words(text: Column) -> Column:
    """The text's different words in order, in lower case, as UTF-8 bytes; NULL without any letter.

    Signs, digits and repeated words would compress well in any language and
    hide what the rest has to say.
    """
    words = F.array_distinct(F.split(F.lower(text), r"[^\p{L}\p{M}]+"))
    return F.when(has_letter(text), F.array_join(words, " ").cast("binary"))


def learn_languages(docs: DataFrame, lang_col: str = "lang", text_col: str = "text",
                    id_col: str = "doc_id") -> Dictionaries:
    """Dictionaries for each non-NULL language of ``docs``, from texts chosen by a hash of their ids.

    Memory grows with the number of languages only: longer texts than a
    dictionary give their first part. Only chosen texts are cut into words.
    """
    place = F.pmod(F.xxhash64(id_col, F.lit(3)), F.lit(1 << 30)) / float(1 << 30)
    known = docs.where(F.col(lang_col).isNotNull() & has_letter(F.col(text_col))).select(
        F.col(lang_col).alias("lang"), place.alias("place"), F.col(text_col).alias("text"))
    counts = known.groupBy("lang").count()
    chosen = known.join(F.broadcast(counts), "lang").where(F.col("place") <= SAMPLE_TEXTS / F.col("count"))
    rows = chosen.select("lang", "place", F.substring(different_words(F.col("text")), 1, DICTIONARY_BYTES).alias("text"))
    texts: dict[str, list[bytes]] = {}
    # Sorted here: a sort in Spark would read all documents once more to find its ranges.
    for row in sorted(rows.collect()):
        texts.setdefault(row["lang"], []).append(bytes(row["text"]))
    found = {}
    for lang, samples in texts.items():
        parts = [b"\n".join(samples[i::DICTIONARIES] or samples)[:DICTIONARY_BYTES] for i in range(DICTIONARIES)]
        # zstandard reads shorter dictionaries as none at all.
        found[lang] = [(p * (1 + 64 // max(1, len(p))))[:DICTIONARY_BYTES] for p in parts]
    return found


@lru_cache(maxsize=4)
def _compressors(dictionaries: tuple[tuple[bytes, ...], ...]) -> list[list]:
    import zstandard

    def compressor(part: bytes) -> zstandard.ZstdCompressor:
        # Shorter matches than six bytes cost about what they save, in any language.
        how = zstandard.ZstdCompressionParameters.from_level(
            3, source_size=PART_BYTES, dict_size=len(part), min_match=6, write_content_size=False, write_dict_id=False)
        return zstandard.ZstdCompressor(compression_params=how, dict_data=zstandard.ZstdCompressionDict(
            part, dict_type=zstandard.DICT_TYPE_RAWCONTENT))

    return [[compressor(part) for part in parts] for parts in dictionaries]


def compressed_sizes(texts: Sequence[bytes], compressors: list[list]) -> np.ndarray:
    """Bytes of each whole text with each language's dictionaries, on average: a row for each text.

    A dictionary is used for all texts before the next one, so its tables stay in the processor's cache.
    """
    def size(text: bytes, compressor) -> int:
        return sum(len(compressor.compress(text[i:i + PART_BYTES])) for i in range(0, len(text), PART_BYTES))

    sizes = [sum(np.array([size(text, c) for text in texts]) for c in own) / len(own) for own in compressors]
    return np.array(sizes).reshape(len(compressors), len(texts)).T


def identify_languages(docs: DataFrame, dictionaries: Dictionaries, text_col: str = "text",
                       margin: float = MARGIN) -> DataFrame:
    """Add ``lang_pred``, ``score`` and ``certain`` to each row.

    ``lang_pred`` is the best language, the first by name if several are
    equal, or ``und`` where the text is NULL or has no letter, or where
    nothing was learned. ``score`` takes each byte saved as a halving of the
    odds; it is 0 for ``und``. ``certain`` is false where the runner-up is
    within ``margin``; callers that reject such texts filter by it.
    """
    names = sorted(dictionaries)
    contents = tuple(tuple(dictionaries[name]) for name in names)

    @F.pandas_udf("lang_pred string, score double, certain boolean")
    def identify(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        compressors = _compressors(contents)
        for batch in batches:
            found = []
            for text, sizes in zip(batch, compressed_sizes([text or b"" for text in batch], compressors), strict=True):
                if text is None or not names:
                    found.append((UNKNOWN, 0.0, False))
                    continue
                best = int(sizes.argmin())
                next_size = np.delete(sizes, best).min(initial=np.inf)
                found.append((names[best], float(1 / np.exp2(sizes[best] - sizes).sum()),
                              bool(next_size >= sizes[best] * (1 + margin))))
            yield pd.DataFrame(found, columns=["lang_pred", "score", "certain"])

    return docs.withColumn("_found", identify(different_words(F.col(text_col)))).select(*docs.columns, "_found.*")


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The predicted language of every document."""
    docs = read_table(spark, folder, "documents")
    dictionaries = learn_languages(docs.where(~held_out(F.col("doc_id"))))
    return identify_languages(docs.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "text"),
                              dictionaries).drop("text")
