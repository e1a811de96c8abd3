"""Tokenize documents and pack them into sequences of a fixed length.

Packing is online best-fit with bounded space: a piece goes to the open
sequence whose free space it fills best. The open sequences stand in a bitset
keyed by their free space, so the best one is the lowest set bit that is large
enough. Their number is limited; when one too many is open, the fullest
closes. So memory is fixed, and a task can pack any number of pieces.
"""

from __future__ import annotations

import json
import os
from collections.abc import Callable, Iterator
from functools import lru_cache
from struct import pack as pack_numbers
from typing import TYPE_CHECKING
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from muckshift.llm.common import read_table, then_release

if TYPE_CHECKING:
    import tiktoken
    from tokenizers import Tokenizer

CAPACITY = 2_048
OPEN_SEQUENCES = 4_096
END_ID = 0
TOKENIZER_FILE = "byte_bpe_50k.json"
#: Words whose ids a task remembers: so many new ones, and as many from before them.
CACHED_WORDS = 100_000
#: Longer words are encoded anew each time; and white space that ``tiktoken`` still takes.
CACHED_LENGTH, LONGEST_BLANK = 64, 50_000
_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def _byte_of_letter() -> dict[str, int]:
    """The letters that stand for bytes in a byte-level vocabulary file."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(others)}


@lru_cache(maxsize=2)
def _fast_tokenizer(path: str) -> tuple[tiktoken.Encoding, list[str]]:
    """``tiktoken`` with the byte-level vocabulary file ``path``, and the special tokens that it doesn't know."""
    import tiktoken

    with open(path, encoding="utf-8") as file:
        described = json.load(file)
    letters = _byte_of_letter()
    special = [t["content"] for t in described["added_tokens"]]
    ranks = {bytes(letters[c] for c in token): i for token, i in described["model"]["vocab"].items()
             if token not in special}
    return tiktoken.Encoding("words", pat_str=_PATTERN, mergeable_ranks=ranks, special_tokens={}), special


def word_encoder(path: str) -> Callable[[str], bytes]:
    """A function from a text to its token ids as little-endian 32-bit numbers.

    The ids are those of the ``tokenizers`` library with the byte-level
    vocabulary file ``path`` and no special tokens added. A single space
    between two other characters always starts a new token there, so a text
    splits at such spaces, and the ids of each part are remembered. Parts not
    met before go through ``tiktoken`` with the same vocabulary, which is
    several times faster; a text that spells a special token, or has a run of
    white space too long for ``tiktoken``, goes to ``tokenizers`` as a whole.
    That library is loaded for the first such text. What is remembered goes
    with the function.
    """
    import regex

    fast, special = _fast_tokenizer(path)
    touching = regex.compile(r"\s\s|^\s|\s$")
    blank = regex.compile(rf"\s{{{LONGEST_BLANK}}}")
    between = regex.compile(r"(?<=\S) (?=\S)")
    known: dict[str, bytes] = {}
    older: dict[str, bytes] = {}

    @lru_cache(maxsize=1)
    def whole() -> Tokenizer:
        from tokenizers import Tokenizer

        return Tokenizer.from_file(path)

    def encoded(part: str) -> bytes:
        ids = fast.encode_ordinary(part)
        return pack_numbers(f"<{len(ids)}I", *ids)

    def ids_after_space(part: str) -> bytes:
        nonlocal known, older
        ids = known.get(part) or older.get(part) or encoded(" " + part)
        if len(known) >= CACHED_WORDS:
            known, older = {}, known
        if len(part) <= CACHED_LENGTH:
            known[part] = ids
        return ids

    def encode(text: str) -> bytes:
        if any(s in text for s in special) or blank.search(text):
            return np.array(whole().encode(text, add_special_tokens=False).ids, "<u4").tobytes()
        parts = between.split(text) if touching.search(text) else text.split(" ")
        remembered = known.get
        return encoded(parts[0]) + b"".join([remembered(p) or ids_after_space(p) for p in parts[1:]])

    return encode


PIECES = T.StructType([
    T.StructField("piece", T.IntegerType()), T.StructField("start", T.LongType()),
    T.StructField("length", T.LongType()), T.StructField("ids", T.BinaryType())])


#: Turns the record batches of a task into others.
Batches = Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]


def _piece_schema(docs: DataFrame, id_col: str) -> T.StructType:
    return T.StructType([docs.select(id_col).schema[0], *PIECES])


def _cutter(schema: T.StructType, tokenizer: str | None, capacity: int) -> Batches:
    """Cuts documents (id and text) into pieces with the columns of ``schema``."""
    end = np.array([END_ID], "<u4").tobytes()
    types = [pa.int64() if isinstance(schema[0].dataType, T.LongType) else None,
             pa.int32(), pa.int64(), pa.int64(), pa.binary()]
    names = schema.names

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = word_encoder(tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE))
        for batch in batches:
            rows: list[tuple] = []
            for doc, text in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
                ids = encode(text.as_py() or "") + end
                count = len(ids) // 4
                starts = [0, *range(count % capacity or capacity, count, capacity)]
                rows += [(doc, i, at, to - at, ids[4 * at:4 * to])
                         for i, (at, to) in enumerate(zip(starts, [*starts[1:], count], strict=True))]
                if len(rows) >= 2_000:
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(c, t) for c, t in zip(zip(*rows, strict=True), types, strict=True)], names)
                    rows = []
            if rows:
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, t) for c, t in zip(zip(*rows, strict=True), types, strict=True)], names)

    return cut


def token_pieces(docs: DataFrame, tokenizer: str | None = None, capacity: int = CAPACITY,
                 id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Each document's token ids, then the end id, in pieces of at most ``capacity``.

    Only longer documents are cut; their first piece takes what is left over,
    the others are full. ``ids`` holds little-endian 32-bit numbers.
    ``tokenizer`` is the vocabulary file, found on every executor; by default
    ``byte_bpe_50k.json`` in the folder that TOKENIZER_DIR names there. A NULL
    text counts as empty and gives the end id alone.
    """
    schema = _piece_schema(docs, id_col)
    cut = _cutter(schema, tokenizer, capacity)
    return docs.select(id_col, text_col).mapInArrow(lambda batches: then_release(cut(batches)), schema)


class OpenSequences:
    """The open sequences of one task, found by their free space."""

    def __init__(self, capacity: int, most: int) -> None:
        self.capacity, self.most = capacity, most
        self.spaces = 0
        self.by_space: dict[int, list[int]] = {}
        self.open = self.made = 0

    def place(self, length: int) -> tuple[int, int]:
        """The sequence that takes a piece of ``length``, and the piece's place there."""
        fitting = self.spaces >> length
        if fitting:
            space = length + (fitting & -fitting).bit_length() - 1
            number = self._take(space)
        else:
            space, number = self.capacity, self.made
            self.made += 1
        if space > length:
            self.by_space.setdefault(space - length, []).append(number)
            self.spaces |= 1 << (space - length)
            self.open += 1
            if self.open > self.most:
                self._take((self.spaces & -self.spaces).bit_length() - 1)
        return number, self.capacity - space

    def _take(self, space: int) -> int:
        numbers = self.by_space[space]
        number = numbers.pop()
        if not numbers:
            del self.by_space[space]
            self.spaces &= ~(1 << space)
        self.open -= 1
        return number


def _packed_schema(pieces: T.StructType) -> T.StructType:
    return T.StructType([*pieces, T.StructField("sequence_id", T.LongType()), T.StructField("offset", T.LongType())])


def _packer(schema: T.StructType, capacity: int, most_open: int) -> Batches:
    """Puts the pieces of a task into sequences of its own; ``schema`` is that of the result."""
    names = schema.names
    at = names.index("length")

    def packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sequences, first = OpenSequences(capacity, most_open), TaskContext.get().partitionId() << 33
        for batch in batches:
            placed = [sequences.place(length) for length in batch.column(at).to_pylist()]
            if placed:
                numbers, offsets = np.array(placed, "int64").T
                yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(numbers + first), pa.array(offsets)], names)

    return packed


def pack(pieces: DataFrame, capacity: int = CAPACITY, most_open: int = OPEN_SEQUENCES,
         id_col: str = "doc_id", in_order: bool = False) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to pieces with a ``length`` of 1 to ``capacity``.

    The pieces of a sequence follow each other without a gap from offset 0 and
    never exceed ``capacity``. Pieces are dealt over tasks at random by their
    document; each task packs its own, in an order that a rerun repeats. With
    ``in_order`` they stay in the tasks and order in which they are read. Any
    other columns stay as they are.
    """
    columns, schema = pieces.columns, _packed_schema(pieces.schema)
    if not in_order:
        pieces = (pieces.withColumn("_order", F.xxhash64(id_col, "piece", "start")).repartition("_order")
                  .sortWithinPartitions("_order", id_col, "piece"))
    return pieces.select(*columns).mapInArrow(_packer(schema, capacity, most_open), schema)


def packed_documents(docs: DataFrame, in_order: bool = False) -> DataFrame:
    """Where each piece of each document goes: ``sequence_id`` and ``offset``, with a checksum of its ids.

    A document counts even without text (one end id). Repeated rows are packed
    one by one. With ``in_order`` the sequences follow the order of the rows. An
    empty table gives no rows.
    """
    if not in_order:
        return pack(token_pieces(docs).select("doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32")))
    pieces = _piece_schema(docs, "doc_id")
    schema = _packed_schema(T.StructType([*pieces[:-1], T.StructField("ids_crc32", T.LongType())]))
    cut, packed = _cutter(pieces, None, CAPACITY), _packer(schema, CAPACITY, OPEN_SEQUENCES)

    def summed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in cut(batches):
            sums = pa.array([crc32(ids.as_py()) for ids in batch.column(4)], pa.int64())
            yield pa.RecordBatch.from_arrays([*batch.columns[:4], sums], schema.names[:5])

    # No shuffle lies between the steps, so one Python process does both; two would each keep a tokenizer.
    return docs.select("doc_id", "text").mapInArrow(lambda batches: then_release(packed(summed(batches))), schema)


def document_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """The corpus packed into training sequences."""
    return packed_documents(read_table(spark, folder, "documents"))
