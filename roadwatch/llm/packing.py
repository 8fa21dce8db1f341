"""Packing documents into training sequences of one length.

Documents are laid end to end and cut every ``length`` tokens, so only the last
sequence has room left.  Their order decides what shares a sequence: token
counts are hashed and projected to a few dimensions, where similar texts come
out close to one another, and a Hilbert curve through that space visits places
that are close in turn.  Copies of a text end up next to each other.

The table is sorted by the position on the curve as a whole, with ids and token
counts only; the tokens themselves move once, to where they are cut.
"""

from __future__ import annotations

import json
import zlib
from array import array
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from roadwatch.config import materialize
from roadwatch.llm.bpe import byte_letters
from roadwatch.operators.ordering import in_ranges, with_total_before

#: Buckets that token counts are hashed to, and dimensions that they are projected to.
BUCKETS, DIMENSIONS = 4096, 4
#: Steps of each dimension, as a power of two; the position on the curve has 60 bits.
BITS = 15
_CACHED_WORDS = 300_000
#: The first code point after the precomposed Latin letters of European languages.
_BEYOND_LATIN = "\u0180"
_PIECES = "document bigint, start bigint, ids array<int>, checksum bigint, document_tokens bigint, sequence bigint, offset bigint"


class WordTokenizer(dict):
    """Encodes texts with a tokenizer that ignores case, drops white space and
    never joins what it separates.  So words can be encoded one by one and
    remembered, up to a bound.  Keys are words in UTF-8, values their ids as
    32-bit numbers.

    Words of Latin letters are cut into pieces here, by the pattern in the
    tokenizer's definition, and only new pieces go to its merge table.  Others,
    whose normal form is less plain, go through the whole tokenizer.
    """

    def __init__(self, definition: str):
        self.definition = definition
        self.tokenizer = Tokenizer.from_str(definition)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.model = self.tokenizer.model
        self.letters = {byte: letter for letter, byte in byte_letters().items()}
        content = json.loads(definition)
        self.cut = regex.compile(content["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"]).findall
        special = b"|".join(regex.escape(token["content"].encode()) for token in content["added_tokens"])
        self.special = regex.compile(special or b"(?!)").search

    def __reduce__(self):
        return WordTokenizer, (self.definition,)

    def whole(self, text: str) -> bytes:
        return array("i", self.tokenizer.encode(text, add_special_tokens=False).ids).tobytes()

    def merged(self, letters: str) -> bytes:
        return array("i", [token.id for token in self.model.tokenize(letters)]).tobytes()

    def __missing__(self, word: bytes) -> bytes:
        text = word.decode("utf-8")
        if word.isalpha():
            found = self.merged(text)
        elif max(text) >= _BEYOND_LATIN or not text.isprintable():
            found = self.whole(text)
        elif len(pieces := self.cut(text.lower())) > 1:
            found = b"".join([self[piece.encode("utf-8")] for piece in pieces])
        else:
            found = self.merged("".join(map(self.letters.__getitem__, pieces[0].encode("utf-8"))))
        if len(word) <= 64:
            if len(self) >= _CACHED_WORDS:
                self.clear()
            self[word] = found
        return found

    def encode(self, text: bytes) -> np.ndarray:
        """Token ids of a text in UTF-8."""
        if self.special(text):
            return np.frombuffer(self.whole(text.decode("utf-8")), np.int32)
        # Lower case for A to Z only; the other letters' follows with the word.
        return np.frombuffer(b"".join(map(self.__getitem__, text.lower().split())), np.int32)


def place(ids: np.ndarray, projection: np.ndarray) -> np.ndarray:
    """Where a text lies: its token counts, damped and scaled to length one,
    in the few dimensions of ``projection`` (one row per bucket)."""
    counts = np.sqrt(np.bincount(ids % len(projection), minlength=len(projection)))
    return counts @ projection / max(np.linalg.norm(counts), 1.0)


def curve_positions(cells: np.ndarray, bits: int) -> np.ndarray:
    """Positions of cells on the Hilbert curve through a grid of 2**bits steps
    in each dimension; neighbours on the curve are neighbours in the grid."""
    axes = cells.T.astype(np.int64)
    for level in range(bits - 1, -1, -1):
        # Below this level, the curve runs mirrored or with two axes exchanged, depending on the half the cell is in.
        below = (1 << level) - 1
        for axis in axes:
            upper = (axis >> level & 1).astype(bool)
            exchanged = np.where(upper, 0, (axes[0] ^ axis) & below)
            axes[0] ^= np.where(upper, below, exchanged)
            axis ^= exchanged
    for one, other in zip(axes, axes[1:]):
        other ^= one
    flips = np.zeros_like(axes[0])
    for level in range(bits - 1, 0, -1):
        flips ^= np.where(axes[-1] >> level & 1, (1 << level) - 1, 0)
    axes ^= flips
    position = np.zeros_like(flips)
    for level in range(bits - 1, -1, -1):
        for axis in axes:
            position = position << 1 | (axis >> level & 1)
    return position


def encoded(documents: DataFrame, document: str, text: str, definition: str, end: int) -> DataFrame:
    """One row per document: ``row``, a number of its own, ``document``, its
    ``ids`` with ``end`` after them, how many (``tokens``), and its ``place``.
    Staged."""
    shared = documents.sparkSession.sparkContext.broadcast(WordTokenizer(definition))
    projection, last = np.random.default_rng(0).standard_normal((BUCKETS, DIMENSIONS)), np.array([end], np.int32)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = (one.as_py() for one in batch["text"].cast(pa.binary()))
            ids = [shared.value.encode(one or b"") for one in texts]
            ends = np.cumsum([0, *(len(one) + 1 for one in ids)], dtype=np.int32)
            joined = np.concatenate([np.empty(0, np.int32), *(part for one in ids for part in (one, last))])
            columns = [
                batch["document"],
                pa.ListArray.from_arrays(pa.array(ends), pa.array(joined)),
                pa.array([place(one, projection).tolist() for one in ids], pa.list_(pa.float64())),
            ]
            yield pa.RecordBatch.from_arrays(columns, ["document", "ids", "place"])

    given = documents.select(F.col(document).cast("bigint").alias("document"), F.col(text).alias("text"))
    rows = given.mapInArrow(encode, "document bigint, ids array<int>, place array<double>")
    return materialize(rows.withColumns({"row": F.monotonically_increasing_id(), "tokens": F.size("ids").cast("bigint")}))


def curve_position(places: DataFrame) -> Column:
    """The position of ``place`` on the curve through the space that all rows take up."""
    bounds = places.agg(*(f(F.col("place")[n]) for f in (F.min, F.max) for n in range(DIMENSIONS))).first()
    low, high = np.array([value or 0.0 for value in bounds]).reshape(2, -1)
    step = np.where(high > low, high - low, 1.0) / (2**BITS - 1)

    @F.arrow_udf("bigint")
    def position(batch: pa.Array) -> pa.Array:
        rows = batch.flatten().to_numpy().reshape(-1, DIMENSIONS)
        return pa.array(curve_positions(((rows - low) / step).round(), BITS))

    return position(F.col("place"))


def cut(length: int):
    """Cuts documents (``document``, ``ids``, and ``first``, the number of
    tokens laid out before them) where a sequence ends."""

    def pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            tokens = batch["ids"].value_lengths().to_numpy().astype(np.int64)
            first = batch["first"].to_numpy()
            count = (first + tokens - 1) // length - first // length + 1
            row = np.repeat(np.arange(len(tokens)), count)
            nth = np.arange(len(row)) - np.repeat(np.cumsum(count) - count, count)
            sequence = first[row] // length + nth
            start = np.maximum(sequence * length - first[row], 0)
            stop = np.minimum((sequence + 1) * length - first[row], tokens[row])
            # The pieces follow one another just as the tokens do, so only the borders are new.
            ends = np.concatenate([[0], np.cumsum(stop - start)]).astype(np.int32)
            ids = batch["ids"].flatten()
            numbers = ids.to_numpy().astype("<i4", copy=False)
            columns = {
                "document": batch["document"].take(pa.array(row)),
                "start": pa.array(start),
                "ids": pa.ListArray.from_arrays(pa.array(ends), ids),
                "checksum": pa.array([zlib.crc32(numbers[a:b]) for a, b in zip(ends, ends[1:])], pa.int64()),
                "document_tokens": pa.array(tokens[row]),
                "sequence": pa.array(sequence),
                "offset": pa.array(first[row] + start - sequence * length),
            }
            yield pa.RecordBatch.from_arrays(list(columns.values()), list(columns))

    return pieces


def pack(
    spark: SparkSession, documents: DataFrame, tokenizer: str, document: str = "doc_id", text: str = "text", length: int = 2048, end: int = 1
) -> DataFrame:
    """One row per piece of a document in a sequence: ``document``, ``start``
    (tokens of the document before it), ``ids``, ``checksum`` (CRC-32 of the ids
    as little-endian 32-bit numbers), ``document_tokens``, ``sequence`` and
    ``offset`` (tokens of the sequence before it).

    ``tokenizer`` is the path of a tokenizer file as ``WordTokenizer`` takes it,
    read by the driver.  ``end`` follows every document, so null and empty texts
    have one token.  Rows with the same id or text are packed one by one.
    """
    with open(tokenizer, encoding="utf-8") as file:
        staged = encoded(documents, document, text, file.read(), end)
    slim = staged.select("document", "row", "tokens", curve_position(staged).alias("position"))
    ranged = in_ranges(slim, "position", "document", "row")
    earlier = Window.partitionBy("range_id").orderBy("position", "document", "row").rowsBetween(Window.unboundedPreceding, -1)
    inside = F.coalesce(F.sum("tokens").over(earlier), F.lit(0))
    placed = with_total_before(ranged, F.sum("tokens"), "before").select("row", (F.col("before") + inside).alias("first"))
    # Without sorting the tokens: the other side has two numbers a row.
    return staged.join(placed.hint("shuffle_hash"), "row").select("document", "ids", "first").mapInArrow(cut(length), _PIECES)
