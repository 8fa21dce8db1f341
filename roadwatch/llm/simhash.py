"""SimHash near-duplicates: fingerprints that differ in a few bits.

A fingerprint has a bit for each of 64 positions: set if most hashes of the
text's word shingles have it set.  Texts are linked where their fingerprints
differ in at most ``radius`` bits, and everything that links reach is a group.

Equal fingerprints are one item from the start, so large groups of copies cost
nothing more.  Two fingerprints within the radius agree in all but ``radius``
of their blocks of bits, so items that share the agreeing blocks are compared,
in tiles of limited size that any number of tasks can take.  A tile keeps its
fingerprints bit-sliced: one word holds the same bit of 64 fingerprints, and a
few carry-save counters add up 64 distances at a time.  A word is abandoned as
soon as all its distances exceed the radius.

Null and empty texts have fingerprint zero and link like any other.  Rows
without an id are left out, as no group could name them; rows that repeat an
id are members like any other.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roadwatch.config import materialize
from roadwatch.llm.components import connected, star_links

#: Items of one tile; two tiles are compared at a time.
TILE = 2048


def fingerprint_of(text: str | None, shingle: int) -> int:
    """Words are split at ASCII white space, with A-Z in lower case.  A text
    with fewer words than a shingle is one shingle."""
    words = (text or "").encode("utf-8").lower().split()
    if not words:
        return 0
    shingles = map(b" ".join, zip(*(words[i:] for i in range(min(shingle, len(words))))))
    hashes = np.fromiter((xxhash.xxh64_intdigest(one, 42) for one in shingles), np.uint64)
    counts = np.zeros(64, np.int64)
    for start in range(0, len(hashes), 65_536):
        part = hashes[start : start + 65_536].astype("<u8").view(np.uint8)
        counts += np.unpackbits(part, bitorder="little").reshape(-1, 64).sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * counts > len(hashes), bitorder="little").view("<u8")[0])


def fingerprint(text: Column, shingle: int = 3) -> Column:
    """The SimHash of each text, as a bigint of the same 64 bits."""

    @F.arrow_udf("bigint")
    def hashed(texts: pa.Array) -> pa.Array:
        found = np.array([fingerprint_of(one.as_py(), shingle) for one in texts], np.uint64)
        return pa.array(found.view(np.int64))

    return hashed(text)


def near_pairs(prints: np.ndarray, radius: int) -> tuple[np.ndarray, np.ndarray]:
    """Positions of all pairs of fingerprints (uint64) that differ in at most
    ``radius`` bits."""
    count, full = len(prints), np.uint64(2**64 - 1)
    width = -(-count // 64)
    bits = np.zeros((64, width * 64), np.uint8)
    bits[:, :count] = np.unpackbits(prints.astype("<u8").view(np.uint8).reshape(count, 8), axis=1, bitorder="little").T
    planes = np.packbits(bits, axis=1, bitorder="little").view("<u8")
    flips = np.where(bits[:, :count] == 1, full, np.uint64(0))
    # Each fingerprint meets the words that hold later ones; earlier ones count as beyond the radius.
    one, word = np.nonzero(np.arange(width)[None, :] >= np.arange(count)[:, None] // 64)
    own = word == one // 64
    beyond = np.where(own, full >> (63 - one % 64).astype(np.uint64), np.uint64(0))
    if count % 64:
        beyond[word == width - 1] |= full << np.uint64(count % 64)
    counters = np.zeros((max(1, radius.bit_length()), len(one)), np.uint64)
    for plane in range(64):
        carry = planes[plane, word] ^ flips[plane, one]
        for k in range(len(counters)):
            counters[k], carry = counters[k] ^ carry, counters[k] & carry
        beyond |= carry
        if plane % 8 == 7:
            above, level = np.zeros_like(beyond), np.full_like(beyond, full)
            for k in range(len(counters) - 1, -1, -1):
                if radius >> k & 1:
                    level &= counters[k]
                else:
                    above |= level & counters[k]
                    level &= ~counters[k]
            beyond |= above
            open_ = beyond != full
            one, word, beyond, counters = one[open_], word[open_], beyond[open_], counters[:, open_]
    cell, bit = np.nonzero(np.unpackbits((~beyond).astype("<u8").view(np.uint8).reshape(-1, 8), axis=1, bitorder="little"))
    return one[cell], word[cell] * 64 + bit


def _whole_groups(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Joins sorted batches into tables of one or more whole groups."""
    waiting: list[pa.RecordBatch] = []
    rows = 0
    for batch in batches:
        if not batch.num_rows:
            continue
        waiting.append(batch)
        rows += batch.num_rows
        if rows < TILE:
            continue
        table = pa.Table.from_batches(waiting)
        group = table["tile"].to_numpy()
        starts = np.concatenate([[0], np.flatnonzero(group[1:] != group[:-1]) + 1])
        done = 0
        for start in starts[1:]:
            if start - done >= TILE:
                yield table.slice(done, start - done)
                done = int(start)
        waiting, rows = table.slice(done).to_batches(), len(table) - done
    if waiting:
        yield pa.Table.from_batches(waiting)


def _compared(radius: int):
    """Compares the items of each tile and returns links that connect what is near."""

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in _whole_groups(batches):
            prints, first = np.unique(table["print"].to_numpy().view(np.uint64), return_index=True)
            links = list(star_links(table["item"].to_numpy()[first], *near_pairs(prints, radius)))
            high, low = zip(*links) if links else ((), ())
            yield pa.RecordBatch.from_arrays([pa.array(high, pa.int64()), pa.array(low, pa.int64())], ["high", "low"])

    return compare


def near_links(items: DataFrame, radius: int) -> DataFrame:
    """Links between items (``item``, ``print``; prints all different) that
    connect all within the radius: at most one per item and tile."""
    blocks = radius + 2
    edges = [64 * n // blocks for n in range(blocks + 1)]
    keys = []
    for number, chosen in enumerate(combinations(range(blocks), 2)):
        mask = sum(((1 << edges[b + 1]) - (1 << edges[b])) for b in chosen)
        signed = mask - (1 << 64) if mask >> 63 else mask
        keys.append(F.xxhash64(F.lit(number), F.col("print").bitwiseAND(F.lit(signed))))
    keyed = items.select("item", "print", F.explode(F.array(*keys)).alias("key"))
    shared = keyed.groupBy("key").agg(F.ceil(F.count("*") / TILE).alias("parts"), F.count("*").alias("members"))
    shared = shared.where("members > 1").select("key", "parts")
    # A key with many items is dealt out: each part meets every other one in a tile of their own.
    part = F.pmod(F.xxhash64("print"), F.col("parts"))
    met = keyed.join(shared, "key").select(
        "item", "print", "key", part.alias("own"), F.explode(F.sequence(F.lit(0).cast("bigint"), F.col("parts") - 1)).alias("other")
    )
    tiled = met.select("item", "print", F.xxhash64("key", F.least("own", "other"), F.greatest("own", "other")).alias("tile"))
    return tiled.repartition("tile").sortWithinPartitions("tile").mapInArrow(_compared(radius), "high bigint, low bigint")


def groups(documents: DataFrame, document: str = "doc_id", text: str = "text", shingle: int = 3, radius: int = 2) -> DataFrame:
    """One row per document: ``document``, ``fingerprint`` (bigint) and
    ``component``, the smallest id of its group."""
    prints = materialize(
        documents.where(F.col(document).isNotNull()).select(
            F.col(document).cast("bigint").alias("document"), fingerprint(F.col(text), shingle).alias("fingerprint")
        )
    )
    items = materialize(prints.groupBy(F.col("fingerprint").alias("print")).agg(F.min("document").alias("item")))
    found = connected(near_links(items, radius))
    named = items.join(found, "item", "left").select("print", F.coalesce("component", "item").alias("component"))
    return prints.join(named, prints["fingerprint"] == named["print"]).select("document", "fingerprint", "component")


def without_copies(documents: DataFrame, document: str = "doc_id", text: str = "text", shingle: int = 3, radius: int = 2) -> DataFrame:
    """``documents`` with one row of each group: that of the lowest id, null
    last.  Rows are told apart by numbers of their own, so different texts under
    one id stay, and columns may have any names."""
    rows = materialize(documents.select(F.monotonically_increasing_id().alias("number"), F.struct("*").alias("row")))
    ids = rows.select(F.col("number").alias("same"), F.col(f"row.{document}").alias("id"))
    found = groups(rows, "number", f"row.{text}", shingle, radius).join(ids, F.col("document") == F.col("same"))
    first = found.groupBy("component").agg(F.min(F.struct(F.col("id").isNull(), "id", "same")).alias("first"))
    return rows.join(first.select(F.col("first.same").alias("number")), "number", "left_semi").select("row.*")
