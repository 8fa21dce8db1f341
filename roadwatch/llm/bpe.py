"""Byte-level BPE encoding and decoding.

A text is cut into pieces (words with their leading space, numbers, runs of
marks or white space), and each piece is merged pair by pair, always the
leftmost pair of lowest rank.  A segment tree over the ranks of adjacent pairs
has that pair at its root; a merge changes three leaves, each in logarithmic
time, so a piece of a million characters takes no longer per character than a
short one.

The vocabulary is a tokenizer file in the common JSON format for byte-level
BPE.  Strings of its added tokens in a text become those tokens.  A null text
is encoded like an empty one, to no tokens; null ids are decoded to an empty
text.
"""

from __future__ import annotations

import json
from array import array
from collections.abc import Iterable

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

#: Words, numbers, contractions, other marks, white space: the pieces of byte-level BPE.
PIECES = r" ?\p{L}++| ?\p{N}++|'(?:s|t|re|ve|m|ll|d)| ?[^\s\p{L}\p{N}]++|\s+(?!\S)|\s+"
#: Letters and numbers of newer Unicode versions, which the tokenizers library takes for other marks.
NEWER = """
558 58B-58C 88F C5C CDC 208F 209D-209F A7CE-A7CF A7D2 A7D4 A7DD A7E2 A7F1 AB6C-AB6D 107BB-107BF 10940-10959
10EC5-10EC7 10ED9-10EEE 11B0A 11DB0-11DDB 11DE0-11DE9 11DF1 1246F 12475-1247F 12550-12686 16EA0-16EB8 16EBB-16ED3
16FF2-16FF6 187F8-187FF 18CD6-18CDA 18D09-18D20 18D80-18DF2 18E00-19191 191A0-191D2 1B123-1B128 1B168 1D6A6
1DF1F-1DF24 1DF2B-1DF81 1DF90-1DF96 1DFCD-1DFFF 1E6C0-1E6DE 1E6E0-1E6E2 1E6E4-1E6E5 1E6E7-1E6ED 1E6F0-1E6F4
1E6FE-1E6FF 2B73A-2B73F 2B81E 2CEA2-2CEAD 323B0-33479 3D000-3FC3F
"""
_CACHED_PIECES = 400_000
_SHIFT = 32
_POSITIONS = (1 << _SHIFT) - 1
_NOTHING = 1 << 60
#: Children of a node of the segment tree; most pieces are so short that the root is right above the leaves.
_CHILDREN = 16


def _newer_characters() -> str:
    """``NEWER`` as the inside of a character class."""
    return "".join("-".join(chr(int(end, 16)) for end in run.split("-")) for run in NEWER.split())


def byte_letters() -> dict[str, int]:
    """The letters that stand for bytes in vocabulary files: printable bytes
    for themselves, the others in order from code point 256."""
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in printable]
    return {chr(b): b for b in printable} | {chr(256 + n): b for n, b in enumerate(others)}


class _Pieces(dict):
    """Remembers the ids of pieces already merged, as 32-bit numbers in bytes,
    up to a bound."""

    def __init__(self, codec: Codec):
        self.codec = codec

    def __missing__(self, piece: str) -> bytes:
        found = self.codec.merge(piece.encode("utf-8")).tobytes()
        if len(piece) <= 64:
            if len(self) >= _CACHED_PIECES:
                self.clear()
            self[piece] = found
        return found


class Codec:
    """Encodes texts to token ids and back."""

    def __init__(self, vocabulary: dict[str, int], merges: Iterable[tuple[str, str]], added: dict[str, int]):
        letters = byte_letters()
        self.bytes_of = {i: bytes(letters[c] for c in token) for token, i in vocabulary.items() if token not in added}
        self.bytes_of |= {i: token.encode("utf-8") for token, i in added.items()}
        self.first = [0] * 256
        for i, value in self.bytes_of.items():
            if len(value) == 1:
                self.first[value[0]] = i
        #: The rank of two adjacent ids, shifted to leave room for a position, and the merged id of each rank.
        self.ranks, self.merged = {}, []
        for rank, (left, right) in enumerate(merges):
            self.ranks[vocabulary[left], vocabulary[right]] = rank << _SHIFT
            self.merged.append(vocabulary[left + right])
        self.added = added
        self._prepare()

    def _prepare(self) -> None:
        newer = _newer_characters()
        older = PIECES.replace(r"[^\s\p{L}\p{N}]", rf"[[^\s\p{{L}}\p{{N}}]{newer}]")
        older = older.replace(r" ?\p{L}", rf" ?[\p{{L}}--[{newer}]]").replace(r" ?\p{N}", rf" ?[\p{{N}}--[{newer}]]")
        self._newer, self._cut_newer = regex.compile(f"[{newer}]").search, regex.compile("(?V1)" + older).findall
        self._cut_plain = regex.compile(PIECES).findall
        self._added = regex.compile("|".join(map(regex.escape, sorted(self.added, key=len, reverse=True)))) if self.added else None
        self._known = _Pieces(self)

    def __getstate__(self) -> dict:
        return {name: value for name, value in self.__dict__.items() if not name.startswith("_")}

    def __setstate__(self, state: dict) -> None:
        self.__dict__.update(state)
        self._prepare()

    def _cut(self, text: str) -> list[str]:
        """The pieces of a text without added tokens."""
        return self._cut_plain(text) if text.isascii() or not self._newer(text) else self._cut_newer(text)

    def merge(self, piece: bytes) -> array:
        """Token ids of one piece."""
        first, merged, rank_of = self.first, self.merged, self.ranks.get
        tokens = [first[b] for b in piece]
        pairs = len(tokens) - 1
        if pairs < 1:
            return array("i", tokens)
        # A leaf is the pair's shifted rank plus its position, so the least is the leftmost of lowest rank.
        leaves = [_NOTHING if rank is None else rank + i for i, rank in enumerate(map(rank_of, zip(tokens, tokens[1:])))]
        levels = [leaves]
        while len(levels[-1]) > _CHILDREN:
            below = levels[-1]
            levels.append([min(below[i : i + _CHILDREN]) for i in range(0, len(below), _CHILDREN)])
        top, inner = levels[-1], list(zip(levels, levels[1:]))
        after, before = list(range(1, pairs + 2)), list(range(-1, pairs))
        while (least := min(top)) != _NOTHING:
            at = least & _POSITIONS
            gone = after[at]
            end, start = after[gone], before[at]
            tokens[at], tokens[gone] = merged[least >> _SHIFT], -1
            after[at] = end
            # Three leaves change: the merged pair's, that of the pair after it, which is gone, and that of the one before.
            leaves[at] = _NOTHING
            if end <= pairs:
                before[end] = at
                leaves[gone] = _NOTHING
                rank = rank_of((tokens[at], tokens[end]))
                if rank is not None:
                    leaves[at] = rank + at
            if start >= 0:
                rank = rank_of((tokens[start], tokens[at]))
                leaves[start] = _NOTHING if rank is None else rank + start
            if inner:
                changed = {max(start, 0), at, min(gone, pairs - 1)}
                for below, above in inner:
                    changed = {place // _CHILDREN for place in changed}
                    for node in changed:
                        above[node] = min(below[node * _CHILDREN : (node + 1) * _CHILDREN])
        return array("i", [token for token in tokens if token >= 0])

    def encode(self, text: str | None) -> np.ndarray:
        """Token ids of a text."""
        text, start, parts = text or "", 0, []
        for token in self._added.finditer(text) if self._added else ():
            parts += map(self._known.__getitem__, self._cut(text[start : token.start()]))
            parts.append(array("i", [self.added[token[0]]]).tobytes())
            start = token.end()
        parts += map(self._known.__getitem__, self._cut(text[start:]))
        return np.frombuffer(b"".join(parts), np.int32)

    def decode(self, ids: Iterable[int] | None) -> str:
        """The text of token ids; bytes that are no UTF-8 become U+FFFD."""
        ids = ids.tolist() if isinstance(ids, np.ndarray) else ids or ()
        return b"".join(map(self.bytes_of.__getitem__, ids)).decode("utf-8", "replace")


def load_codec(path: str) -> Codec:
    """Reads a tokenizer file on the driver; tasks get the tables with their code."""
    with open(path, encoding="utf-8") as file:
        content = json.load(file)
    merges = [tuple(pair.split(" ")) if isinstance(pair, str) else tuple(pair) for pair in content["model"]["merges"]]
    return Codec(content["model"]["vocab"], merges, {token["content"]: token["id"] for token in content["added_tokens"]})


class Bpe:
    """Column functions for one vocabulary, sent to each executor once."""

    def __init__(self, spark: SparkSession, path: str):
        self._codec = spark.sparkContext.broadcast(load_codec(path))

    def encode(self, text: Column) -> Column:
        """The token ids of a text."""
        codec = self._codec

        @F.arrow_udf("array<int>")
        def encoded(texts: pa.Array) -> pa.Array:
            ids = [np.empty(0, np.int32), *(codec.value.encode(one.as_py()) for one in texts)]
            ends = np.cumsum([len(row) for row in ids], dtype=np.int32)
            return pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate(ids)))

        # Marked so, Spark keeps the ids as a column instead of encoding again wherever they are used.
        return encoded.asNondeterministic()(text)

    def decode(self, ids: Column) -> Column:
        """The text of token ids."""
        codec = self._codec

        @F.arrow_udf("string")
        def decoded(tokens: pa.Array) -> pa.Array:
            rows = (one.values.to_numpy(zero_copy_only=False) if one.is_valid else None for one in tokens)
            return pa.array([codec.value.decode(row) for row in rows], pa.string())

        return decoded(ids)
