"""Spans found in texts: code-point ranges with a kind."""

from __future__ import annotations

from bisect import bisect_left, bisect_right
from collections.abc import Iterable, Sequence
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

#: What the scanners return for a text: ``added`` is true for spans that a
#: model found and no pattern did; ``end`` is exclusive.
SPANS = "array<struct<kind:string,start:int,end:int,added:boolean>>"
_ARROW = pa.list_(
    pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32()), ("added", pa.bool_())])
)

Span = tuple[str, int, int, bool]


def to_arrow(rows: Iterable[Sequence[Span]]) -> pa.Array:
    return pa.array([[dict(zip(("kind", "start", "end", "added"), span)) for span in row] for row in rows], _ARROW)


def in_order(spans: Iterable[Span], kinds: Sequence[str]) -> list[Span]:
    """By start, then by the order of the kinds."""
    return sorted(spans, key=lambda span: (span[1], kinds.index(span[0]), span[2]))


def apart(found: Iterable[Span], taken: Iterable[Span]) -> list[Span]:
    """The found spans that overlap none of the taken ones."""
    ranges = sorted((start, end) for _, start, end, _ in taken)
    starts = [start for start, _ in ranges]
    furthest = [-1, *accumulate((end for _, end in ranges), max)]
    return [span for span in found if furthest[bisect_left(starts, span[2])] <= span[1]]


def without(found: Iterable[Span], taken: Iterable[Span]) -> list[Span]:
    """What is left of the found spans where the taken ones are cut out."""
    ranges = sorted((start, end) for _, start, end, _ in taken)
    furthest = [*accumulate((end for _, end in ranges), max)]
    left = []
    for kind, start, end, added in found:
        at = bisect_right(furthest, start)
        while at < len(ranges) and ranges[at][0] < end:
            if start < ranges[at][0]:
                left.append((kind, start, ranges[at][0], added))
            start = max(start, ranges[at][1])
            at += 1
        if start < end:
            left.append((kind, start, end, added))
    return left


def written(spans: Column) -> Column:
    """``kind:start:end`` of each span, joined by commas."""
    return F.array_join(
        F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ","
    )


def from_patterns(spans: Column) -> Column:
    """Only the spans that patterns found."""
    return F.filter(spans, lambda s: ~s["added"])


def count_of(spans: Column, kind: str) -> Column:
    """How many spans of a kind there are, as a long."""
    return F.size(F.filter(spans, lambda s: s["kind"] == kind)).cast("long")
