"""Document fingerprints: a Merkle tree over paragraphs and sections.

A text is cut into paragraphs: lines, which are cut again after the end of a
sentence, so that a text without line breaks also has parts.  A long paragraph
is cut further into runs of words, or of characters where all are letters, and
each run counts as a paragraph.  Runs end where the text has an end of a word, so
most stay as they were after an insertion; runs of letters alone have a fixed
length, and those after an insertion change.  Paragraphs are hashed, runs of them form sections, and the hash of the section hashes is the
root, the document's fingerprint.  A section ends after a paragraph whose own
hash says so (one in eight), which keeps the sections after an insertion as
they were.

Equal texts have equal roots.  Where roots differ, comparing sections and then
the paragraphs in differing ones leads to the edits.  A null text counts as
empty.  Everything here is an expression of Spark's own functions.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

#: After a line break, or after the space that follows a sentence.
PARAGRAPH_ENDS = r"(?<=\n)|(?<=[.!?] )"

#: Paragraphs of more characters are cut into runs.
LONG = 256
#: A run ends with the first character after 48 that is no letter, or is 256 letters long.
RUNS = r"(?s).{48,255}?[^\p{L}\p{M}]|.{1,256}"


def leaves(text: Column) -> Column:
    """The paragraphs of a text, long ones in runs.  Joined, they are the text."""
    paragraphs = F.split(F.coalesce(text, F.lit("")), PARAGRAPH_ENDS)
    return F.flatten(F.transform(paragraphs, lambda p: F.when(F.length(p) > LONG, F.regexp_extract_all(p, F.lit(RUNS), F.lit(0))).otherwise(F.array(p))))


def tree(text: Column) -> Column:
    """A struct of ``root`` (64 hex digits) and two arrays of short hashes
    for comparisons: ``sections`` and ``paragraphs``."""
    paragraphs = leaves(text)
    # One string per text, a hash per paragraph, with a line break where a section ends.
    hashed = F.transform(
        paragraphs,
        lambda p: F.concat(F.sha2(p.cast("binary"), 256), F.when(F.xxhash64(p) % 8 == 0, "\n").otherwise(" ")),
    )
    sections = F.split(F.array_join(hashed, ""), "\n")
    section_hashes = F.transform(sections, lambda s: F.sha2(s.cast("binary"), 256))
    return F.struct(
        F.sha2(F.array_join(section_hashes, "").cast("binary"), 256).alias("root"),
        F.transform(sections, lambda s: F.xxhash64(s)).alias("sections"),
        F.transform(paragraphs, lambda p: F.xxhash64(p)).alias("paragraphs"),
    )


def likeness(left: Column, right: Column) -> Column:
    """How much of two trees is the same, from 0 to 1: twice their common
    distinct paragraphs over all of theirs.  Equal roots give 1 at once."""
    common = F.size(F.array_intersect(left["paragraphs"], right["paragraphs"]))
    both = F.size(F.array_distinct(left["paragraphs"])) + F.size(F.array_distinct(right["paragraphs"]))
    return F.when(left["root"] == right["root"], 1.0).otherwise(2.0 * common / both)


def changed_sections(left: Column, right: Column) -> Column:
    """Hashes of the distinct sections of ``left`` that ``right`` lacks, in
    order: the branches to follow to the edits.  Time grows with the number of
    sections."""
    return F.array_except(left["sections"], right["sections"])
