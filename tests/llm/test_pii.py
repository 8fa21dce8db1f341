"""Personal data beside what the patterns find.  All of it is made up for the test."""

from __future__ import annotations

import pytest

from roadwatch.llm import pii


@pytest.fixture(scope="module")
def field(spark):
    return pii.train(pii.labelled_samples(spark))


@pytest.mark.parametrize(
    ("exact", "kind", "between", "beside"),
    [
        ("+1 555 123 4567", "phone", ", ", "555-123-4568"),
        ("+1 555 123 4567", "phone", ",", "555-123-4568"),
        ("4111 1111 1111 1111", "card", ", ", "4111 1111 1111 1112"),
        ("4111-1111-1111-1111", "card", ", ", "4111-1111-1111-1112"),
    ],
)
def test_irregular_entries_of_a_list_stay(field, exact, kind, between, beside):
    for parts in ([exact, beside], [beside, exact], [beside, exact, beside]):
        text = "write to " + between.join(parts)
        (spans,) = pii.scan(field, [text])
        assert [(span[0], text[span[1] : span[2]], span[3]) for span in spans] == [(kind, part, part == beside) for part in parts]


def test_what_is_joined_to_a_pattern_is_judged_by_itself(field):
    text = "see mailto:jo@example.com/x or jo@example.com."
    (spans,) = pii.scan(field, [text])
    assert [text[start:end] for _, start, end, _ in spans] == ["jo@example.com"] * 2
