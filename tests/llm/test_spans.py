from __future__ import annotations

from hypothesis import given
from hypothesis import strategies as st

from roadwatch.llm.spans import apart, without

span = st.tuples(st.just("kind"), st.integers(0, 30), st.integers(1, 8), st.booleans()).map(
    lambda s: (s[0], s[1], s[1] + s[2], s[3])
)


@given(st.lists(span), st.lists(span))
def test_apart_keeps_spans_that_touch_no_taken_one(found, taken):
    expected = [one for one in found if not any(one[1] < other[2] and other[1] < one[2] for other in taken)]
    assert apart(found, taken) == expected


@given(st.lists(span), st.lists(span))
def test_without_leaves_all_that_no_taken_span_covers(found, taken):
    covered = {at for _, start, end, _ in taken for at in range(start, end)}
    for one in found:
        left = without([one], taken)
        places = [at for _, start, end, _ in left for at in range(start, end)]
        assert places == [at for at in range(one[1], one[2]) if at not in covered]
        assert all(a[2] < b[1] for a, b in zip(left, left[1:]))
