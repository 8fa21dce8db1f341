"""Personal data: patterns for exact forms, and a conditional random field.

The patterns find e-mail addresses, IP addresses, card numbers with a valid
check digit, and international phone numbers.  The field labels every word of
every sentence from the shapes of the word and its neighbours, and so also
finds what the patterns miss: numbers with a typing error, or without a
country code.  It is trained from a small labelled table.  Shapes and Viterbi
paths are computed with numpy for many sentences at once.

A null text is scanned like an empty one.  Spans of patterns always stay; the
field adds what it finds in the words, or parts of words, beside them.
"""

from __future__ import annotations

import random
import re
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from roadwatch.llm.linear import minimise
from roadwatch.llm.spans import SPANS, Span, apart, in_order, to_arrow

KINDS = ("email", "ip", "card", "phone")
LABELS = ("other", *KINDS)

# Patterns -------------------------------------------------------------

_LOCAL_PART = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_MAIL_DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
# The look-behind lets a match begin only with the first digit of a run, which keeps long runs linear.
_IP = re.compile(r"[0-9](?<![0-9][0-9])[0-9]*(?:\.[0-9]+){3}")
_CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")


def _emails(text: str) -> Iterator[Span]:
    taken = 0
    for domain in _MAIL_DOMAIN.finditer(text):
        start = domain.start()
        while start > taken and text[start - 1] in _LOCAL_PART:
            start -= 1
        if start < domain.start():
            taken = domain.end()
            yield "email", start, taken, False


def _digits(text: str) -> str:
    return "".join(c for c in text if "0" <= c <= "9")


def passes_luhn(digits: str) -> bool:
    """Whether the check digit of a card number is right."""
    doubled = (sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return (sum(map(int, digits[::-2])) + sum(doubled)) % 10 == 0


def pattern_spans(text: str) -> list[Span]:
    """What the patterns find in a text."""
    found = list(_emails(text))
    for match in _IP.finditer(text):
        if all(len(part) <= 3 and int(part or 0) <= 255 for part in (p.lstrip("0") for p in match[0].split("."))):
            found.append(("ip", *match.span(), False))
    for match in _CARD.finditer(text):
        if match.end() - match.start() >= 12 and 12 <= len(digits := _digits(match[0])) <= 19 and passes_luhn(digits):
            found.append(("card", *match.span(), False))
    for match in _PHONE.finditer(text):
        if 9 <= len(_digits(match[0])) <= 15:
            found.append(("phone", *match.span(), False))
    return found


# Word shapes ----------------------------------------------------------

_SPACE, _DIGIT, _LETTER, _AT, _DOT, _PLUS, _BRACKET, _DASH, _MARK = range(9)
_CLASS = np.full(129, _MARK, np.uint8)
for _characters, _kind in (
    (" \t\n\v\f\r", _SPACE), ("0123456789", _DIGIT), ("@", _AT), (".", _DOT), ("+", _PLUS), ("()", _BRACKET), ("-", _DASH),
    ("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz\x80", _LETTER),
):
    _CLASS[[ord(c) for c in _characters]] = _kind
#: Number of digits, in steps: none, 1, 2-3, 4, 5-7, 8-11, 12-19, more.
_DIGIT_STEPS = np.array([1, 2, 4, 5, 8, 12, 20])
#: Values of each shape attribute: digit step, letters, dots, then whether @, +, brackets, dashes and other marks occur.
_SIZES = (8, 3, 5, 2, 2, 2, 2, 2)


@dataclass
class Words:
    """The words of a text: their ranges without marks around them, the
    attributes of their shapes, and which begin a sentence."""

    start: np.ndarray
    end: np.ndarray
    shape: np.ndarray
    first: np.ndarray


def words_of(text: str, cuts: Sequence[int] = ()) -> Words:
    """Cuts a text at white space, and at the places ``cuts`` where letters or
    digits of one word are on both sides.  A sentence ends with a line or with
    a word that ends in a full stop, exclamation or question mark."""
    code = np.frombuffer(text.encode("utf-32-le"), np.uint32)
    kind = _CLASS[np.minimum(code, 128)]
    inside = np.concatenate([[False], kind != _SPACE, [False]])
    edges = np.flatnonzero(inside[1:] != inside[:-1])
    start, end = edges[::2], edges[1::2]
    if not len(start):
        return Words(start, end, np.empty((0, len(_SIZES)), np.int64), np.empty(0, bool))
    solid = (kind == _DIGIT) | (kind == _LETTER)
    if len(cuts):
        places = np.unique(np.asarray(cuts))
        word = np.searchsorted(start, places, side="right") - 1
        before = np.concatenate([[0], np.cumsum(solid, dtype=np.int32)])
        # Between neighbouring cuts, too, there must be a letter or digit.
        last = np.maximum(start[word], np.where(np.diff(word, prepend=-1) == 0, np.roll(places, 1), 0))
        parted = (word >= 0) & (places < end[word]) & (before[places] > before[last]) & (before[end[word]] > before[places])
        start, end = np.sort(np.concatenate([start, places[parted]])), np.sort(np.concatenate([end, places[parted]]))
    lines = np.concatenate([[0], np.cumsum(code == 10, dtype=np.int32)])
    closing = np.isin(code[end - 1], [ord(c) for c in ".!?"])
    first = np.concatenate([[True], (closing[:-1] & (start[1:] > end[:-1])) | (lines[start[1:]] > lines[end[:-1]])])
    # Marks around a word are not part of it, but an opening bracket or plus sign is.
    at = np.arange(len(kind), dtype=np.int32)
    last = np.maximum.accumulate(np.where(solid, at, -1))[end - 1]
    opening = solid | (kind == _PLUS) | (code == ord("("))
    begin = np.minimum.accumulate(np.where(opening, at, len(kind))[::-1])[::-1][start]
    kept = (last >= start) & (begin <= last)
    start, end = np.where(kept, begin, start), np.where(kept, last + 1, end)

    def count(which: int) -> np.ndarray:
        total = np.concatenate([[0], np.cumsum(kind == which, dtype=np.int32)])
        return total[end] - total[start]

    digits, letters = count(_DIGIT), count(_LETTER)
    shape = np.column_stack(
        [
            np.searchsorted(_DIGIT_STEPS, digits, side="right"),
            np.minimum(letters, 1) + (letters > digits),
            np.minimum(count(_DOT), 4),
            *(np.minimum(count(which), 1) for which in (_AT, _PLUS, _BRACKET, _DASH, _MARK)),
        ]
    )
    return Words(start, end, shape, first)


# The field ------------------------------------------------------------


@dataclass
class Field:
    """Weights of a linear-chain conditional random field: per attribute value
    and label for the word before (0), the word (1) and the word after (2), and
    per pair of neighbouring labels."""

    shapes: np.ndarray
    steps: np.ndarray

    def emissions(self, words: Words) -> np.ndarray:
        """The score of each label for each word."""
        # There are far fewer different shapes than words, so each is weighed once.
        number = np.ravel_multi_index(tuple(words.shape.T), _SIZES)
        present = np.flatnonzero(np.bincount(number, minlength=1))
        columns = np.column_stack(np.unravel_index(present, _SIZES)) + np.cumsum([0, *_SIZES[:-1]])
        place = np.zeros(present.max(initial=0) + 1, np.int64)
        place[present] = np.arange(len(present))
        own, before, after = (self.shapes[k][columns].sum(axis=1)[place[number]] for k in (1, 0, 2))
        own[1:] += np.where(words.first[1:, None], 0.0, before[:-1])
        own[:-1] += np.where(words.first[1:, None], 0.0, after[1:])
        return own

    def decode(self, words: Words) -> np.ndarray:
        """The best label of each word (Viterbi), for all sentences at once:
        the longest come first, so those still running are a prefix."""
        score = self.emissions(words)
        begin = np.flatnonzero(words.first)
        length = np.diff([*begin, len(words.first)])
        order = np.argsort(-length, kind="stable")
        begin, length = begin[order], length[order]
        back = np.zeros(score.shape, np.uint8)
        running = np.searchsorted(-length, -np.arange(1, length.max(initial=0) + 1), side="right")
        for t in range(1, len(running)):
            here = begin[: running[t]] + t
            ways = score[here - 1][:, None, :] + self.steps.T
            back[here] = best = ways.argmax(axis=2)
            score[here] += np.take_along_axis(ways, best[:, :, None], 2)[:, :, 0]
        labels = np.zeros(len(score), np.uint8)
        for t in range(len(running) - 1, -1, -1):
            here = begin[: running[t]] + t
            ended = running[t + 1] if t + 1 < len(running) else 0
            labels[here[ended:]] = score[here[ended:]].argmax(axis=1)
            if ended:
                following = here[:ended] + 1
                labels[here[:ended]] = back[following, labels[following]]
        return labels


def labelled_samples(spark: SparkSession, count: int = 600, seed: int = 11) -> DataFrame:
    """A small labelled table made by rule: sentences of invented words with
    personal data in the forms that people write, and with other numbers
    (years, prices, versions, dates, hashes) that are none."""
    draw = random.Random(seed)

    def number(length: int) -> str:
        return "".join(draw.choices("0123456789", k=length))

    def word() -> str:
        return "".join(draw.choices("abcdefghijklmnopqrstuvwxyz", k=draw.randint(1, 11)))

    def phone() -> str:
        country, area, rest = number(draw.randint(1, 2)), number(3), number(4)
        return draw.choice(
            [f"+{country} ({area}) {number(3)}-{rest}", f"({area}) {number(3)}-{rest}", f"{area}-{number(3)}-{rest}",
             f"+{country} {area} {number(3)} {rest}", f"+{country}{area}{number(3)}{rest}"]
        )

    def card() -> str:
        return draw.choice([number(16), number(draw.randint(13, 19)), " ".join(number(4) for _ in range(4)), "-".join(number(4) for _ in range(4))])

    make = {
        "email": lambda: f"{word()}{draw.choice(['.', '_', ''])}{draw.choice([word(), number(2)])}@{word()}.{draw.choice(['example.com', 'org', 'net'])}",
        "ip": lambda: ".".join(str(draw.randint(0, 299)) for _ in range(4)),
        "card": card,
        "phone": phone,
        "other": lambda: draw.choice(
            [number(draw.randint(1, 8)), f"{number(2)}.{number(2)}", f"v{number(1)}.{number(1)}.{number(1)}", f"{number(1)}.{number(1)}",
             f"20{number(2)}-{number(2)}-{number(2)}", f"{number(2)}:{number(2)}", f"({number(1)})", f"${number(3)}", f"@{word()}", f"{word()}-{number(2)}",
             "".join(draw.choices("0123456789abcdef", k=40)), f"https://{word()}.example.com/{number(3)}", f"{number(1)} {number(3)} {number(3)}"]
        ),
    }
    rows = []
    for n in range(count):
        words, labels = [], []
        for part in range(draw.randint(1, 9)):
            label = draw.choice(LABELS) if part == 2 or n % 7 == 0 else "other"
            text = make[label]() if label != "other" or draw.random() < 0.15 else word()
            words += (text.capitalize() if part == 0 else text).split(" ")
            labels += [label] * (len(words) - len(labels))
        words[-1] += draw.choice([".", "", "!", ","])
        rows.append((words, labels))
    return spark.createDataFrame(rows, "words array<string>, labels array<string>")


def train(sentences: DataFrame, penalty: float = 0.05) -> Field:
    """Trains the field on a small table of sentences: ``words`` and, for
    each, its label (one of ``LABELS``).  The table is gathered on the driver."""
    rows = [row for row in sentences.select("words", "labels").toLocalIterator() if row.words and row.labels]
    count, longest, kinds = len(rows), max((len(row.words) for row in rows), default=0), len(LABELS)
    width, spread = sum(_SIZES), (3, sum(_SIZES), len(LABELS))
    # Each word's attribute numbers, those of its neighbours after them; unused places point at an extra zero row.
    columns = np.full((count, longest, 3 * len(_SIZES)), 3 * width)
    truth, length = np.zeros((count, longest), np.int64), np.array([len(row.words) for row in rows])
    for n, row in enumerate(rows):
        own = np.vstack([words_of(one).shape[:1] for one in row.words]) + np.cumsum([0, *_SIZES[:-1]])
        columns[n, : len(own), len(_SIZES) : 2 * len(_SIZES)] = own + width
        columns[n, 1 : len(own), : len(_SIZES)] = own[:-1]
        columns[n, : len(own) - 1, 2 * len(_SIZES) :] = own[1:] + 2 * width
        truth[n, : len(own)] = [LABELS.index(label) for label in row.labels]
    real = np.arange(longest) < length[:, None]
    places, both = columns[real].ravel(), real[:, 1:]
    seen_steps = np.zeros((kinds, kinds))
    np.add.at(seen_steps, (truth[:, :-1][both], truth[:, 1:][both]), 1)

    def log_sum(x: np.ndarray, axis: int) -> np.ndarray:
        top = x.max(axis=axis, keepdims=True)
        return np.log(np.exp(x - top).sum(axis=axis)) + top.squeeze(axis)

    def loss(x: np.ndarray) -> tuple[float, np.ndarray]:
        shapes, steps = x[: -kinds * kinds].reshape(-1, kinds), x[-kinds * kinds :].reshape(kinds, kinds)
        score = np.vstack([shapes, np.zeros(kinds)])[columns].sum(axis=2)
        ahead, behind = score.copy(), np.zeros_like(score)
        for t in range(1, longest):
            ahead[:, t] += np.where(real[:, t, None], log_sum(ahead[:, t - 1, :, None] + steps, 1), 0)
        for t in range(longest - 2, -1, -1):
            behind[:, t] = np.where(real[:, t + 1, None], log_sum(steps + (score + behind)[:, t + 1, None, :], 2), 0)
        total = log_sum(ahead[np.arange(count), length - 1], 1)
        chance = np.exp(ahead + behind - total[:, None, None]) * real[:, :, None]
        pairs = np.exp(ahead[:, :-1, :, None] + steps + (score + behind)[:, 1:, None, :] - total[:, None, None, None])
        excess = chance - np.eye(kinds)[truth] * real[:, :, None]
        by_shape = np.column_stack([np.bincount(places, np.repeat(one, 3 * len(_SIZES)), 3 * width + 1) for one in excess[real].T])
        by_step = pairs[both].sum(axis=0) - seen_steps
        right = (np.take_along_axis(score, truth[:, :, None], 2)[:, :, 0] * real).sum() + (seen_steps * steps).sum()
        value = total.sum() - right + 0.5 * penalty * x @ x
        return value, np.concatenate([by_shape[:-1].ravel(), by_step.ravel()]) + penalty * x

    x = np.zeros(3 * width * kinds + kinds * kinds)
    x = minimise(loss, x, steps=80) if count else x
    return Field(x[: -kinds * kinds].reshape(spread), x[-kinds * kinds :].reshape(kinds, kinds))


# Scanning -------------------------------------------------------------


def field_spans(field: Field, texts: Sequence[str], taken: Sequence[Sequence[Span]]) -> list[list[Span]]:
    """What the field finds in each text beside the spans ``taken`` there.
    Neighbouring words of one label and sentence are one span."""
    joined, offsets = "\n".join(texts), np.cumsum([0, *(len(text) + 1 for text in texts)])
    found: list[list[Span]] = [[] for _ in texts]
    ranges = [(offset + start, offset + end) for offset, spans in zip(offsets.tolist(), taken) for _, start, end, _ in spans]
    begins, ends = np.array(ranges, np.int64).reshape(-1, 2).T
    words = words_of(joined, np.concatenate([begins, ends]))
    if not len(words.start):
        return found
    labels = field.decode(words)
    # A word is free if as many taken spans have ended before it as begin before its end.
    free = np.searchsorted(np.sort(ends), words.start, side="right") == np.searchsorted(np.sort(begins), words.end, side="left")
    labels = np.where(free, labels, 0)
    opens = (labels > 0) & np.concatenate([[True], (labels[1:] != labels[:-1]) | words.first[1:]])
    closes = (labels > 0) & np.concatenate([(labels[1:] != labels[:-1]) | words.first[1:], [True]])
    start, end, label = words.start[opens], words.end[closes], labels[opens]
    home = np.searchsorted(offsets, start, side="right") - 1
    for text, a, b, kind in zip(home.tolist(), (start - offsets[home]).tolist(), (end - offsets[home]).tolist(), label.tolist(), strict=True):
        found[text].append((LABELS[kind], a, b, True))
    return found


def scan(field: Field, texts: Sequence[str | None], together: int = 1_000_000) -> Iterator[list[Span]]:
    """All personal data of each text.  Texts are handled in groups of about
    ``together`` characters; a longer one makes a group of its own."""
    group: list[str] = []
    size = 0

    def scanned() -> Iterator[list[Span]]:
        taken = [pattern_spans(text) for text in group]
        for exact, more in zip(taken, field_spans(field, group, taken), strict=True):
            yield in_order(exact + apart(more, exact), KINDS)

    for text in texts:
        group.append(text or "")
        size += len(group[-1])
        if size >= together:
            yield from scanned()
            group, size = [], 0
    yield from scanned()


def personal_spans(field: Field, text: Column) -> Column:
    """The personal data of each text."""

    @F.arrow_udf(SPANS)
    def found(texts: pa.Array) -> pa.Array:
        return to_arrow(scan(field, texts.to_pylist()))

    return found(text)


def masked(field: Field, text: Column) -> Column:
    """The text with each piece of personal data replaced by its kind, such
    as ``<EMAIL>``.  Null stays null."""

    def mask(text: str | None, spans: list[Span]) -> str | None:
        if text is None:
            return None
        parts, done = [], 0
        for kind, start, end, _ in spans:
            if end > done:
                parts += [text[done:start], f"<{kind.upper()}>" if start >= done else ""]
                done = end
        return "".join([*parts, text[done:]])

    @F.arrow_udf("string")
    def replaced(texts: pa.Array) -> pa.Array:
        rows = texts.to_pylist()
        return pa.array(map(mask, rows, scan(field, rows)), pa.string())

    return replaced(text)
