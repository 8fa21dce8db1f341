"""Secret scan: patterns for known forms, and character models for the rest.

Three patterns find assignments to names such as ``password``, access keys
and long hexadecimal runs.  Two Markov models over characters, one of random
strings and one of ordinary identifiers, judge every other run of key-like
characters: a stretch of it is a secret where the random model explains it much
better, whatever the key is joined to, such as the folders of a path.  The models are
trained from labelled samples, whose ordinary strings are built from the words
of the corpus itself; Spark counts the character pairs, so a sample of any size
comes down to one small table.

A null text is scanned like an empty one.  Spans of patterns always stay;
the models judge what is left of a run beside them.
"""

from __future__ import annotations

import random
import re
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from roadwatch.llm.spans import SPANS, Span, in_order, to_arrow, without

KINDS = ("assign", "access", "hex", "random")
_ASSIGN = re.compile(
    r"(password|passwd|secret|token|api_?key)[\"']?\x20*[:=]\x20*[\"']?([A-Za-z0-9+/_.=-]+)", re.ASCII | re.IGNORECASE
)
_ACCESS = re.compile(r"AKIA[A-Z0-9]+")
_HEX = re.compile(r"[0-9a-f]{24,}")
_RUN = re.compile(r"[A-Za-z0-9+/_=-]+")
_CHARACTERS = "abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ0123456789+/_=-"
_CODE = np.full(128, -1)
_CODE[[ord(c) for c in _CHARACTERS]] = np.arange(len(_CHARACTERS))

#: Words of program code and short forms, which prose seldom has, for ordinary samples.
WORDS = """
access account action address after again amount answer append archive array author backup balance batch before
between binary board branch bridge buffer build button cache calendar capital category center change channel
character children client cluster column command comment common company compile complete config connection
container content context control convert counter country create current customer database default delete
describe detail device different digest direct discount display document domain download dynamic editor element
encode energy engine error event example execute export factory feature field filter final folder following
format forward frame function future general global government group handler header height history identifier
image import important index information input install instance interest internal invoice language layout
learning library license listener local location machine manager market matrix measure member memory message
method middle module monitor morning mountain network notice number object office operation option order output
package parameter parent partition pattern payment people performance picture platform position present
""".split()
SHORT_FORMS = "API CPU CSS CSV DNS DOM FTP GPS HTML HTTP ID IO IP ISO JSON PDF PNG RGB SQL SSL TCP UI URL USB UTF UUID XML".split()


def common_words(texts: DataFrame, text: str = "text", count: int = 5000) -> list[str]:
    """The ``count`` most frequent words of a table that stand by themselves,
    in lower case.  Parts of keys do not, as they touch digits or signs."""
    word = r"(?<![A-Za-z0-9+/_=-])[A-Za-z][a-z]{2,14}(?![A-Za-z0-9+/_=-])"
    found = texts.select(F.explode(F.regexp_extract_all(F.col(text), F.lit(word), F.lit(0))).alias("word"))
    ranked = found.groupBy(F.lower("word").alias("word")).count().orderBy(F.desc("count"), "word").limit(count)
    return [one for one, _ in ranked.toLocalIterator()]


def labelled_samples(spark: SparkSession, words: Sequence[str] = (), count: int = 8000, seed: int = 7) -> DataFrame:
    """Labelled strings made by rule: keys drawn from the usual alphabets
    (``secret`` true), and identifiers, paths and compounds of the given words
    and those of program code."""
    draw = random.Random(seed)
    known = sorted({*WORDS, *words})
    alphabets = (_CHARACTERS[:64], _CHARACTERS[:62], _CHARACTERS[26:62], _CHARACTERS[:26] + "0123456789", "0123456789abcdef")
    rows = []
    for n in range(count):
        rows.append(("".join(draw.choices(alphabets[n % len(alphabets)], k=draw.randint(16, 48))), True))
        parts = draw.choices(known, k=draw.randint(2, 5))
        style = n % 8
        if style == 0:
            parts = [parts[0], *(word.capitalize() for word in parts[1:])]
        elif style == 1:
            parts = [word.upper() for word in parts]
        elif style == 2:
            parts.append(str(draw.randint(0, 2030)))
        elif style == 3:
            parts = [word.capitalize() for word in parts]
            parts.insert(draw.randrange(len(parts)), draw.choice(SHORT_FORMS))
        elif style == 4:
            parts += [f"{draw.randint(1990, 2030)}", f"{draw.randint(1, 12):02}", f"{draw.randint(1, 31):02}"]
        elif style == 5 and n % 5 == 0:
            # A ruled line.
            parts = [draw.choice("-=_+/") * draw.randint(16, 48)]
        rows.append((("", "_", "-", "", "-", "/", "", "_")[style].join(parts), False))
    return spark.createDataFrame(rows, "sample string, secret boolean")


@dataclass
class CharacterModels:
    """Log-likelihood ratio, random against ordinary, of each character pair."""

    ratios: np.ndarray

    def secrets(self, run: str, threshold: float) -> list[tuple[int, int]]:
        """The stretches of a run whose ratios add up to the threshold or more,
        each where its sum is highest.  Two are apart if what lies between them
        speaks as strongly for ordinary text.  Letters and digits that a
        stretch cuts through are taken in."""
        codes = _CODE[np.frombuffer(run.encode("ascii"), np.uint8)]
        sums = np.concatenate([[0.0], self.ratios[codes[:-1], codes[1:]].cumsum()])
        if (sums - np.minimum.accumulate(sums)).max() < threshold:
            return []
        found, low, high = [], 0, 0
        sums = sums.tolist()
        for at, total in enumerate(sums):
            enough = sums[high] - sums[low] >= threshold
            if total > sums[high]:
                high = at
            elif total <= sums[high] - threshold if enough else total < sums[low]:
                if enough:
                    found.append((low, high + 1))
                low = high = at
        if sums[high] - sums[low] >= threshold:
            found.append((low, high + 1))
        whole: list[tuple[int, int]] = []
        for start, end in found:
            while start and run[start - 1].isalnum() and run[start].isalnum():
                start -= 1
                if whole and start < whole[-1][1]:
                    start = whole.pop()[0]
                    break
            while end < len(run) and run[end - 1].isalnum() and run[end].isalnum():
                end += 1
            whole.append((start, end))
        return whole


def train(samples: DataFrame, smoothing: float = 2.0) -> CharacterModels:
    """Trains both models on a table of strings (``sample``) and labels
    (``secret``).  Rows with a null in either are left out."""
    pairs = (
        samples.where(F.col("sample").isNotNull() & F.col("secret").isNotNull() & (F.length("sample") > 1))
        .select("secret", "sample", F.explode(F.sequence(F.lit(1), F.length("sample") - 1)).alias("at"))
        .select("secret", F.expr("substring(sample, at, 2)").alias("pair"))
        .where(F.col("pair").rlike("^[A-Za-z0-9+/_=-]{2}$"))
        .groupBy("secret", "pair")
        .count()
    )
    counts = np.full((2, len(_CHARACTERS), len(_CHARACTERS)), smoothing)
    for secret, pair, count in pairs.toLocalIterator():
        counts[int(secret), _CODE[ord(pair[0])], _CODE[ord(pair[1])]] += count
    ordinary, chance = np.log(counts / counts.sum(axis=2, keepdims=True))
    return CharacterModels(chance - ordinary)


def scan(text: str | None, models: CharacterModels, threshold: float, shortest: int = 16) -> list[Span]:
    """All secrets of one text; see ``secret_spans`` for the limits."""
    text = text or ""
    found = [("assign", *m.span(), False) for m in _ASSIGN.finditer(text) if m.end(2) - m.start(2) >= 6]
    found += [("access", *m.span(), False) for m in _ACCESS.finditer(text) if m.end() - m.start() >= 20]
    found += [("hex", *m.span(), False) for m in _HEX.finditer(text)]
    runs = without([("random", *m.span(), True) for m in _RUN.finditer(text) if m.end() - m.start() >= shortest], found)
    for kind, start, end, added in runs:
        if end - start >= shortest:
            found += [(kind, start + a, start + b, added) for a, b in models.secrets(text[start:end], threshold)]
    return in_order(found, KINDS)


def secret_spans(models: CharacterModels, text: Column, threshold: float = 15.0, shortest: int = 16) -> Column:
    """The secrets of each text.  ``threshold`` is the least log-likelihood
    ratio of a stretch that only the models find; 15 stands for odds of e^15 to 1.
    Runs of fewer than ``shortest`` characters are left to the patterns, as
    they hold too little evidence."""

    @F.arrow_udf(SPANS)
    def scanned(texts: pa.Array) -> pa.Array:
        return to_arrow(scan(one.as_py(), models, threshold, shortest) for one in texts)

    return scanned(text)
