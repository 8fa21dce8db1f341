"""Keys that are joined to other text.  All keys here are made up for the test."""

from __future__ import annotations

import os
import random
import string

import pytest

from roadwatch.llm import secrets

ACCESS = "AKIA" + "EXAMPLE0" * 2


@pytest.fixture(scope="module")
def models(spark):
    return secrets.train(secrets.labelled_samples(spark))


def keys(length: int, count: int = 200) -> list[str]:
    draw = random.Random(5)
    return ["".join(draw.choices(string.ascii_letters + string.digits, k=length)) for _ in range(count)]


@pytest.mark.parametrize("around", ["{}", "services/notification/{}", "{}/notification/settings", "customer_database_backup_{}_archive"])
def test_keys_are_found_whatever_they_are_joined_to(models, around):
    at = around.index("{")
    found = [secrets.scan(around.format(key), models, 15.0) for key in keys(20)]
    # Some keys of this length are too much like words.
    assert sum(any(start <= at + 1 and end >= at + 19 for _, start, end, _ in spans) for spans in found) > 0.8 * len(found)
    assert secrets.scan(around.format("customer"), models, 15.0) == []


def test_keys_beside_a_pattern_and_beside_each_other(models):
    one, two = keys(40, 2)
    spans = secrets.scan(f"{ACCESS}/{one}", models, 15.0)
    assert [span[0] for span in spans] == ["access", "random"]
    assert spans[0][2] <= spans[1][1] <= len(ACCESS) + 1 and spans[1][2] == len(ACCESS) + 41
    assert len(secrets.scan(f"{one}/services/notification/customer/settings/{two}", models, 15.0)) == 2


ORDINARY = """XMLHttpRequestEventTarget AbstractSingletonProxyFactoryBean getElementsByClassName MAX_CONNECTION_RETRY_COUNT
usr/local/share/applications dokumenty/faktury/zestawienie-przychodow documents/rechnungen/jahresabschluss
img_20190812_123456 2019-12-31-backup-final 1234567890123456 HTMLCanvasElementPrototype anticonstitutionnellement""".split()


def test_ordinary_strings_in_the_words_of_the_corpus(spark, data_root):
    texts = spark.read.parquet(os.path.join(data_root, "sf0.01", "documents.parquet"))
    words = secrets.common_words(texts)
    assert len(words) == 5000 and all(word.islower() for word in words)
    models = secrets.train(secrets.labelled_samples(spark, words))
    assert [one for one in [*ORDINARY, "-" * 40, "=" * 40] if secrets.scan(one, models, 15.0)] == []
    assert sum(bool(secrets.scan(key, models, 15.0)) for key in keys(24)) > 190


def test_common_words_leave_out_parts_of_keys(spark):
    rows = [("the key the aXbqz7/abc def-ghi Word",), (None,), ("",), ("word THE 12 an",)]
    assert secrets.common_words(spark.createDataFrame(rows, "text string")) == ["the", "word", "key"]


def test_shortest_run(models):
    assert secrets.scan("xK9qZ2vB7wQ4", models, 10.0) == []
    assert secrets.scan("xK9qZ2vB7wQ4", models, 10.0, shortest=12) == [("random", 0, 12, True)]
