"""Small tables for the corpus operators."""

from __future__ import annotations

import os

import pytest

SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint"
LONG = "many words in one line " * 20_000


@pytest.fixture(scope="session")
def odd_documents(spark):
    """Null and empty texts, white space only, a very long text, repeated rows
    and texts, null sources, a source without words and a null id."""
    rows = [
        (1, None, None, None, None),
        (2, "", "en", "a", 0),
        (3, " \n\t ", "en", "a", 4),
        (4, LONG, "en", "b", len(LONG)),
        (5, "Ein kurzer Text. Grüße!\n日本語 😀", "de", "b", None),
        (6, "one two three four five", "en", "a", 23),
        (7, "One two three four five", "en", "a", 23),
        (7, "One two three four five", "en", "a", 23),
        (8, "word", "en", None, 4),
        (9, " ", "en", "no words", 1),
        (None, "no id here at all", None, "c", 17),
    ]
    return spark.createDataFrame(rows, SCHEMA)


@pytest.fixture(scope="session")
def no_documents(spark):
    return spark.createDataFrame([], SCHEMA)


@pytest.fixture(scope="session")
def corpus(data_root) -> str:
    return os.path.join(data_root, "sf0.001")


@pytest.fixture(scope="session")
def odd_corpus(spark, odd_documents, tmp_path_factory) -> str:
    """A corpus folder with odd rows in every table."""
    folder = str(tmp_path_factory.mktemp("odd-corpus"))
    odd_documents.where("doc_id is not null").write.parquet(f"{folder}/documents.parquet")
    labels = [(4, 0, 0), (5, 1, None), (6, 1, 0), (7, None, 1), (99, 1, 1)]
    spark.createDataFrame(labels, "doc_id bigint, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    pages = [(1, None, None), (2, "", ""), (3, "no scheme", ""), (4, "http://EXAMPLE.net", ""), (4, "http://EXAMPLE.net", "")]
    spark.createDataFrame(pages, "page_id bigint, url string, html string").write.parquet(f"{folder}/pages.parquet")
    vectors = [(1, None), (2, [0.0, 0.0]), (3, [1.0, None]), (4, [1.0, float("nan")]), (5, [1.0, float("inf")]), (6, [1.0, 2.0]),
               (7, [2.0, 4.0]), (8, [1.0, 2.0]), (9, [1.0, 2.0, 0.0]), (10, []), (11, [-1.0, -2.0])]
    spark.createDataFrame(vectors, "vec_id bigint, embedding array<float>").write.parquet(f"{folder}/embeddings.parquet")
    return folder


@pytest.fixture(scope="session")
def empty_corpus(spark, odd_corpus, tmp_path_factory) -> str:
    """The same tables without rows."""
    folder = str(tmp_path_factory.mktemp("empty-corpus"))
    for table in ("documents", "labels", "pages", "embeddings"):
        spark.read.parquet(f"{odd_corpus}/{table}.parquet").where("false").write.parquet(f"{folder}/{table}.parquet")
    return folder
