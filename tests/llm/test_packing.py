from __future__ import annotations

import itertools
import os
import zlib
from collections import defaultdict

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from roadwatch.llm import jobs, packing


@pytest.fixture(scope="module")
def tokenizer_file() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


@pytest.fixture(scope="module")
def tokenizers(tokenizer_file):
    with open(tokenizer_file, encoding="utf-8") as file:
        return Tokenizer.from_file(tokenizer_file), packing.WordTokenizer(file.read())


@settings(max_examples=300, deadline=None)
@given(st.text(st.one_of(st.sampled_from(" \n\t  ́ͅ'sΣσ<|endoftext|>é1"), st.characters(exclude_categories=["Cs"]))))
def test_words_give_the_ids_of_the_text(tokenizers, text):
    whole, by_word = tokenizers
    assert by_word.encode(text.encode()).tolist() == whole.encode(text, add_special_tokens=False).ids


def test_latin_words_give_the_ids_of_the_text(tokenizers):
    """Every pair of code points that are encoded the quick way."""
    whole, by_word = tokenizers
    letters = [chr(c) for c in range(1, 0x180)]
    text = " ".join(f"{a}{b}'S a{b}{a}" for a in letters for b in letters[::7])
    assert by_word.encode(text.encode()).tolist() == whole.encode(text, add_special_tokens=False).ids


@pytest.mark.parametrize("dimensions, bits", [(2, 4), (3, 3), (4, 2), (1, 5)])
def test_curve_visits_every_cell_in_steps_of_one(dimensions, bits):
    cells = np.array(list(itertools.product(range(2**bits), repeat=dimensions)))
    positions = packing.curve_positions(cells, bits)
    assert sorted(positions) == list(range(len(cells)))
    path = cells[np.argsort(positions)]
    assert (np.abs(np.diff(path, axis=0)).sum(axis=1) == 1).all()


def check_packed(rows, texts: list[tuple[int, str]], tokenizer: Tokenizer) -> None:
    """Every token lies in one piece, and sequences are full but for the last."""
    sequences, documents = defaultdict(list), defaultdict(list)
    for row in rows:
        sequences[row.sequence_id].append((row.offset, row.length))
        documents[row.doc_id].append((row.start, row.length, row.ids_crc32, row.doc_tokens))
    assert sorted(sequences) == list(range(len(sequences)))
    for number, pieces in sequences.items():
        at = 0
        for offset, length in sorted(pieces):
            assert offset == at and length > 0
            at += length
        assert at == 2048 or number == len(sequences) - 1
    for doc_id, text in texts:
        ids = np.array([*tokenizer.encode(text or "", add_special_tokens=False).ids, 1], "<u4")
        at = 0
        for start, length, crc, tokens in sorted(documents[doc_id]):
            assert (start, tokens, crc) == (at, len(ids), zlib.crc32(ids[start : start + length].tobytes()))
            at += length
        assert at == len(ids)


@pytest.mark.parametrize("folder", ["corpus", "odd_corpus"])
def test_job_packs_every_token_once(spark, tokenizer_file, folder, request):
    documents = jobs.read(spark, request.getfixturevalue(folder), "documents").dropDuplicates(["doc_id"])
    packed = jobs.pack_documents(spark, request.getfixturevalue(folder)).collect()
    if folder == "odd_corpus":
        # One row is there twice and is packed twice.
        twice = [row for row in packed if row.doc_id == 7]
        assert len(twice) == 2 and twice[0].ids_crc32 == twice[1].ids_crc32
        packed = [row for row in packed if row.doc_id != 7]
        assert {row.doc_id for row in packed} == {1, 2, 3, 4, 5, 6, 8, 9}
        assert sum(row.length for row in packed if row.doc_id == 4) == 5 * 20_000 + 1
        return
    check_packed(packed, [(r.doc_id, r.text) for r in documents.collect()], Tokenizer.from_file(tokenizer_file))


def test_no_documents(spark, empty_corpus):
    assert jobs.pack_documents(spark, empty_corpus).count() == 0


def test_similar_texts_are_neighbours(spark, tokenizer_file):
    """Texts of two subjects, dealt out in turn, come apart on the curve."""
    draw = np.random.default_rng(5)
    subjects = ["rain wind cloud storm sunny frost thunder breeze".split(), "bread flour oven yeast butter dough crust salt".split()]
    rows = [(n, " ".join(draw.choice(subjects[n % 2], 40)), "x") for n in range(60)]
    packed = packing.pack(spark, spark.createDataFrame(rows, "doc_id int, text string, ids string"), tokenizer_file, length=100)
    order = sorted(packed.collect(), key=lambda row: (row.sequence, row.offset))
    subject = [row.document % 2 for row in order if row.start == 0]
    assert sum(a != b for a, b in zip(subject, subject[1:])) < 15
