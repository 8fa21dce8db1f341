"""Single pieces of any length against the tokenizers library."""

from __future__ import annotations

import os
import random

import pytest
from tokenizers import Tokenizer

from roadwatch.llm.bpe import load_codec


@pytest.mark.parametrize("letters", ["ab", "abcdefghijklmnopqrstuvwxyz", "=-", "é日本😀a", "the"])
def test_pieces_of_every_tree_height(letters):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    codec, library = load_codec(path), Tokenizer.from_file(path)
    draw = random.Random(5)
    for length in (0, 1, 2, 16, 17, 18, 256, 257, 258, 5000):
        text = "".join(draw.choices(letters, k=length))
        ids = codec.encode(text)
        assert ids.tolist() == library.encode(text, add_special_tokens=False).ids
        assert codec.decode(ids) == text


def test_every_code_point():
    """Each between letters, numbers, marks and before a contraction."""
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    codec, library = load_codec(path), Tokenizer.from_file(path)
    points = [chr(c) for c in range(0x110000) if not 0xD800 <= c < 0xE000]
    for start in range(0, len(points), 64):
        text = "".join(f"a{c}'s 1{c}2 {c}-" for c in points[start : start + 64])
        assert codec.encode(text).tolist() == library.encode(text, add_special_tokens=False).ids, hex(ord(points[start]))
