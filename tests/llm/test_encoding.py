"""Encoding against the tokenizer itself, and the exact way back."""

from __future__ import annotations

import os

import pytest
from tokenizers import Tokenizer

from corec.llm.tokens import DOCS_AT_ONCE, decode, encode, read_tokenizer
from tests.llm.odd_rows import ODD, documents

TEXTS = ["", None, "Hello  world\n\n  it's 2024!", "<|endoftext|>", "a <|endoftext|>  b..<|endoftext|>'s", "we'll 'sx ''s <|endof", "tabs\t\t x\r\n",
         "é ß 漢字 🙂  x", "  ", "x" * 3000, "???!!!" * 500, "I'M  I'm don't\u0085y"]


def test_ids_and_texts_equal_the_library(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    described, library = read_tokenizer(path), Tokenizer.from_file(path)
    rows = list(enumerate(TEXTS)) + ODD
    got = decode(encode(documents(spark, rows), described), described).collect()
    expected = [(i, library.encode(t or "", add_special_tokens=False).ids, t or "") for i, t in rows]
    assert sorted(map(repr, map(tuple, got))) == sorted(map(repr, expected))


def test_slices_of_one_task_share_their_words(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    described, library = read_tokenizer(path), Tokenizer.from_file(path)
    rows = [(i, " ".join(f"word{(i * k) % 97} the" for k in range(i % 40))) for i in range(2 * DOCS_AT_ONCE + 5)]
    got = {r["doc_id"]: r["ids"] for r in encode(documents(spark, rows).coalesce(1), described).collect()}
    assert got == {i: library.encode(t, add_special_tokens=False).ids for i, t in rows}


def test_empty_table(spark):
    described = read_tokenizer(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    assert encode(documents(spark, []), described).count() == 0


def test_a_missing_tokenizer_is_reported():
    with pytest.raises(FileNotFoundError):
        read_tokenizer("/no/such/tokenizer.json")
