"""Byte-level BPE, token files and their coder against the libraries and exact round trips."""

import hashlib
import os
import random
import zlib

import numpy as np
import pytest
import tiktoken
from hypothesis import given, settings, strategies as st
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from meterworks.llm import bpe, rans, token_files

TEXTS = [None, "", " ", "a", "It's they'll 'l 's", "naïve café Ünï 日本語 12345", "x" * 5000, " \n\n  tab\tend  ", "word " * 3000,
         "<|endoftext|> is plain text here", "é ́x İI", "same", "same"]


@pytest.fixture(scope="module")
def coder():
    with open(bpe.default_vocabulary(), "rb") as file:
        return bpe.Encoder(file.read())


@pytest.fixture(scope="module")
def library(coder):
    return tiktoken.Encoding("own", pat_str=bpe.PATTERN, mergeable_ranks=coder.ranks, special_tokens={})


@settings(max_examples=300, deadline=None)
@given(st.text(max_size=60) | st.text("ab'lstre \n\té1日!", max_size=60))
def test_bpe_equals_library(coder, library, text):
    ids = coder.encode(text)
    assert np.frombuffer(ids, "<u4").tolist() == library.encode_ordinary(text)
    assert coder.decode(ids) == text.encode()


def test_edits_equal_encoding_anew(coder, library):
    random.seed(3)
    bits = ["a", "'", "l", "ll", " ", "  ", "\n", "é", "the", "1", "!", "ing", " th", "日"]
    for _ in range(300):
        edited = bpe.EditedText(coder, "".join(random.choices(bits, k=random.randint(0, 15))))
        for _ in range(5):
            start = random.randint(0, len(edited.text))
            edited.replace(start, min(len(edited.text), start + random.randint(0, 6)), "".join(random.choices(bits, k=random.randint(0, 4))))
            edited.append(random.choice(bits))
            assert edited.ids() == library.encode_ordinary(edited.text)


def test_an_edit_looks_at_few_pieces(coder):
    edited = bpe.EditedText(coder, "some plain words " * 2000)
    assert edited.replace(9000, 9003, "new") < 10


def test_encode_and_decode_columns(spark, library):
    rows = spark.createDataFrame(list(enumerate(TEXTS)), "doc_id long, text string")
    coded = rows.select("doc_id", "text", bpe.encode(F.col("text")).alias("ids"))
    for row in coded.select("*", bpe.n_ids(F.col("ids")).alias("n"), bpe.decode(F.col("ids")).alias("bytes")).collect():
        expected = library.encode_ordinary(row.text or "")
        assert np.frombuffer(row.ids, "<u4").tolist() == expected and row.n == len(expected)
        assert bytes(row.bytes) == (row.text or "").encode()


@pytest.mark.parametrize("n", [0, 1, 511, 512, 513, 200_000])
def test_coder_round_trip(n):
    tokens = np.minimum(np.random.default_rng(n).zipf(1.3, n), 5000).astype(np.uint32)
    coder = rans.Coder(rans.quantised(np.bincount(tokens, minlength=5001) if n else np.zeros(5001, int)))
    block = coder.encode(tokens)
    assert (coder.decode(block) == tokens).all()
    for first, count in ((0, 1), (n // 2, 700), (max(0, n - 3), 10)):
        assert (coder.decode(block, first, count) == tokens[first:first + count]).all()


def test_coder_finds_damage():
    tokens = np.arange(1000, dtype=np.uint32)
    coder = rans.Coder(rans.quantised(np.ones(1000, int)))
    block = bytearray(coder.encode(tokens))
    block[len(block) // 2] ^= 1
    with pytest.raises(ValueError, match="damaged"):
        coder.decode(bytes(block))


def test_frequencies_are_whole_and_cover_rare_tokens():
    counts = np.r_[10**12, np.ones(400_000, int), 0]
    found = rans.quantised(counts)
    assert found.sum() == 1 << rans.SCALE and (found[:-1] >= 1).all() and found[-1] == 0


def test_token_files_round_trip(spark, tmp_path):
    ids = [5, None, 3, 3, -7, 1 << 60, 8, 9, 10, 11, 12, 13, 13]
    rows = spark.createDataFrame([(i, t, "x") for i, t in zip(ids, TEXTS)], "doc_id long, text string, part string").repartition(3)
    token_files.write(rows, str(tmp_path / "tokens"))
    found = token_files.read(spark, str(tmp_path / "tokens")).orderBy("start").collect()
    library = Tokenizer.from_file(token_files.default_tokenizer())
    library.encode_special_tokens = True
    expected = sorted((i if i is not None else -(1 << 62), library.encode(t or "", add_special_tokens=False).ids + [1]) for i, t in zip(ids, TEXTS))
    got = sorted((r.doc_id if r.doc_id is not None else -(1 << 62), np.frombuffer(r.ids, "<u4").tolist()) for r in found)
    assert got == expected
    at = 0
    for row in found:
        assert row.start == at
        at += len(row.ids) // 4
    order = [r.doc_id for r in found]
    assert order == sorted(order, key=lambda i: (i is not None, i or 0))


def test_empty_table_of_tokens(spark, tmp_path):
    token_files.write(spark.createDataFrame([], "doc_id long, text string"), str(tmp_path / "none"))
    assert token_files.read(spark, str(tmp_path / "none")).count() == 0


@settings(max_examples=300, deadline=None)
@given(st.text(max_size=40) | st.text("aBcé'sİ \u0301\u0958\n1!.", max_size=40))
def test_word_by_word_equals_whole_text(words, text):
    expected = words.tokenizer.encode(text, add_special_tokens=False).ids
    assert words.encode(text, 1).tolist() == expected + [1]


@pytest.fixture(scope="module")
def words():
    with open(token_files.default_tokenizer(), encoding="utf-8") as file:
        return token_files.WordTokenizer(file.read())
