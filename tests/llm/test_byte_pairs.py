"""Byte-level BPE ids against the library that reads the same ranks."""

from __future__ import annotations

import random

import numpy as np
import pytest

from harvestgrid.llm import byte_pairs

ODD = ["", " ", "\n\n", "a", " a", "a ", "  two  spaces  ", "don't we'll I'M", "tab\tand\r\nline\x0bfeed \x1c\x1f end",
       "prix : 1 000,50 €", "日本語 テキスト", "é ​ zero line　wide", "<|endoftext|>", "\x00", "🙂🙂 👍🏽", "x" * 3000]


@pytest.fixture(scope="module")
def library():
    import tiktoken

    return tiktoken.Encoding("all", pat_str=byte_pairs.SPLIT, mergeable_ranks=byte_pairs.read_ranks(None), special_tokens={})


def round_trip(spark, rows):
    docs = spark.createDataFrame(rows, "doc_id long, text string, ids string, block int")
    found = byte_pairs.decode(byte_pairs.encode(docs)).collect()
    return [(r["doc_id"], r["n_tokens"], np.frombuffer(r["ids"], "<u4").tolist(), bytes(r["decoded"]).decode()) for r in found]


def test_ids_equal_the_library_and_decode_to_the_text(spark, library):
    rng = random.Random(5)
    letters = "ab Z9.,'\n\t é ßՙ₏"
    texts = ODD + ["".join(rng.choices(letters, k=rng.randrange(60))) for _ in range(200)] + ["same text"] * 40 + [None]
    rows = [(i % 250, t, "clash", 1) for i, t in enumerate(texts)] + [(None, "no id", None, None)]
    want = [(i, len(ids), ids, t or "") for i, t, *_ in rows for ids in [library.encode_ordinary(t or "")]]
    key = lambda r: (r[0] is None, r[0] or 0, r[3])
    assert sorted(round_trip(spark, rows), key=key) == sorted(want, key=key)


def test_very_long_runs_of_white_space_and_long_texts(spark, library):
    run, words = " " * 2_000_000, "word, other " * 200_000
    (_, count, ids, text), (_, _, more, other) = sorted(round_trip(spark, [(1, f"a{run}b", None, 0), (2, words, None, 0)]))
    half = library.encode_ordinary(run[:500_000])
    assert text == f"a{run}b" and count == len(ids)
    assert ids[:len(half)] == library.encode_ordinary("a") + half[:-1] and ids[-1:] == library.encode_ordinary(" b")
    assert other == words and more == library.encode_ordinary(words)


def test_small_blocks_give_the_same_ids(library):
    numbers = byte_pairs.WordNumbers()
    text = "one two  one\n\ntwo\n one "
    found = [numbers[w] for piece in byte_pairs.SLICE.finditer(text) for w in byte_pairs.MARKED_WORD.findall(piece[0])]
    words = list(numbers)
    assert "".join(words[n] for n in found) == text
    coder = byte_pairs.WordCoder(None)
    assert [i for n in found for i in coder.encode(words[n])] == library.encode_ordinary(text)


def test_no_documents(spark):
    assert round_trip(spark, []) == []
