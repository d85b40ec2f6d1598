"""Byte-pair encoding and decoding against the tokenizer library, on texts made up for the test."""

from __future__ import annotations

import random

import pytest
from tokenizers import Tokenizer

from ordermart.llm import word_bpe

#: Made up: case, contractions, accents, combining marks, rare scripts and special tokens.
PIECES = ["abc", "The", "XyZ", " ", "  ", "\n", "\t", "\x00", "\x85", "'s", "'ll", "'d", "İı", "Σς", "ß",
          "é", "é", "ﬁ", "漢字", "かな", "한글", "12", "½²", "…", "—", "\U0001f389", "࢏", "₏",
          "<|endoftext|>", "<|startoftext|>", "<|", "_-&", "019"]


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_file(word_bpe.default_vocabulary())


def made_up_texts() -> list[str | None]:
    rng = random.Random(5)
    texts = ["".join(rng.choices(PIECES, k=rng.randint(1, 30))) for _ in range(1500)]
    return [None, "", " \n ", "same text", "same text", "a" * 5000, "漢字" * 2000, *texts]


def test_encoding_and_decoding_match_the_library(spark, library):
    texts = made_up_texts()
    docs = spark.createDataFrame([(i, t, "clash") for i, t in enumerate(texts)],
                                 "doc_id long, text string, ids string")
    file = word_bpe.default_vocabulary()
    rows = word_bpe.decode_ids(word_bpe.encode_texts(docs, file), file).collect()
    assert len(rows) == len(texts)
    for row in rows:
        ids = library.encode(texts[row.doc_id] or "", add_special_tokens=False).ids
        assert row.ids == ids, repr(texts[row.doc_id])
        assert row.decoded == library.decode(ids, skip_special_tokens=False)


def test_empty_table_and_null_keys(spark):
    file = word_bpe.default_vocabulary()
    docs = spark.createDataFrame([(None, "one two"), (None, "one two")], "doc_id long, text string")
    encoded = word_bpe.encode_texts(docs, file)
    assert [r.doc_id for r in encoded.collect()] == [None, None]
    assert word_bpe.decode_ids(encoded.limit(0), file).count() == 0


def test_null_ids_stay_null_beside_others(spark):
    rows = spark.createDataFrame([(1, [0, 1]), (2, None), (3, []), (4, [2])], "doc_id long, ids array<int>")
    decoded = word_bpe.decode_ids(rows, word_bpe.default_vocabulary()).collect()
    assert {r.doc_id: r.decoded for r in decoded} == {1: '! "', 2: None, 3: "", 4: "#"}


def test_long_and_short_words_merge_alike():
    encoder = word_bpe.WordEncoder(open(word_bpe.default_vocabulary()).read())
    rng = random.Random(6)
    for _ in range(500):
        word = "".join(rng.choices(["a", "b", "th", "e", "ing", "qu"], k=rng.randint(1, 40)))
        assert (word_bpe.merge_short(word, "</w>", encoder.ranks)
                == word_bpe.merge_long(word, "</w>", encoder.ranks))
