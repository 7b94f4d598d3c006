"""The batched encoder against the tokenizers library."""

import os

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from fleetlens.llm.word_bpe import WordBpe, decode_documents, encode_documents, vocabulary_path

ODD = ["", " ", "Hello, WORLD!! it's they'RE 123 4.5", "aaaaaaa " * 3 + "!!!!!!!!!!!!", "Straße ΣΟΦΟΣ İx é 中文",
       "a<|endoftext|>b <|startoftext|><|endoftext|>", "x\x1cy\x1fz\x85w v", "ab" * 4000, "\U0001f600\U0001f600 � \x00"]


@pytest.fixture(scope="module")
def both():
    return WordBpe(vocabulary_path()), Tokenizer.from_file(vocabulary_path())


def check(both, texts):
    ours, library = both
    for text, packed in zip(texts, ours.encode(texts)):
        ids = np.frombuffer(packed, "<u4").tolist()
        assert ids == library.encode(text, add_special_tokens=False).ids, text[:80]
        assert ours.decode(packed) == library.decode(ids, skip_special_tokens=False)


def test_odd_texts(both):
    check(both, ODD)


@settings(max_examples=300, deadline=None)
@given(st.lists(st.text(st.characters(max_codepoint=0x2FFF, exclude_categories=["Cs", "Cn"]), max_size=60), max_size=5))
def test_any_texts(both, texts):
    check(both, texts)


def test_documents(both, spark, data_root):
    rows = spark.read.parquet(os.path.join(data_root, "sf0.001", "documents.parquet"))
    texts = {r.doc_id: r.text for r in rows.collect()}
    got = decode_documents(encode_documents(rows)).collect()
    assert len(got) == len(texts)
    for r in got:
        ids = both[1].encode(texts[r.doc_id], add_special_tokens=False).ids
        assert bytes(r.ids) == np.array(ids, "<u4").tobytes() and r.decoded == both[1].decode(ids, skip_special_tokens=False)


def test_nulls_and_clashing_columns(spark):
    rows = spark.createDataFrame([(1, None, b"x", "y"), (None, "a b", b"x", "y"), (1, "a b", b"x", "y")],
                                 "doc_id long, text string, ids binary, decoded string")
    got = sorted((r.doc_id or 0, r.decoded) for r in decode_documents(encode_documents(rows)).collect())
    assert got == [(0, "a</w> b</w>"), (1, ""), (1, "a</w> b</w>")]
    assert decode_documents(encode_documents(rows.limit(0))).collect() == []
