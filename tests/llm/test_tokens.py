"""Token ids against the tokenizer libraries on whole texts, and exact round trips."""

from __future__ import annotations

import functools
import os

import numpy as np
import pyarrow as pa
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from carrierlake.llm import bpe, token_files
from carrierlake.llm.pretokens import SPLIT_PATTERN, cut, pieces
from carrierlake.llm.texts import chunks

SCHEMA = "doc_id long, text string, ids string, row string"
TEXTS = [None, "", " ", "\n", "a", "It's we'll  two\n\nlines \n", "tab\tand\r\nreturn\x0b\x0c", "ação 漢字 𝒳 é",
         "no break space line", "<|endoftext|>", "nul\0byte", "word " * 30000, "x" * 3000,
         " ".join(str(n) for n in range(500)), "trailing space ", "a\n b \nc"]


@pytest.fixture(scope="module")
def folder():
    path = os.environ.get("TOKENIZER_DIR")
    if not path:
        pytest.skip("TOKENIZER_DIR names no folder of vocabulary files")
    return path


@functools.cache
def library(folder):
    ranks = bpe.read_ranks(f"{folder}/byte_bpe_50k.tiktoken")
    return tiktoken.Encoding("whole", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})


def rows():
    # A repeated row, a repeated id with another text, and a missing id.
    return list(enumerate(TEXTS)) + [(4, "a"), (5, "other text"), (None, "no id")]


def table(spark, data):
    return spark.createDataFrame([(i, t, "x", "y") for i, t in data], SCHEMA)


@pytest.mark.parametrize("frequent", [0, 5, 200_000])
def test_encoding_equals_the_library_and_decodes_exactly(spark, folder, monkeypatch, frequent):
    monkeypatch.setattr(bpe, "FREQUENT_WORDS", frequent)
    ranks = bpe.read_ranks(f"{folder}/byte_bpe_50k.tiktoken")
    whole = tiktoken.Encoding("whole", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
    got = bpe.decode(bpe.encode(table(spark, rows()), ranks), ranks).collect()
    want = [(i, tuple(whole.encode_ordinary(t or "")), (t or "").encode()) for i, t in rows()]
    found = [(r.doc_id, tuple(np.frombuffer(r.token_ids, "<u4").tolist()), bytes(r.text_bytes)) for r in got]
    assert sorted(found, key=repr) == sorted(want, key=repr)
    assert all(r.n_tokens == len(r.token_ids) // 4 for r in got)


def test_token_files_give_back_all_ids_in_order(spark, folder, monkeypatch, tmp_path):
    with open(f"{folder}/byte_bpe_50k.json", "rb") as source:
        model = source.read()
    whole = Tokenizer.from_buffer(model)
    whole.encode_special_tokens = True
    token_files.write_token_files(table(spark, rows()), model, f"{tmp_path}/ids")
    got = token_files.read_token_files(spark, f"{tmp_path}/ids").orderBy("start").collect()
    start = 0
    order = sorted(rows(), key=lambda r: (r[0] is not None, r[0] or 0, r[1] is not None, r[1] or ""))
    for r, (doc_id, text) in zip(got, order, strict=True):
        ids = whole.encode(text or "", add_special_tokens=False).ids + [0]
        assert (r.doc_id, r.start, r.n_tokens) == (doc_id, start, len(ids))
        assert np.frombuffer(r.token_ids, "<u4").tolist() == ids
        start += len(ids)


def test_empty_tables(spark, folder, tmp_path):
    empty = table(spark, [])
    ranks = bpe.read_ranks(f"{folder}/byte_bpe_50k.tiktoken")
    assert bpe.decode(bpe.encode(empty, ranks), ranks).count() == 0
    with open(f"{folder}/byte_bpe_50k.json", "rb") as source:
        token_files.write_token_files(empty, source.read(), f"{tmp_path}/ids")
    assert token_files.read_token_files(spark, f"{tmp_path}/ids").count() == 0


@settings(max_examples=200, deadline=None)
@given(st.lists(st.one_of(st.integers(0, 300), st.integers(0, 2**32 - 1)), max_size=600))
def test_blocks_round_trip(ids):
    ids = np.array(ids, "<u4")
    assert (token_files.unpack(token_files.pack(ids)) == ids).all()


def test_block_stores_rare_wide_values_as_exceptions():
    ids = np.arange(128, dtype="<u4") % 16
    narrow = len(token_files.pack(ids))
    ids[[3, 77]] = 50_000
    assert len(token_files.pack(ids)) == narrow + 2 * 5


@settings(max_examples=300, deadline=None)
@given(st.text(alphabet=st.sampled_from("ab1 \n\t'.é \0sl"), max_size=40))
def test_pieces_join_to_the_text(text):
    assert "".join(pieces(text)) == text


def test_words_share_their_piece_whatever_stands_around_them():
    found = pieces("(word), word. word!\n12word don't  word")
    assert found == ["(", "word", "),", " word", ".", " word", "!", "\n", "12", "word", " don", "'t", " ", " word"]


@settings(max_examples=500, deadline=None)
@given(st.lists(st.text(alphabet=st.sampled_from("ab1 \n\t'.é \0sl\x1c\x85\u3000\u200b\u0301漢²-"), max_size=20), max_size=4))
def test_pieces_have_the_tokens_of_their_text(folder, texts):
    whole = library(folder)
    ids = [i for text in texts for i in whole.encode_ordinary(text)]
    cuts = [piece for chunk in chunks(pa.array(texts, pa.string())) for piece in cut(chunk)[0].to_pylist()]
    assert [i for piece in cuts for i in whole.encode_ordinary(piece)] == ids


def test_encoding_shuffles_no_documents(spark, folder):
    ranks = bpe.read_ranks(f"{folder}/byte_bpe_50k.tiktoken")
    encoded = bpe.encode(table(spark, rows()), ranks)
    assert "Exchange" not in encoded._jdf.queryExecution().executedPlan().toString()
