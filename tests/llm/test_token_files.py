"""Batched encoding, Simple-8b and token files by exact round trips."""

import random
import zlib

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from orderlake.llm import simple8b, token_files, tokens

MIXED = st.lists(st.text(alphabet=list("aBs t'rel\n\t!$1éç中 　́\x00d") + ["😀", "²"], max_size=40), max_size=8)


@settings(max_examples=200, deadline=None)
@given(MIXED)
def test_batched_ids_equal_the_library(texts):
    encoder = tokens.encoder(tokens.tokenizer_file())
    ids, counts = encoder.encode(texts)
    want = [e.ids for e in encoder.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]
    assert counts.tolist() == [len(w) for w in want] and ids.tolist() == [i for w in want for i in w]


@settings(max_examples=200, deadline=None)
@given(st.lists(st.lists(st.sampled_from(["<|endoftext|>", "<|endof", "text|>", " ", "a", "don't", "\n", "é", "1"]), max_size=8).map("".join), max_size=6))
def test_added_tokens_have_the_ids_of_an_unchanged_tokenizer(texts):
    ids, counts = tokens.encoder(tokens.tokenizer_file()).encode(texts)
    want = [e.ids for e in Tokenizer.from_file(tokens.tokenizer_file()).encode_batch_fast(texts, add_special_tokens=False)]
    assert counts.tolist() == [len(w) for w in want] and ids.tolist() == [i for w in want for i in w]


@settings(max_examples=150, deadline=None)
@given(st.lists(st.one_of(st.integers(0, 3), st.integers(0, 60000), st.integers(0, 2**64 - 1), st.just(0)), max_size=300))
def test_simple8b_round_trip(ids):
    data = simple8b.encode(np.array(ids, np.uint64))
    assert simple8b.decode(data).tolist() == ids


def test_blocks_decode_alone():
    rng = random.Random(3)
    ids = np.array([rng.choice([0, 1, 9, 50000, 2**63]) for _ in range(5000)] + [0] * 3000, np.uint64)
    data = simple8b.encode(ids)
    assert np.array_equal(np.concatenate([simple8b.decode_block(data, b) for b in range(8)]), ids)
    small = simple8b.encode(np.full(4000, 7, np.uint64))
    assert len(small) < 4000


def test_foreign_bytes_are_refused():
    with pytest.raises(ValueError):
        simple8b.decode(b"\0" * 64)


def test_token_files_hold_every_document_in_order(spark, documents, tmp_path):
    rng = random.Random(5)
    rows = [(i, " ".join(rng.choice(["the", "don't", "naïve", "<|endoftext|>"]) for _ in range(rng.randrange(60))), "s") for i in range(90)]
    rows += [(90, None, None), (91, "", "s"), (92, "long " * 40000, "s")]
    rng.shuffle(rows)
    path = str(tmp_path / "ids")
    token_files.write_token_files(documents(rows, ", part long, ids long"), path, tokens.tokenizer_file())
    got = token_files.describe_documents(token_files.read_token_files(spark, path)).orderBy("doc_id").collect()
    start, encoder = 0, tokens.encoder(tokens.tokenizer_file())
    for row, (i, text, _) in zip(got, sorted(rows), strict=True):
        ids = encoder.tokenizer.encode(text or "", add_special_tokens=False).ids + [2]
        assert tuple(row) == (i, start, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes()))
        start += len(ids)


def test_empty_corpus_gives_empty_files(spark, documents, tmp_path):
    path = str(tmp_path / "none")
    token_files.write_token_files(documents([]), path, tokens.tokenizer_file())
    assert token_files.describe_documents(token_files.read_token_files(spark, path)).count() == 0
