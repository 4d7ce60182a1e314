"""Test that encoding with cached chunks yields the same token IDs as tokenizing the full text."""

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer, normalizers

from inktrail.llm import tokens
from inktrail.llm.tokens import text_encoder, tokenizer_file

FRAGMENTS = [
    *" \n\t\r.,'!aZé1中🖊\x00\x1c\x85\xa0\u0301\u1680\u180e\u2009\u2028\u3000Σİ",
    *("  ", "\n\n", "'s", "'ll", "the", "...", "<|endoftext|>"),
]
TEXTS = st.lists(
    st.lists(st.sampled_from(FRAGMENTS), max_size=20).map("".join), min_size=1
)


def assert_same_ids(encode, tokenizer, texts):
    ids, offsets = encode(pa.array(["skipped", *texts], pa.large_string())[1:])
    expected = [
        [*tokenizer.encode(text, add_special_tokens=False).ids, 7] for text in texts
    ]
    assert [text_ids.tolist() for text_ids in np.split(ids, offsets[1:-1])] == expected


@pytest.fixture(scope="module", params=["byte_bpe_50k.json", "word_bpe_49k.json"])
def encoders(spark, request):
    path = tokenizer_file(request.param)
    return text_encoder(spark, path, 7), Tokenizer.from_file(path)


@settings(max_examples=300, deadline=None)
@given(TEXTS)
def test_chunked_encoding_matches_full_text_encoding(encoders, texts):
    assert_same_ids(*encoders, texts)


def test_handles_cache_evictions_and_oversized_chunks(spark, monkeypatch):
    monkeypatch.setattr(tokens, "CACHE_BITS", 2)
    path = tokenizer_file("word_bpe_49k.json")
    encode = text_encoder(spark, path, 7)
    tokenizer = Tokenizer.from_file(path)
    boundary_cases = [char * n for char in "a7\x00" for n in (10, 11, 23, 24, 25)]
    for text in ("a b c d e f g", "g c h", *boundary_cases):
        for _ in range(2):
            assert_same_ids(encode, tokenizer, [text])


def test_prepend_normalizer_falls_back_to_full_text_encoding(spark, tmp_path):
    tokenizer = Tokenizer.from_file(tokenizer_file("byte_bpe_50k.json"))
    tokenizer.normalizer = normalizers.Prepend("_")
    tokenizer.save(path := str(tmp_path / "marking.json"))
    assert_same_ids(text_encoder(spark, path, 7), tokenizer, ["one two, three", ""])
