import random
import zlib

import numpy as np
import pandas as pd
import pytest
from tokenizers import Tokenizer

from inktrail.llm.queries import stored_token_ids
from inktrail.llm.token_shards import TokenShards, write_token_shards
from inktrail.llm.tokens import tokenizer_file
from inktrail.llm.wavelet import WaveletMatrix
from tests.builders import collect_sorted
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents,
    generate_prose,
    with_conflicting_columns,
)

VOCABULARY_FILE = "byte_bpe_50k.json"


def expected_documents(rows):
    tokenizer = Tokenizer.from_file(tokenizer_file(VOCABULARY_FILE))
    start = 0
    for doc_id, text in rows:
        ids = np.array(
            [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0], "<u4"
        )
        yield doc_id, start, len(ids), ids.tobytes()
        start += len(ids)


@pytest.mark.parametrize("length", [0, 1, 63, 64, 65, 5000])
@pytest.mark.parametrize("kinds", [1, 2, 256, 257, 100_000])
def test_wavelet_matrix_queries_match_plain_array(length, kinds):
    tokens = np.random.default_rng(3).integers(0, kinds, length).astype("<u4")
    matrix = WaveletMatrix.build(tokens)
    positions = np.arange(length + 1)
    assert (
        matrix.decode().tolist()
        == matrix.access(positions[:-1]).tolist()
        == tokens.tolist()
    )
    for token in [*tokens[:5], kinds]:
        assert matrix.locate(token).tolist() == np.flatnonzero(tokens == token).tolist()
        assert matrix.rank(token, positions).tolist() == [
            0,
            *np.cumsum(tokens == token),
        ]


def test_read_count_and_find_handle_edge_case_documents(spark, tmp_path):
    rng = random.Random(4)
    texts = [
        *EDGE_CASE_TEXTS,
        *(generate_prose(rng, n_words) for n_words in (3000, *range(30))),
    ]
    rows = [(None, "no id"), (-1, "a"), (-1, "a"), (-1, "b"), *enumerate(texts)]
    docs = with_conflicting_columns(make_documents(spark, rng.sample(rows, len(rows))))
    write_token_shards(
        docs, str(tmp_path), tokenizer_file(VOCABULARY_FILE), 0, shard_tokens=200
    )

    corpus = TokenShards(spark, str(tmp_path))
    expected = list(expected_documents(rows))
    assert list(map(tuple, corpus.documents().orderBy("start").collect())) == expected
    assert (
        len(list(tmp_path.glob("shards/*.zstd.parquet")))
        == corpus.shard_rows().count()
        > 5
    )
    stream = np.frombuffer(b"".join(ids for *_, ids in expected), "<u4").tolist()
    assert (
        collect_sorted(corpus.tokens_between(5, 10**12)) == list(enumerate(stream))[5:]
    )
    assert collect_sorted(corpus.count([13, 0, 99_999])) == [
        (t, stream.count(t)) for t in (0, 13, 99_999)
    ]
    eos_locations = [
        (start + length - 1, doc_id, length - 1)
        for doc_id, start, length, _ in expected
    ]
    assert collect_sorted(corpus.find(0)) == eos_locations


def test_empty_input_writes_empty_corpus(spark, tmp_path):
    docs = make_documents(spark, [])
    corpus = write_token_shards(docs, str(tmp_path), tokenizer_file(VOCABULARY_FILE), 0)
    assert corpus.documents().isEmpty() and corpus.find(0).isEmpty()


def test_sample_corpus_round_trip(spark, data_dir):
    docs = pd.read_parquet(f"{data_dir}/documents.parquet").sort_values("doc_id")
    expected = expected_documents(zip(docs.doc_id, docs.text))
    checksums = [(*row, zlib.crc32(ids)) for *row, ids in expected]
    assert collect_sorted(stored_token_ids(spark, data_dir)) == checksums


def test_range_read_prunes_shards_with_predicate_pushdown(spark, tmp_path, capsys):
    docs = make_documents(spark, ["one two three"] * 9)
    corpus = write_token_shards(
        docs, str(tmp_path), tokenizer_file(VOCABULARY_FILE), 0, shard_tokens=4
    )
    span = corpus.tokens_between(11, 16)
    assert collect_sorted(span.where("token = 0")) == [(11, 0), (15, 0)]
    span.explain("formatted")
    plan = capsys.readouterr().out
    assert "GreaterThanOrEqual(start,8)" in plan and "LessThanOrEqual(start,12)" in plan
    assert corpus.tokens_between(-5, 99).count() == 36
    assert corpus.tokens_between(36, 99).isEmpty()
