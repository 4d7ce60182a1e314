import random
import zlib
from collections import defaultdict
from itertools import permutations

import numpy as np
import pandas as pd
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from inktrail.llm.bins import best_fit_decreasing, bin_count_lower_bound
from inktrail.llm.packing import assemble_sequences, tokenize_and_split, pack_best_fit
from inktrail.llm.queries import packed_sequences
from inktrail.llm.tokens import tokenizer_file
from tests.builders import make_df, collect_sorted
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents,
    generate_prose,
    with_conflicting_columns,
)

VOCABULARY_FILE = "word_bpe_49k.json"


def expected_pieces(rows, capacity):
    tokenizer = Tokenizer.from_file(tokenizer_file(VOCABULARY_FILE))
    for doc_id, text in rows:
        ids = np.array(
            [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1], "<u4"
        )
        for piece, start in enumerate(range(0, len(ids), capacity)):
            piece_tokens = ids[start : start + capacity]
            yield doc_id, piece, start, len(piece_tokens), zlib.crc32(piece_tokens)


def count_sequences(packed, capacity):
    """Return the number of sequences, asserting that each is contiguous and within capacity."""
    sequence_lengths = defaultdict(int)
    for sequence_id, offset, length in collect_sorted(
        packed, "sequence_id", "offset", "length"
    ):
        assert offset == sequence_lengths[sequence_id]
        sequence_lengths[sequence_id] += length
    assert max(sequence_lengths.values()) <= capacity
    return len(sequence_lengths)


def min_bin_count(lengths, capacity):
    def next_fit(order):
        n_bins, remaining = 0, 0
        for length in order:
            n_bins, remaining = (
                (n_bins, remaining - length)
                if length <= remaining
                else (n_bins + 1, capacity - length)
            )
        return n_bins

    return min(map(next_fit, set(permutations(lengths))))


@settings(deadline=None)
@given(st.lists(st.integers(1, 20), min_size=1, max_size=7), st.integers(20, 25))
def test_optimal_bin_count_is_between_lower_bound_and_best_fit(lengths, capacity):
    bins, _ = best_fit_decreasing(np.array(lengths), capacity)
    lower_bound = bin_count_lower_bound(np.bincount(lengths, minlength=capacity + 1))
    assert (
        sum(lengths) / capacity
        <= lower_bound
        <= min_bin_count(lengths, capacity)
        <= bins.max() + 1
    )


def test_lower_bound_is_tighter_than_total_length_bound():
    assert bin_count_lower_bound(np.bincount([34] * 30, minlength=101)) == 15
    assert bin_count_lower_bound(np.bincount([80] * 10 + [25] * 8, minlength=101)) == 12


def test_best_fit_assigns_item_to_tightest_bin():
    bins, offsets = best_fit_decreasing(np.array([4, 1, 7, 5]), 10)
    assert (bins.tolist(), offsets.tolist()) == ([1, 1, 0, 1], [5, 9, 0, 0])


def test_repacking_across_partitions_reduces_sequence_count(spark):
    lengths = [5, 4, 3, 3, 3, 2] * 4
    assert best_fit_decreasing(np.array(lengths[:6]), 10)[0].max() + 1 == 3
    pieces = make_df(spark, "n int, length int", enumerate([*lengths, *[5] * 6]))
    packed = pack_best_fit(pieces, 10, order=F.col("n"), partition_pieces=6)
    assert count_sequences(packed, 10) == 9 + 3
    partition_stats = packed.where("n >= 24").select(
        "partition_sequences", "partition_bound"
    )
    assert collect_sorted(partition_stats.distinct()) == [(3, 3)]


def test_packs_and_assembles_all_edge_case_documents(spark):
    rows = [
        *enumerate([*EDGE_CASE_TEXTS, generate_prose(random.Random(1), 3000)]),
        (4, "one"),
        (None, "no id"),
    ]
    docs = with_conflicting_columns(make_documents(spark, rows))
    packed = pack_best_fit(
        tokenize_and_split(docs, tokenizer_file(VOCABULARY_FILE), 1, 64), 64
    )
    actual = collect_sorted(
        packed, "doc_id", "piece", "start", "length", F.crc32("ids")
    )
    assert sorted(actual, key=repr) == sorted(expected_pieces(rows, 64), key=repr)
    assert collect_sorted(packed.select("item", "row").distinct()) == [("item", "row")]
    sequences = dict(collect_sorted(assemble_sequences(packed), "sequence_id", "ids"))
    assert len(sequences) == count_sequences(packed, 64)
    for sequence_id, offset, ids in collect_sorted(
        packed, "sequence_id", "offset", "ids"
    ):
        assert sequences[sequence_id][4 * offset :].startswith(ids)


def test_invalid_lengths_get_null_sequence_id_and_empty_input_returns_no_rows(spark):
    unassigned = pack_best_fit(make_df(spark, "length int", [(None,), (0,), (11,)]), 10)
    assert collect_sorted(unassigned, "sequence_id") == [(None,)] * 3
    empty_pieces = tokenize_and_split(
        make_documents(spark, []), tokenizer_file(VOCABULARY_FILE), 1, 10
    )
    assert pack_best_fit(empty_pieces, 10).isEmpty()


def test_sample_corpus_packs_with_at_most_one_percent_overhead(spark, data_dir):
    docs = pd.read_parquet(f"{data_dir}/documents.parquet")
    expected = sorted(expected_pieces(zip(docs.doc_id, docs.text), 4096))
    packed = packed_sequences(spark, data_dir)
    assert (
        collect_sorted(packed, "doc_id", "piece", "start", "length", "ids_crc32")
        == expected
    )
    assert (
        count_sequences(packed, 4096) <= 1.01 * sum(row[3] for row in expected) / 4096
    )
