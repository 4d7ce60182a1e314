import random

import pytest

from inktrail.operators import merge as merge_module
from inktrail.operators.merge import upsert
from tests.builders import make_df, collect_sorted

STORED_SCHEMA = "id bigint, a string, b string, value int"
CHANGES_SCHEMA = "seq bigint, a string, b string, value int"


def merge(spark, target_rows, changes):
    target_df = make_df(spark, STORED_SCHEMA, target_rows)
    changes_df = make_df(spark, CHANGES_SCHEMA, changes)
    return collect_sorted(
        upsert(target_df, changes_df, ["a", "b"], ["seq"]).drop("seq")
    )


def merge_row_by_row(target_rows, changes):
    rows_by_key = {(a, b): (row_id, value) for row_id, a, b, value in target_rows}
    for _, a, b, value in sorted(changes):
        next_id = max((row_id for row_id, _ in rows_by_key.values()), default=0) + 1
        rows_by_key[a, b] = (rows_by_key.get((a, b), (next_id,))[0], value)
    return sorted(
        (row_id, a, b, value) for (a, b), (row_id, value) in rows_by_key.items()
    )


@pytest.mark.parametrize("broadcast_up_to", [0, merge_module.MAX_BROADCAST_IDS])
def test_latest_change_replaces_entire_row(spark, monkeypatch, broadcast_up_to):
    monkeypatch.setattr(merge_module, "MAX_BROADCAST_IDS", broadcast_up_to)
    target_rows = [(3, "x", None, 1), (7, "y", "1", 2)]
    changes = [
        (9, "x", None, None),
        (2, "x", None, 5),
        (5, "x", "", 6),
        (4, "x", ".", 7),
    ]
    assert merge(spark, target_rows, changes) == [
        (3, "x", None, None),
        (7, "y", "1", 2),
        (8, "x", ".", 7),
        (9, "x", "", 6),
    ]


def test_updates_only_lowest_id_for_duplicate_target_keys(spark):
    target_rows = [(8, "x", None, 1), (3, "x", None, 2)]
    assert merge(spark, target_rows, [(1, "x", None, 5)]) == [
        (3, "x", None, 5),
        (8, "x", None, 1),
    ]


def test_handles_empty_target_or_changes(spark):
    assert merge(spark, [], [(5, "x", "1", 1)]) == [(1, "x", "1", 1)]
    assert merge(spark, [(5, "x", "1", 1)], []) == [(5, "x", "1", 1)]


def test_single_split_and_replayed_batches_match_row_by_row_merge(spark, small_groups):
    rng = random.Random(1)
    keys = [(str(a), b) for a in range(40) for b in (None, "", "1")]
    target_rows = [(3 * n + 1, *key, n) for n, key in enumerate(rng.sample(keys, 30))]
    changes = [
        (seq, *(keys[0] if seq % 3 == 0 else rng.choice(keys)), rng.choice([None, seq]))
        for seq in sorted(rng.sample(range(10_000), 300))
    ]
    expected = merge_row_by_row(target_rows, changes)
    assert merge(spark, target_rows, rng.sample(changes, len(changes))) == expected
    assert (
        merge(spark, merge(spark, target_rows, changes[:100]), changes[100:])
        == expected
    )
    assert merge(spark, expected, changes) == expected


def test_new_ids_are_stable_after_shuffle_recomputation(spark, small_groups):
    changes_df = make_df(
        spark, CHANGES_SCHEMA, [(seq, str(seq % 70), None, seq) for seq in range(200)]
    )
    merged_df = upsert(
        make_df(spark, STORED_SCHEMA, []), changes_df, ["a", "b"], ["seq"]
    ).select("id", "a")
    expected = [(n + 1, str(n)) for n in range(70)]
    assert collect_sorted(merged_df) == expected
    # Simulate executor loss by unregistering the executor's shuffle output, as Spark would.
    spark_env = spark._jsc.sc().env()
    spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
    assert collect_sorted(merged_df) == expected
