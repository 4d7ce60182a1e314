"""Tests that skew-aware operators match the equivalent standard window, join or aggregate."""

import random

import numpy as np
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from inktrail.operators import joins, ordered, skew
from inktrail.operators.ranks import exact_percentiles, rank_by_count
from tests.builders import make_df, collect_sorted

NUM_ROWS = 900


@pytest.fixture
def events(spark, small_groups):
    """Build skewed events: a third share a hot key, a third have a null key, and many times tie."""
    rng = random.Random(2)
    keys = [("hot", None, str(rng.randrange(90)))[n % 3] for n in range(NUM_ROWS)]
    rows = [
        (key, rng.choice([None, 1, 2]), n, rng.randint(-9, 9))
        for n, key in enumerate(keys)
    ]
    return make_df(spark, "key string, at int, id int, value int", rows)


@pytest.mark.parametrize("keys", [["key"], []])
def test_scans_match_window_functions(events, keys):
    value = F.col("value")
    window = Window.partitionBy(*keys).orderBy("at", "id")
    unbounded_window = window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    cases = {
        "place": (ordered.row_number(), F.row_number().over(window)),
        "so_far": (ordered.running_sum(value), F.sum(value).over(window)),
        "peak": (ordered.running_max(F.col("id")), F.max("id").over(window)),
        "total": (ordered.group_sum(value), F.sum(value).over(unbounded_window)),
        "top": (ordered.group_max(F.col("id")), F.max("id").over(unbounded_window)),
        "before": (ordered.previous_row("id"), F.lag(F.struct("id")).over(window)),
        "after": (ordered.next_row("id"), F.lead(F.struct("id")).over(window)),
    }
    groups = ordered.ordered_groups(events, keys, ["at", "id"])
    scanned = groups.scan(**{name: scan for name, (scan, _) in cases.items()})
    expected_df = events.withColumns(
        {name: column for name, (_, column) in cases.items()}
    )
    assert collect_sorted(scanned.rows) == collect_sorted(expected_df)


def test_scan_handles_slices_emptied_by_filter(events):
    selective_filter = F.col("value") == 9
    groups = ordered.ordered_groups(events, ["key"], ["at", "id"])
    scanned = groups.where(selective_filter).scan(before=ordered.previous_row("id"))
    lag_col = F.lag(F.struct("id")).over(Window.partitionBy("key").orderBy("at", "id"))
    assert collect_sorted(scanned.rows) == collect_sorted(
        events.where(selective_filter).withColumn("before", lag_col)
    )


def test_splits_only_hot_keys_and_bounds_slice_size(spark, events):
    groups = ordered.ordered_groups(events, ["key"], ["at", "id"])
    assert collect_sorted(groups.borders.select("key").distinct()) == [
        (None,),
        ("hot",),
    ]
    assert groups.borders.count() <= skew.max_splits(spark)
    slice_sizes_df = groups.sliced.groupBy("_slice", "key").count()
    assert slice_sizes_df.agg(F.max("count")).first()[0] < NUM_ROWS / 15


@pytest.mark.parametrize("how", ["inner", "left"])
def test_salted_join_matches_unsalted_join(spark, events, how):
    facts_df = make_df(
        spark, "key string, fact int", [("hot", 1), ("hot", 2), ("7", 3), (None, 4)]
    )
    assert ("hot", 25) in collect_sorted(skew.find_hot_keys(events, ["key"], 12))
    salted_df = joins.join_salted(events, facts_df, ["key"], "id", how)
    assert collect_sorted(salted_df) == collect_sorted(
        events.join(facts_df, "key", how)
    )


def test_percentiles_are_exact(events):
    durations_df = events.withColumn("hours", F.floor(F.col("id") / 7) / F.col("at"))
    samples = durations_df.where(F.isnotnull("hours")).collect()
    for row in exact_percentiles(
        durations_df, ["key"], "hours", low=0, mid=0.5, high=0.99
    ).collect():
        group_hours = [sample.hours for sample in samples if sample.key == row.key]
        assert row.measured == len(group_hours)
        assert [row.low, row.mid, row.high] == pytest.approx(
            np.quantile(group_hours, [0, 0.5, 0.99])
        )


def test_ties_share_a_rank(spark):
    counts_df = make_df(
        spark, "kind string, n bigint", [("a", 4), ("a", 4), ("a", 2), ("b", 1)]
    )
    assert collect_sorted(rank_by_count(counts_df, "kind", "n")) == [
        ("a", 2, 3, 20.0),
        ("a", 4, 1, 40.0),
        ("a", 4, 1, 40.0),
        ("b", 1, 1, 100.0),
    ]
