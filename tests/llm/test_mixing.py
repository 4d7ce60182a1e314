import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from inktrail.llm.mixing import (
    Curriculum,
    assign_positions,
    measure_documents,
    training_order,
)
from inktrail.llm.queries import source_mix, training_plan
from inktrail.llm.staging import with_exclusive_prefix_sums
from tests.builders import make_df, collect_sorted
from tests.llm.corpus import make_documents, with_conflicting_columns, words_of

SCHEDULES_SCHEMA = "source string, weights array<double>"


def expected_targets(sizes):
    sources = sorted(sizes, key=lambda source: (source is None, source))
    weights = {source: n % 3 + 1 for n, source in enumerate(sources)}
    targets = {}
    while True:
        scale = (sum(sizes.values()) - sum(targets.values())) / sum(weights.values())
        capped = [
            source
            for source, weight in weights.items()
            if scale * weight > 3 * sizes[source]
        ]
        if not capped:
            return targets | {
                source: scale * weight for source, weight in weights.items()
            }
        for source in capped:
            targets[source] = 3 * sizes[source]
            del weights[source]


def test_prefix_sums_handle_group_spanning_multiple_partitions(spark):
    rows = [(("hot", "hot", None, str(n))[n % 4], n) for n in range(200)]
    numbers = make_df(spark, "key string, n int", rows)
    totals = with_exclusive_prefix_sums(numbers, ["key"], ["n"], total=F.col("n"))
    expected = {
        (key, n, sum(m for other_key, m in rows[:n] if other_key == key))
        for key, n in rows
    }
    assert set(collect_sorted(totals)) == expected


def test_source_mix_follows_curriculum_schedule(spark):
    rows = [(n, "word " * 5, None, ("early", "middle")[n % 2]) for n in range(1000)]
    docs = with_conflicting_columns(
        make_documents(spark, [*rows, (-1, "word", None, "unscheduled")])
    )
    schedules = make_df(
        spark, SCHEDULES_SCHEMA, [("early", [7, 0, 1]), ("middle", [None, 3, 1])]
    )
    plan = assign_positions(
        measure_documents(docs), Curriculum(schedules, knots=(0, 0.4, 1))
    )
    ordered = training_order(docs, plan).toPandas()
    assert ordered.position.is_monotonic_increasing and set(ordered["size"]) == {"size"}
    progress = (np.arange(len(ordered)) + 0.5) / len(ordered)
    expected_counts = np.cumsum(np.interp(progress, [0, 0.4, 1], [1, 0, 0.5]))
    assert np.abs((ordered.source == "early").cumsum() - expected_counts).max() < 2
    assert ordered.position.to_numpy() == pytest.approx(progress, abs=0.002)
    assert "unscheduled" not in set(ordered.source)


def test_handles_edge_case_rows_and_capped_sources(spark):
    rows = [(n, "w " * 100, None, "hot") for n in range(60)]
    rows += [
        (60, "w " * 20_000, None, "é"),
        (61, None, None, "empty"),
        (62, "", None, "empty"),
    ]
    rows += [
        (63, "a b", None, "Z"),
        (63, "a b", None, "Z"),
        (None, "w " * 2800, None, None),
    ]
    docs = make_documents(spark, rows)
    plan = training_plan(docs)
    targets = expected_targets(
        {"hot": 6000, "é": 20_000, "empty": 0, "Z": 4, None: 2800}
    )
    assert dict(collect_sorted(plan, "source", "target")) == pytest.approx(targets)
    sample_counts = dict(
        collect_sorted(training_order(docs, plan).groupBy("source").count())
    )
    assert (sample_counts["Z"], sample_counts[None], "empty" in sample_counts) == (
        6,
        3,
        False,
    )
    assert abs(100 * sample_counts["hot"] - targets["hot"]) <= 50
    assert collect_sorted(training_plan(docs.repartition(5))) == collect_sorted(plan)


def test_short_documents_fill_remaining_budget_when_next_document_is_too_long(spark):
    rows = [(n, "blocked", 50_000 if n % 10 == 0 else 10 + n % 7) for n in range(300)]
    rows += [(n, None, 50_000 if n % 3 else 100) for n in range(300, 600)]
    docs = make_df(spark, "doc_id bigint, source string, words bigint", rows)
    schedules = make_df(spark, SCHEDULES_SCHEMA, [("blocked", [1, 1]), (None, [2, 2])])
    curriculum = Curriculum(
        schedules, volume=9000 / sum(n_words for *_, n_words in rows)
    )
    plan = assign_positions(measure_documents(docs, F.col("words")), curriculum)
    sampled_sizes = plan.groupBy("source").agg(
        F.sum(F.col("size") * F.size("positions"))
    )
    assert dict(collect_sorted(sampled_sizes)) == pytest.approx(
        {"blocked": 3000, None: 6000}, rel=0.01
    )
    assert collect_sorted(plan, "doc_id") == [(n,) for n in range(600)]
    assert all(
        0 <= position <= 1 for row in plan.collect() for position in row.positions
    )


def test_handles_empty_input_and_rejects_invalid_knots(spark):
    docs = make_documents(spark, [])
    assert training_order(docs, training_plan(docs)).isEmpty()
    with pytest.raises(ValueError, match="knots"):
        Curriculum(make_df(spark, SCHEDULES_SCHEMA, []), knots=(0, 0.5, 0.5, 1))


def test_sample_corpus_sources_meet_targets_within_tolerance(spark, data_dir):
    docs = pd.read_parquet(f"{data_dir}/documents.parquet")
    mix = source_mix(spark, data_dir).toPandas().merge(docs)
    assert (
        len(mix) == len(docs) and (mix["size"] == mix.text.map(words_of).map(len)).all()
    )
    assert (mix.taken <= 3 * mix["size"]).all()
    targets = expected_targets(mix.groupby("source")["size"].sum().to_dict())
    for source, group in mix.groupby("source"):
        assert group.target.to_numpy() == pytest.approx(targets[source])
        assert abs(group.taken.sum() - targets[source]) <= group["size"].max() / 2
    relative_errors = mix.groupby("source").taken.sum() / pd.Series(targets) - 1
    assert relative_errors.abs().median() < 0.005
