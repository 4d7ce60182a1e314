"""Tests for the physical plan properties needed to scale to large inputs."""

import re
from contextlib import redirect_stdout
from io import StringIO

import pytest

from inktrail.operators.merge import upsert
from inktrail.plans import dashboard, ingest
from inktrail.plans.catalog import all_plans
from inktrail.reports.views import kpis
from inktrail.schemas import ENVELOPES
from inktrail.sources.inputs import read_table
from inktrail.sync.backfill import with_raw_json_fields
from tests.builders import make_envelopes


@pytest.fixture
def data_dir(data_root):
    return str(data_root / "sf0.01")


def get_query_plan(df, mode="formatted"):
    with redirect_stdout(StringIO()) as buffer:
        df.explain(mode)
    return buffer.getvalue()


@pytest.mark.parametrize(
    "name", [name for name in all_plans() if name.startswith("vw_")]
)
def test_views_prune_raw_json_column(spark, data_dir, name):
    assert "raw_json" not in get_query_plan(all_plans()[name](spark, data_dir))


def test_timestamp_filter_is_pushed_down(spark, data_dir):
    plan = get_query_plan(ingest.changed_since(spark, data_dir))
    assert re.search(r"PushedFilters: .*GreaterThanOrEqual\(changed_at", plan)


def test_flattening_parses_once_in_the_jvm_without_a_shuffle(spark, data_dir):
    plan = get_query_plan(
        ingest.flatten_envelopes(spark, data_dir).where("status = 'sent'")
    )
    assert plan.count("parseJson") == 1
    assert not re.search("Exchange|Python", plan)


def test_ranking_with_limit_avoids_global_sort(spark, data_dir):
    top_df = dashboard.sql_over_views(
        spark, data_dir, "SELECT * FROM vw_sender_ranking LIMIT 3"
    )
    assert "TakeOrderedAndProject" in get_query_plan(top_df)


def test_parsing_does_not_lower_broadcast_size_estimate(spark, data_dir):
    def get_estimated_bytes(df):
        size, unit = re.search(
            r"sizeInBytes=(\S+) (\w+)", get_query_plan(df, "cost")
        ).groups()
        return float(size) * 1024 ** ["B", "KiB", "MiB"].index(unit)

    envelopes_df = read_table(spark, data_dir, ENVELOPES)
    parsed_df = with_raw_json_fields(envelopes_df, "template_id").select(
        "envelope_id", "template_id"
    )
    assert get_estimated_bytes(parsed_df) >= get_estimated_bytes(
        envelopes_df.select("envelope_id")
    )


def test_store_read_uses_single_scan_after_many_commits(spark, store):
    for i in range(15):
        txn = store.begin()
        txn.merge(
            ENVELOPES,
            make_envelopes(spark, [{}, {"id": 1_000_000 * i + 2}]).coalesce(1),
        )
        txn.commit()
    kpis_df = kpis(store.read(ENVELOPES))
    plan = get_query_plan(kpis_df, "simple")
    assert plan.count("FileScan") == 1 and "Join" not in plan
    assert kpis_df.first().total_envelopes == 16


def test_id_assignment_window_processes_only_new_keys(spark):
    target_df = make_envelopes(spark, [{}])
    changes_df = make_envelopes(spark, [{}, {}]).withColumnRenamed("id", "seq")
    plan = get_query_plan(upsert(target_df, changes_df, ENVELOPES.unique, ["seq"]))
    windows = re.findall(r"\) Window\nInput .*", plan)
    assert windows and not any("raw_json" in window for window in windows)
    assert re.search(r"Condition : isnull\(id", plan)
