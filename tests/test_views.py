from datetime import datetime

import pytest

from inktrail.reports import views
from inktrail.reports.extracts import refresh_extract
from tests.builders import make_envelopes, make_recipients, collect_sorted

JANUARY = datetime(2024, 1, 31, 23, 59)
FEBRUARY = datetime(2024, 2, 1)


@pytest.fixture
def envelopes(spark):
    rows = [
        ("completed", "B", JANUARY, 1.5),
        ("completed", "B", JANUARY, 3.0),
        ("voided", "B", FEBRUARY, 6.0),
        ("sent", "A", FEBRUARY, None),
        ("declined", "A", FEBRUARY, None),
        (None, None, None, None),
    ]
    columns = ("status", "sender_name", "created_at", "hours_to_sign")
    return make_envelopes(spark, [dict(zip(columns, row)) for row in rows])


def test_kpis_for_populated_and_empty_input(envelopes):
    assert collect_sorted(views.kpis(envelopes)) == [(6, 2, 1, 1, 1, 33.3, 3.5)]
    assert collect_sorted(views.kpis(envelopes.limit(0))) == [(0, *[None] * 6)]


def test_monthly_volume_sorts_by_month_ascending_nulls_first(envelopes):
    assert list(map(tuple, views.monthly_volume(envelopes).collect())) == [
        (None, 1, 0, None),
        ("2024-01", 2, 2, 2.3),
        ("2024-02", 3, 0, 6.0),
    ]


def test_sender_ranking_sorts_by_volume_descending(envelopes):
    assert list(
        map(tuple, views.sender_ranking(envelopes).drop("sender_email").collect())
    ) == [
        ("B", 3, 2, 3.5),
        ("A", 2, 0, None),
        (None, 1, 0, None),
    ]


@pytest.mark.parametrize(
    "hours, mean",
    [([0.1, 0.2], 0.2), ([-0.1, -0.2], -0.2), ([1.15], 1.2), ([-0.04], 0.0)],
)
def test_exact_halves_round_away_from_zero(spark, hours, mean):
    envelopes_df = make_envelopes(spark, [{"hours_to_sign": value} for value in hours])
    assert repr(views.kpis(envelopes_df).first().avg_hours_to_sign) == repr(mean)


def test_status_flags_require_exact_match(spark):
    statuses = [None, "Completed", "sent ", "created", "delivered"]
    detail_df = views.envelope_detail(
        make_envelopes(spark, [{"status": status} for status in statuses])
    )
    flags = collect_sorted(
        detail_df, "is_completed", "is_voided", "is_declined", "is_pending"
    )
    assert flags == [(0, 0, 0, 0)] * 4 + [(0, 0, 0, 1)]


def test_republishing_replaces_views(spark, envelopes):
    recipients_df = make_recipients(spark, [{}, {}, {"envelope_id": "orphan"}])
    count_query = "SELECT count(*) FROM vw_recipients"
    assert collect_sorted(views.query_views(envelopes, recipients_df, count_query)) == [
        (2,)
    ]
    assert collect_sorted(
        views.query_views(envelopes.limit(0), recipients_df, count_query)
    ) == [(0,)]


def test_refreshed_extract_has_no_stale_or_duplicate_rows(spark, envelopes, tmp_path):
    recipients_df = make_recipients(spark, [{}])
    refresh_extract(str(tmp_path), envelopes, recipients_df)
    remaining_df = make_envelopes(
        spark, [{"subject": ' "🖊"\n'}, {"created_at": FEBRUARY}]
    )
    assert collect_sorted(
        refresh_extract(str(tmp_path), remaining_df, recipients_df)
    ) == [
        ("vw_envelopes", None, 1, 0, 5),
        ("vw_envelopes", "2024-02", 1, 1, 0),
        ("vw_kpis", None, 1, None, None),
        ("vw_monthly_volume", None, 2, None, None),
        ("vw_recipients", None, 1, 0, 5),
        ("vw_sender_ranking", None, 1, None, None),
    ]
    for name, view_df in views.build_views(remaining_df, recipients_df).items():
        extract_df = spark.read.parquet(str(tmp_path / name), recursiveFileLookup=True)
        assert collect_sorted(extract_df) == collect_sorted(
            view_df, *extract_df.columns
        )


def test_extract_does_not_overwrite_unmanaged_directory(spark, envelopes, tmp_path):
    (tmp_path / "vw_kpis").mkdir()
    with pytest.raises(FileExistsError):
        refresh_extract(str(tmp_path), envelopes, make_recipients(spark, []))
