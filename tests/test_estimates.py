"""Compare sketch estimates with exact results on data with a hot key, whitespace and nulls."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from inktrail.reports import estimates


@pytest.fixture(scope="module")
def recipients(spark):
    """Build recipients with more distinct addresses than the frequent-items sketch has counters."""
    email_expr = """CASE WHEN id % 3 = 0 THEN ' Hot@a.example' WHEN id % 50 = 1 THEN NULL
                    WHEN id % 50 = 2 THEN ' ' WHEN id % 10 = 4 THEN 'usual' || id % 400
                    ELSE 'rare' || id % 50021 END"""
    return spark.range(90_000, numPartitions=5).selectExpr(
        f"{email_expr} AS email",
        "if(id % 17 = 0, NULL, TIMESTAMP_NTZ '2024-11-20' + make_dt_interval(id % 61)) AS sent_at",
        "element_at(array('Signer', 'signer', NULL), int(id % 7 % 3) + 1) AS role_name",
        "if(id % 11 = 0, NULL, round(pow(id % 9973, 2) / 1e5 - 5, 2)) AS hours_to_sign",
    )


@pytest.fixture(scope="module")
def rows(recipients):
    pdf = recipients.withColumn("sent_at", F.col("sent_at").cast("string")).toPandas()
    return pdf.assign(address=pdf.email.str.strip(" ").str.lower().replace("", None))


def test_estimates_distinct_addresses_per_period(recipients, rows):
    sent_pdf = rows.dropna(subset=["address", "sent_at"])
    periods = estimates.estimate_distinct_addresses(
        estimates.monthly_reach(recipients)
    ).collect()
    assert sorted(row.level for row in periods) == [
        "all",
        *["month"] * 3,
        *["year"] * 2,
    ]
    for row in periods:
        addresses = sent_pdf.address[
            sent_pdf.sent_at.str.startswith(row.period) | (row.level == "all")
        ]
        assert row.requests == len(addresses)
        assert row.people == pytest.approx(addresses.nunique(), rel=0.03)


def test_quantiles_are_observed_values_within_rank_tolerance(recipients, rows):
    durations_pdf = rows.dropna(subset="hours_to_sign")
    groups = estimates.estimate_signing_quantiles(recipients).collect()
    assert len(groups) == 4
    for row in groups:
        hours = durations_pdf.hours_to_sign[
            durations_pdf.role_name.isin([row.role_name]) | (row.level == "all")
        ]
        assert row.measured == len(hours)
        for quantile, value in {0.5: row.p50, 0.9: row.p90, 0.99: row.p99}.items():
            assert value in set(hours)
            assert (
                np.mean(hours < value) - 0.002
                <= quantile
                <= np.mean(hours <= value) + 0.002
            )


def test_finds_all_frequent_addresses_and_excludes_rare_ones(recipients, rows):
    counts = rows.address.value_counts()
    frequent_rows = estimates.estimate_frequent_addresses(recipients).collect()
    total = counts.sum()
    assert {row.address for row in frequent_rows} >= set(
        counts[counts >= 0.002 * total].index
    )
    for row in frequent_rows:
        assert row.total_requests == total and counts[row.address] >= 0.001 * total
        assert row.requests == pytest.approx(counts[row.address], abs=0.0005 * total)


def test_empty_input_returns_no_estimates(recipients):
    empty_df = recipients.where("email = 'nobody'")
    assert (
        estimates.estimate_distinct_addresses(
            estimates.monthly_reach(empty_df)
        ).collect()
        == []
    )
    assert estimates.estimate_signing_quantiles(empty_df).collect() == []
    assert estimates.estimate_frequent_addresses(empty_df).collect() == []
