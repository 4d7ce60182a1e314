"""Helpers for comparing a plan's result with its DuckDB reference query."""

import json
from pathlib import Path

import duckdb
import pytest

from inktrail import schemas

INPUT_TABLES = (
    schemas.LISTING_PAGES,
    schemas.ENVELOPE_FEED,
    schemas.RECIPIENT_DOCS,
    schemas.ENVELOPE_DOCS,
    schemas.LOOKUP_REQUESTS,
    *schemas.SYNCED_TABLES,
)

# Plans that may assign ids to new rows in any order, mapped to their target table.
NONDETERMINISTIC_ID_TABLES = {
    "streaming_page_sync": "recipients",
    "envelope_refetch": "envelopes",
}


def run_sql(data_dir, sql):
    """Run a DuckDB query over the tables in `data_dir` and return the rows as dictionaries."""
    connection = duckdb.connect()
    for table in INPUT_TABLES:
        path = Path(data_dir) / f"{table.name}.parquet"
        connection.execute(f"CREATE VIEW {table.name} AS SELECT * FROM '{path}'")
    result = connection.sql(sql)
    return [dict(zip(result.columns, row)) for row in result.fetchall()]


def _sort_key(row):
    non_floats = [
        repr(value) for _, value in sorted(row.items()) if not isinstance(value, float)
    ]
    return non_floats, [
        value for _, value in sorted(row.items()) if isinstance(value, float)
    ]


def assert_same_rows(actual, expected):
    """Assert that rows are equal, ignoring order and allowing a small tolerance for floats."""
    assert len(actual) == len(expected)
    for row, expected_row in zip(
        sorted(actual, key=_sort_key), sorted(expected, key=_sort_key)
    ):
        assert row == {
            name: (
                pytest.approx(value, rel=1e-9, abs=1e-9)
                if isinstance(value, float)
                else value
            )
            for name, value in expected_row.items()
        }


def _normalize_for_comparison(name, rows, data_dir):
    """Normalize output that four plans leave unspecified: JSON spacing, reason text or id order."""
    if name == "paged_scan":
        for row in rows:
            row["payload"] = json.dumps(json.loads(row["payload"]))
    elif name == "rejected_documents":
        assert all(row.pop("reason", "not stated in SQL") for row in rows)
    elif table := NONDETERMINISTIC_ID_TABLES.get(name):
        rows_with_id = [row for row in rows if row["id"] is not None]
        assert len({row["id"] for row in rows_with_id}) == len(rows_with_id)
        (max_id_row,) = run_sql(
            data_dir, f"SELECT coalesce(max(id), 0) AS id FROM {table}"
        )
        for row in rows_with_id:
            row["id"] = min(row["id"], max_id_row["id"] + 1)
    return rows


def assert_matches_sql(name, result, data_dir, sql):
    actual = [row.asDict() for row in result.collect()]
    expected = run_sql(data_dir, sql)
    assert_same_rows(
        _normalize_for_comparison(name, actual, data_dir),
        _normalize_for_comparison(name, expected, data_dir),
    )
