"""Tests for publishing to an embedded, in-process database."""

import re
import uuid

import pytest

from inktrail.plans import syncs
from inktrail.plans.common import create_seeded_store
from inktrail.reports.views import build_views
from inktrail.schemas import (
    ENVELOPE_FEED,
    ENVELOPES,
    RECIPIENT_DOCS,
    RECIPIENTS,
    SYNCED_TABLES,
)
from inktrail.sources.inputs import read_tables
from inktrail.sync.runs import sync_feed
from tests.builders import (
    NOW,
    document,
    collect_sorted,
)


def test_database_views_reflect_synced_data(spark, data_root):
    data_dir = str(data_root / "sf0.01")
    store = create_seeded_store(spark, data_dir)
    sync_feed(store, *read_tables(spark, data_dir, ENVELOPE_FEED, RECIPIENT_DOCS), NOW)
    actual_df = syncs.database_views(spark, data_dir)
    for name, view_df in build_views(
        store.read(ENVELOPES), store.read(RECIPIENTS)
    ).items():
        assert collect_sorted(
            actual_df.where(actual_df.view_name == name), *view_df.columns
        ) == collect_sorted(view_df)
