"""Tests for remote extraction. Fetch functions are local so Spark can serialize them to workers."""

import json
import random
import weakref
from datetime import datetime

import pyarrow.parquet as pq
import pytest

from inktrail.schemas import ENVELOPES, LISTING_PAGES, RECIPIENTS, SYNC_STATE
from inktrail.sources.remote import ExtractionError, Service, extract_changes
from inktrail.sync.checkpoint import read_checkpoint
from inktrail.sync.remote import refetch_envelopes, sync_remote
from inktrail.sync.repairs import replay_quarantine
from inktrail.sync.runs import QUARANTINE, RunSummary
from tests.builders import NOW, make_recipient_docs, document, page, collect_sorted


def make_fake_service(log_path, pages=None, recipients=None, envelopes=None, flaky=()):
    """Build a service that responds from dictionaries and logs each request to `log_path`."""

    def respond(responses, key, *request):
        line = json.dumps([*request, key]) + "\n"
        with log_path.open("a") as log_file:
            log_file.write(line)
        if key in flaky and log_path.read_text().count(line) == 1:
            raise ConnectionError("first attempt")
        return json.dumps((responses or {})[key])

    return Service(
        list_page=lambda from_date, status, start: respond(
            pages, start, from_date, status
        ),
        get_recipients=lambda envelope_id: respond(
            recipients, envelope_id, "recipients"
        ),
        get_envelope=lambda envelope_id: respond(envelopes, envelope_id, "envelope"),
        connections=2,
        retry_pause_seconds=0,
    )


@pytest.fixture
def calls(tmp_path):
    return tmp_path / "calls"


def requests(log_path):
    return sorted(map(json.loads, log_path.read_text().splitlines()))


def test_sync_fetches_each_page_and_missing_recipient_list_once(store, calls):
    partial_doc = {"envelopeId": "b"}
    pages = {
        0: page(101, document("a"), partial_doc),
        100: page(101, partial_doc, {"envelopeId": "c"}),
    }
    service = make_fake_service(
        calls, pages, recipients={"b": {"agents": [{"recipientId": "9"}]}}
    )
    assert sync_remote(store, service, NOW) == RunSummary(found=4, synced=3, errors=1)
    assert requests(calls) == [
        ["2025-04-02T00:00:00Z", "any", 0],
        ["2025-04-02T00:00:00Z", "any", 100],
        ["recipients", "b"],
        *[["recipients", "c"]] * service.attempts,
    ]
    assert collect_sorted(store.read(ENVELOPES), "id", "envelope_id") == [
        (1, "a"),
        (2, "b"),
        (3, "c"),
    ]
    assert collect_sorted(store.read(RECIPIENTS), "envelope_id", "recipient_id") == [
        ("a", "1"),
        ("b", "9"),
    ]
    assert read_checkpoint(store.read(SYNC_STATE)) == NOW


def test_extract_paginates_growing_listing_and_retries_failed_request(store, calls):
    service = make_fake_service(
        calls, {0: page(150), 100: page(201), 200: page(201)}, flaky=[100]
    )
    landed = extract_changes(
        store, service, datetime(2025, 5, 1, microsecond=9), "completed"
    )
    assert collect_sorted(landed.read(LISTING_PAGES), "start_position") == [
        (0,),
        (100,),
        (200,),
    ]
    assert requests(calls) == [
        ["2025-05-01T00:00:00Z", "completed", n] for n in (0, 100, 100, 200)
    ]


@pytest.mark.parametrize("second_page", [{}, {100: {"envelopes": "none"}}])
def test_missing_or_corrupt_page_fails_run(store, calls, second_page):
    service = make_fake_service(calls, {0: page(101, document("a")), **second_page})
    with pytest.raises(ExtractionError, match="offset 100"):
        sync_remote(store, service, NOW)
    assert store.latest_version() == 0


def test_large_responses_stay_intact_with_bounded_worker_memory(spark):
    class ResponseBody(str):
        """A str subclass that supports weak references."""

    # Synthetic padding that simulates a page of large documents.
    padding = "é\N{MEMO}" * 200_000
    response_refs = []

    def fetch(key):
        live_count = sum(ref() is not None for ref in response_refs)
        response = ResponseBody(f"{key} {live_count} {padding}")
        response_refs.append(weakref.ref(response))
        return response

    responses_df = Service(fetch, fetch, connections=1).request_each(
        spark.range(25), fetch
    )
    rows = [
        (key, error, *body.split())
        for key, body, error, _ in collect_sorted(responses_df)
    ]
    assert [row[:3] for row in rows] == [(key, None, str(key)) for key in range(25)]
    assert all(text == padding for *_, text in rows)
    assert max(int(live_count) for *_, live_count, _ in rows) <= 3


def test_landed_pages_have_bounded_row_group_size(store):
    def list_page(from_date, status, start):
        # Random padding, so the pages do not compress.
        padding = random.Random(start).randbytes(250_000).hex()
        return json.dumps({"totalSetSize": "4000", "envelopes": [], "filler": padding})

    service = Service(list_page, str, connections=1)
    pages_df = extract_changes(store, service, NOW).read(LISTING_PAGES)
    expected = [(start, list_page("", "", start)) for start in range(0, 4000, 100)]
    assert collect_sorted(pages_df, "start_position", "body") == expected
    footers = map(pq.read_metadata, pages_df.inputFiles())
    row_groups = [
        footer.row_group(n) for footer in footers for n in range(footer.num_row_groups)
    ]
    assert max(row_group.total_byte_size for row_group in row_groups) < 6_000_000


def test_refetches_envelopes_by_id(spark, store, calls):
    service = make_fake_service(
        calls, envelopes={"a": document("a", "completed"), "b": document("B")}
    )
    ids_df = spark.sql(
        "VALUES ('a'), ('a'), ('b'), ('gone'), (NULL) AS ids(envelope_id)"
    )
    assert refetch_envelopes(store, service, ids_df, NOW) == RunSummary(
        found=3, synced=1, errors=2
    )
    assert replay_quarantine(store, make_recipient_docs(spark), NOW).errors == 2
    assert collect_sorted(store.read(ENVELOPES), "envelope_id", "status") == [
        ("a", "completed")
    ]
    assert collect_sorted(store.read(QUARANTINE), "envelope_id") == [("b",), ("gone",)]
    assert read_checkpoint(store.read(SYNC_STATE)) is None

    fixed_service = make_fake_service(calls, envelopes={"b": document("b")})
    refetch_envelopes(store, fixed_service, ids_df.where("envelope_id = 'b'"), NOW)
    assert collect_sorted(store.read(QUARANTINE), "envelope_id") == [("gone",)]
