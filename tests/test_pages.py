import json
from decimal import Decimal

import pytest

from inktrail.operators.documents import find_rejects
from inktrail.schemas import ENVELOPES
from inktrail.sources import pages
from inktrail.sync.runs import sync_pages
from tests.builders import (
    NOW,
    make_recipient_docs,
    make_feed,
    page,
    make_pages,
    response,
    collect_sorted,
)

# Synthetic listings, some deliberately corrupted. Each case has responses as (offset, body[, HTTP
# status]) in arrival order, the expected documents, and the expected failure offset.
LISTING_CASES = {
    "empty": ([(0, page(0))], [], None),
    "one full page": ([(0, page(100, 1)), (100, page(100, 2))], [1], None),
    "one over": ([(0, page(101, 1)), (100, page(101, 2))], [1, 2], None),
    "no total": ([(0, {"envelopes": [1]}), (100, page(200, 2))], [1], None),
    "numeric total, no array": (
        [(0, {"totalSetSize": 150}), (100, page(150, 2))],
        [2],
        None,
    ),
    "growing": (
        [(0, page(150, 1)), (100, page(250, 2)), (200, page(250, 3))],
        [1, 2, 3],
        None,
    ),
    "shrinking": (
        [(0, page(350, 1)), (100, page(150, 2)), (300, page(350, 4))],
        [1, 2],
        None,
    ),
    "landed twice": ([(0, page(1, 1)), (0, page(1, 2))], [1], None),
    "retried": ([(0, page(1, 1), 401), (0, page(1, 2))], [2], None),
    "stray offsets": (
        [(50, page(1, 9)), (-100, page(1, 8)), (0, page(1, 1))],
        [1],
        None,
    ),
    "odd elements": (
        [(0, page(4, None, "{}", [], {"a": 1}))],
        [None, "{}", [], {"a": 1}],
        None,
    ),
    "no first page": ([(100, page(150, 2))], [], 0),
    "gap": ([(0, page(250, 1)), (200, page(250, 3))], [], 100),
    "timeout": ([(0, page(150, 1)), (100, None, None)], [], 100),
    "cut off": ([(0, '{"totalSetSize": "1", "envelopes": [')], [], 0),
    "trailing junk": ([(0, '{"envelopes": [1]},0] junk')], [], 0),
    "not JSON": ([(0, "<html>")], [], 0),
    "null array": ([(0, {"envelopes": None})], [], 0),
    "null total": ([(0, {"totalSetSize": None})], [], 0),
    "unreadable total": ([(0, page("many"))], [], 0),
}


def run_pagination(responses_df):
    pagination_df = pages.trace_pagination(pages.with_page_headers(responses_df))
    return pages.audit_listings(pagination_df), pages.extract_listed_documents(
        responses_df, pagination_df
    )


@pytest.fixture(scope="module")
def followed(spark):
    responses = [
        (n, *row)
        for n, (rows, _, _) in enumerate(LISTING_CASES.values())
        for row in rows
    ]
    audit_df, documents_df = run_pagination(
        make_pages(spark, *(response(n, *row) for n, row in enumerate(responses)))
    )
    return (
        audit_df.orderBy("listing_id").collect(),
        documents_df.orderBy("page_no", "pos").collect(),
    )


@pytest.mark.parametrize("name", LISTING_CASES)
def test_pagination_completes_or_yields_no_documents(followed, name):
    (audit_rows, document_rows), listing_id = followed, list(LISTING_CASES).index(name)
    _, expected, failed_offset = LISTING_CASES[name]
    assert [
        json.loads(row.payload) for row in document_rows if row.listing_id == listing_id
    ] == expected
    assert audit_rows[listing_id].failed_offset == failed_offset


def test_audit_distinguishes_missing_documents_from_missing_pages(followed):
    audit_by_case = dict(zip(LISTING_CASES, followed[0]))
    assert tuple(audit_by_case["retried"])[1:] == (2, 1, 1, 1, 1, None, "complete")
    assert tuple(audit_by_case["one over"])[1:] == (2, 0, 2, 2, 101, None, "mismatch")
    assert tuple(audit_by_case["gap"])[1:] == (2, 0, 1, 1, 250, 100, "failed")


def test_paginates_listing_too_large_for_one_task(spark, small_groups):
    responses = [response(1000 - n, 1, 100 * n, page(9000, n)) for n in range(120)]
    audit_df, documents_df = run_pagination(make_pages(spark, *responses))
    assert collect_sorted(audit_df, "responses", "pages_read") == [(120, 90)]
    assert sorted(int(row.payload) for row in documents_df.collect()) == list(range(90))


def test_reads_pages_from_raw_json_files(spark, tmp_path):
    bodies = {
        "7_0": page(101, 1),
        "7_100": page(101, "é"),
        "1750000000_0": page(101, 3),
    }
    for name, body in bodies.items():
        (tmp_path / f"{name}.json").write_text(json.dumps(body, indent=2))
    (tmp_path / "1750000000_100.json").touch()
    audit_df, documents_df = run_pagination(
        pages.read_page_files(spark.read, str(tmp_path))
    )
    assert collect_sorted(audit_df, "listing_id", "failed_offset") == [
        (7, None),
        (1750000000, 100),
    ]
    assert [
        json.loads(payload)
        for *_, payload in collect_sorted(documents_df, "page_no", "payload")
    ] == [1, "é"]


def test_stored_json_preserves_numeric_precision(spark, store):
    source_json = '{"envelopeId": "a", "fee": 12345678901234567.89, "n": 123456789012345678901234567}'
    responses_df = make_pages(
        spark, response(1, 1, 0, f'{{"envelopes": [{source_json}]}}')
    )
    sync_pages(store, responses_df, make_recipient_docs(spark), NOW)
    stored_json = store.read(ENVELOPES).first().raw_json
    assert json.loads(stored_json, parse_float=Decimal) == json.loads(
        source_json, parse_float=Decimal
    )


def test_rejects_documents_with_trailing_content(spark):
    # Synthetic documents, deliberately corrupted with trailing content.
    suffixes = ["", " \n", ",0] junk", ",0", "]", "{}"]
    feed_df = make_feed(
        spark,
        *('{"envelopeId":"j","recipients":{"a":1}}' + suffix for suffix in suffixes),
    )
    rejects_df = find_rejects(feed_df, make_recipient_docs(spark))
    assert collect_sorted(rejects_df, "seq", "stage") == [
        (seq, "envelope") for seq in (3, 4, 5, 6)
    ]
