"""Tests for parsing documents into envelope rows, recipient rows and rejects."""

import json
from datetime import datetime

import pytest

from inktrail.operators import documents
from inktrail.session import materialize
from tests.builders import NOW, make_recipient_docs, to_json_text, document, make_feed

FULL_DOCUMENT = {
    "envelopeId": "full",
    "status": " Completed",
    "emailSubject": 'Contrato "nº 7"\n🖊',
    "sender": {"userName": "Ana", "email": "ana@corp.example"},
    "sentDateTime": "2024-03-01T10:00:00Z",
    "completedDateTime": "2024-03-01T11:30:00-03:00",
    "voidedReason": 17,
    "unmapped": [1, None],
    "recipients": {
        "agents": [{"recipientId": "agent", "routingOrder": 2.9}],
        "editors": [{"recipientId": "ignored"}],
        "carbonCopies": [{"recipientId": 5, "routingOrder": " 02 ", "name": True}],
        "certifiedDeliveries": [{"routingOrder": "-1"}],
        "signers": [
            {
                "recipientId": "signer",
                "sentDateTime": "2024-03-01T10:00:00Z",
                "signedDateTime": "2024-03-01T09:52:30Z",
            }
        ],
    },
}


def with_signer(**fields):
    return document("e", signers=["sound", {"routingOrder": "1", **fields}])


# Synthetic payloads, many deliberately malformed, each with its expected failure stage (or None).
CASES = {
    "full": (FULL_DOCUMENT, None),
    "numeric id": (document(12), None),
    "empty id": (document(""), None),
    "empty sender": (document("e", sender={}), None),
    "unreadable time": (document("e", sentDateTime="junk"), None),
    "time that is a number as text": (document("e", sentDateTime="5"), None),
    "blank times": (
        document("e", sentDateTime=0, createdDateTime=[], voidedDateTime=False),
        None,
    ),
    "repeated key": ('{"envelopeId": null, "envelopeId": "known"}', None),
    "escaped key": ('{"envelope\\u0049d": "known"}', None),
    "nobody": (document("e", signers=[]), None),
    "only other arrays": (document("e", recipients={"editors": [7]}), None),
    "absent recipients": ({"envelopeId": "known"}, None),
    "null recipients": (document("known", recipients=None), None),
    "empty recipients": (document("known", recipients={}), None),
    "false recipients": (document("known", recipients=False), None),
    "blank recipient time": (with_signer(signedDateTime={}), None),
    "recipient time with offset": (
        with_signer(signedDateTime="2024-03-01T10:00+01:00"),
        None,
    ),
    "null payload": (None, "envelope"),
    "cut off": ('{"envelopeId": "e", "sta', "envelope"),
    "trailing junk": (json.dumps(document("e")) + " x", "envelope"),
    "two documents": (json.dumps([document("e"), document("f")])[1:-1], "envelope"),
    "single quotes": ("{'envelopeId': 'known'}", "envelope"),
    "array": ([document("e")], "envelope"),
    "encoded twice": (json.dumps(json.dumps(document("e"))), "envelope"),
    "absent id": ({"status": "sent"}, "envelope"),
    "null id": (document(None), "envelope"),
    "boolean id": (document(True), "envelope"),
    "id in other case": ({"envelopeid": "known"}, "envelope"),
    "null sender": (document("e", sender=None), "envelope"),
    "text sender": (document("e", sender="Ana"), "envelope"),
    "numeric time": (document("e", sentDateTime=20240301), "envelope"),
    "unknown to the lookup": ({"envelopeId": "e"}, "recipients"),
    "failed lookup": ({"envelopeId": "failed"}, "recipients"),
    "cut-off lookup": ({"envelopeId": "cut"}, "recipients"),
    "faulty lookup": ({"envelopeId": "faulty"}, "recipients"),
    "text recipients": (document("known", recipients="{}"), "recipients"),
    "null array": (
        document("e", recipients={"signers": [], "agents": None}),
        "recipients",
    ),
    "object for an array": (document("e", recipients={"signers": {}}), "recipients"),
    "null element": (
        document("e", signers=[{"routingOrder": "1"}, None]),
        "recipients",
    ),
    "numeric element": (document("e", signers=[7]), "recipients"),
    "numeric recipient time": (with_signer(signedDateTime=5), "recipients"),
    "recipient time in an array": (
        with_signer(sentDateTime=["2024-03-01T10:00Z"]),
        "recipients",
    ),
    "null order": (with_signer(routingOrder=None), "recipients"),
    "empty order": (with_signer(routingOrder=""), "recipients"),
    "fractional text order": (with_signer(routingOrder="1.5"), "recipients"),
    "boolean order": (with_signer(routingOrder=True), "recipients"),
    "order past 32 bits": (with_signer(routingOrder=2**31), "recipients"),
}


@pytest.fixture(scope="module")
def outputs(spark):
    """Map each case to its envelope, recipient and reject rows."""
    recipient_docs_df = make_recipient_docs(
        spark,
        known={"signers": [{"recipientId": "looked up"}]},
        failed=None,
        cut='{"signers": [',
        faulty={"signers": None},
    )
    feed_df = make_feed(spark, *(payload for payload, _ in CASES.values()))
    parsed_df = materialize(documents.parse_documents(feed_df))
    resolved_df = documents.resolve_recipients(parsed_df, recipient_docs_df)
    tables = {
        "envelopes": documents.envelope_rows(parsed_df, NOW, "seq").collect(),
        "recipients": documents.recipient_rows(resolved_df, "seq")
        .orderBy("pos")
        .collect(),
        "rejects": documents.reject_rows(resolved_df, "seq").collect(),
    }
    return {
        case: {
            name: [row for row in rows if row.seq == seq]
            for name, rows in tables.items()
        }
        for seq, case in enumerate(CASES, 1)
    }


@pytest.mark.parametrize("case", CASES)
def test_failure_stage_determines_output_rows(outputs, case):
    (payload, stage), rows = CASES[case], outputs[case]
    rejects = [(row.stage, row.payload) for row in rows["rejects"]]
    assert rejects == ([(stage, to_json_text(payload))] if stage else [])
    assert len(rows["envelopes"]) == (0 if stage == "envelope" else 1)
    assert not (stage and rows["recipients"])


def test_envelope_values_are_stored_unchanged(outputs):
    (row,) = outputs["full"]["envelopes"]
    assert (row.status, row.subject) == (
        FULL_DOCUMENT["status"],
        FULL_DOCUMENT["emailSubject"],
    )
    assert (row.sender_name, row.sender_email, row.void_reason) == (
        "Ana",
        "ana@corp.example",
        "17",
    )
    assert (row.created_at, row.completed_at) == (None, datetime(2024, 3, 1, 11, 30))
    assert (row.hours_to_sign, row.synced_at) == (1.5, NOW)
    assert json.loads(row.raw_json) == FULL_DOCUMENT


def test_recipients_are_ordered_by_type(outputs):
    rows = outputs["full"]["recipients"]
    assert [
        (r.pos, r.recipient_id, r.name, r.routing_order, r.hours_to_sign) for r in rows
    ] == [
        (0, "signer", None, 0, -0.12),
        (1, "5", "true", 2, None),
        (2, None, None, -1, None),
        (3, "agent", None, 2, None),
    ]


@pytest.mark.parametrize("blank", ["absent", "null", "empty", "false"])
def test_blank_recipients_fall_back_to_lookup(outputs, blank):
    rows = outputs[f"{blank} recipients"]
    assert [row.recipient_id for row in rows["recipients"]] == ["looked up"]
    assert "looked up" not in rows["envelopes"][0].raw_json


@pytest.mark.parametrize("case", ["nobody", "only other arrays"])
def test_empty_or_unsupported_recipient_arrays_yield_no_rows(outputs, case):
    assert outputs[case]["recipients"] == []


def test_reject_includes_envelope_id_when_available(outputs):
    assert outputs["null sender"]["rejects"][0].envelope_id == "e"
    assert outputs["boolean id"]["rejects"][0].envelope_id == "?"
    assert "sender" in outputs["null sender"]["rejects"][0].reason
