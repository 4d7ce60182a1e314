"""Parse envelope JSON documents into typed rows and validation results.

Documents are validated in two stages. A document that fails the *envelope* stage produces no
rows. One that fails the *recipients* stage produces its envelope row but no recipient rows.
Invalid documents never raise, so one bad record cannot fail a batch.

Extracting JSON values dominates the cost of a sync, so each value is extracted once into an
intermediate column that feeds both the validation checks and the output columns.
"""

from collections.abc import Sequence
from datetime import datetime
from functools import cache, reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from inktrail.functions.json_values import Json
from inktrail.functions.timestamps import (
    hours_to_sign,
    iso_micros,
    iso_seconds,
    parse_time,
    time_literal,
)
from inktrail.operators.parsing import (
    parse_json,
    parsed_column_name,
    with_column_evaluated_once,
)
from inktrail.schemas import ENVELOPES, RECIPIENTS
from inktrail.session import materialize

# Mappings from table columns to their source keys in the service's JSON documents.
ENVELOPE_TEXT_FIELDS = {
    "status": "status",
    "subject": "emailSubject",
    "sender_name": "sender.userName",
    "sender_email": "sender.email",
    "void_reason": "voidedReason",
}
ENVELOPE_TIME_FIELDS = {
    "created_at": "createdDateTime",
    "sent_at": "sentDateTime",
    "delivered_at": "deliveredDateTime",
    "completed_at": "completedDateTime",
    "voided_at": "voidedDateTime",
}
RECIPIENT_TEXT_FIELDS = {
    "recipient_id": "recipientId",
    "name": "name",
    "email": "email",
    "role_name": "roleName",
    "status": "status",
    "decline_reason": "declinedReason",
}
RECIPIENT_TIME_FIELDS = {
    "sent_at": "sentDateTime",
    "delivered_at": "deliveredDateTime",
    "signed_at": "signedDateTime",
    "declined_at": "declinedDateTime",
}
ROUTING_ORDER = "routingOrder"

# The arrays ingested from a recipients document, in the order they are applied.
RECIPIENT_KINDS = ("signers", "carbonCopies", "certifiedDeliveries", "agents")

_ENVELOPE_COLUMNS = (
    "envelope_id",
    *ENVELOPE_TEXT_FIELDS,
    *ENVELOPE_TIME_FIELDS,
    "envelope_fault",
)
_VERDICT_COLUMNS = ("envelope_id", "envelope_fault", "needs_lookup", "recipients_fault")


def _first_error(checks: dict[str, Column]) -> Column:
    """Return the message of the first error condition that is true, or null."""
    return F.coalesce(*(F.when(failed, reason) for reason, failed in checks.items()))


@cache
def _envelope_parse_steps(document: Json) -> dict[str, Column]:
    raw_id = document["envelopeId"]
    sender = document["sender"]
    times = F.col("_times")
    checks = {
        "the payload is not a JSON object": ~document.is_object(),
        "envelopeId is neither text nor a number": F.isnull("envelope_id"),
        "sender is not an object": ~sender.is_object() & sender.is_present(),
    }
    for key in ENVELOPE_TIME_FIELDS.values():
        checks[f"{key} is not text"] = F.isnull(times[key]) & ~document[key].is_blank()
    numeric_id = F.when(raw_id.is_number(), raw_id.text())
    return {
        "envelope_id": F.coalesce(raw_id.string(), numeric_id),
        "_times": F.struct(
            *(
                document[key].string().alias(key)
                for key in ENVELOPE_TIME_FIELDS.values()
            )
        ),
        "envelope_fault": _first_error(checks),
    }


@cache
def _envelope_columns(document: Json) -> dict[str, Column]:
    return {
        **{name: document[key].text() for name, key in ENVELOPE_TEXT_FIELDS.items()},
        **{
            name: parse_time(F.col("_times")[key])
            for name, key in ENVELOPE_TIME_FIELDS.items()
        },
    }


def _parse_envelopes(deliveries: DataFrame) -> tuple[DataFrame, Json]:
    """Add `_ENVELOPE_COLUMNS` and intermediate columns, and also return the parsed payload."""
    df, document = parse_json(deliveries, "payload")
    for name, expr in _envelope_parse_steps(document).items():
        df = with_column_evaluated_once(df, name, expr)
    return df.withColumns(_envelope_columns(document)), document


def extract_recipients(
    recipients: Json, keys: Sequence[str], data_type: str = "string"
) -> Column:
    """Concatenate the `RECIPIENT_KINDS` arrays as structs of `keys`; non-objects become null."""
    fields = ",".join(f"{key}:{data_type}" for key in keys)
    arrays = (
        recipients[name].cast(f"array<struct<{fields}>>") for name in RECIPIENT_KINDS
    )
    return F.concat(*(F.coalesce(array, F.array()) for array in arrays))


def _passes_fast_validation(texts: Column) -> Column:
    """Check if a recipient's string values prove it valid, so JSON type checks can be skipped.

    Only a JSON string can end in Z, and an integer is valid as either a number or a string.
    """
    order = texts[ROUTING_ORDER]
    time_checks = (
        F.isnull(texts[key]) | texts[key].endswith("Z")
        for key in RECIPIENT_TIME_FIELDS.values()
    )
    return reduce(and_, time_checks, order.try_cast("int").cast("string") == order)


def _recipient_error(values: Column) -> Column:
    checks = {"a recipient is not an object": F.isnull(values)}
    for key in RECIPIENT_TIME_FIELDS.values():
        timestamp = Json(values[key])
        checks[f"a recipient's {key} is not text"] = (
            ~timestamp.is_string() & ~timestamp.is_blank()
        )
    order = values[ROUTING_ORDER]
    cast_failed = F.isnull(Json(order).number().try_cast("int"))
    checks["a routingOrder is not an integer"] = F.isnotnull(order) & cast_failed
    return _first_error(checks)


@cache
def _recipients_parse_steps(recipients: Json) -> dict[str, Column]:
    checks = {"the recipients are unavailable or not an object": F.isnull("recipients")}
    for name in RECIPIENT_KINDS:
        array = recipients[name]
        checks[f"{name} is not an array"] = (
            F.isnull(array.length()) & array.is_present()
        )
    checked_keys = [ROUTING_ORDER, *RECIPIENT_TIME_FIELDS.values()]
    errors = F.transform(
        extract_recipients(recipients, checked_keys, "variant"), _recipient_error
    )
    is_known_valid = F.forall("recipients", _passes_fast_validation)
    elements = extract_recipients(
        recipients, [*RECIPIENT_TEXT_FIELDS.values(), *checked_keys]
    )
    return {
        "recipients": F.when(recipients.is_object(), elements),
        "recipients_fault": F.coalesce(
            _first_error(checks),
            F.when(is_known_valid, None).otherwise(F.array_min(errors)),
        ),
    }


def _parse_recipients(df: DataFrame, recipients: Json) -> DataFrame:
    """Add `recipients`, an array of structs with string fields, and `recipients_fault`."""
    for name, expr in _recipients_parse_steps(recipients).items():
        df = df.withColumn(name, expr)
    return df


def accepted_envelopes(deliveries: DataFrame) -> DataFrame:
    """Return rows whose `payload` passes the envelope stage, with the typed envelope columns."""
    df, _ = _parse_envelopes(deliveries)
    return df.where(F.isnull("envelope_fault")).select(
        *deliveries.columns, *_ENVELOPE_COLUMNS
    )


def parse_documents(deliveries: DataFrame) -> DataFrame:
    """Parse each `payload` once for both validation stages, without dropping any rows.

    Adds the typed envelope columns, `envelope_fault`, the embedded `recipients` with their
    `recipients_fault`, and `needs_lookup` to flag accepted documents with no embedded recipients.
    """
    df, document = _parse_envelopes(deliveries)
    embedded = document["recipients"]
    needs_lookup = (
        F.isnull("envelope_fault") & ~embedded.has_members() & embedded.is_blank()
    )
    return _parse_recipients(df, embedded).select(
        *(
            column
            for column in deliveries.columns
            if column != parsed_column_name("payload")
        ),
        *_ENVELOPE_COLUMNS,
        "recipients",
        "recipients_fault",
        needs_lookup.alias("needs_lookup"),
    )


def with_requested_ids(parsed: DataFrame) -> DataFrame:
    """Key parsed responses by `requested_id`, flagging failed requests and mismatched ids."""
    error = F.coalesce(
        F.when(F.isnull("payload"), "the request for the envelope failed"),
        "envelope_fault",
        F.when(
            F.col("envelope_id") != F.col("requested_id"),
            "the answer is another envelope",
        ),
    )
    is_response = F.isnotnull("requested_id")
    return parsed.withColumns(
        {
            "envelope_id": F.coalesce("requested_id", "envelope_id"),
            "envelope_fault": F.when(is_response, error).otherwise(
                F.col("envelope_fault")
            ),
            "needs_lookup": F.col("needs_lookup") & F.isnull(error),
        }
    )


def _look_up_recipients(unresolved: DataFrame, recipient_docs: DataFrame) -> DataFrame:
    """Return the usable lookup responses for the `unresolved` envelopes, parsing each only once.

    Checkpointing them also lets adaptive query execution split the skewed join caused by a
    repeatedly redelivered envelope.
    """
    matched_docs = recipient_docs.join(
        unresolved.select("envelope_id").distinct(), "envelope_id", "semi"
    )
    df, recipients = parse_json(matched_docs, "recipients")
    responses = _parse_recipients(df.where(recipients.is_object()), recipients)
    return materialize(
        responses.select(
            "envelope_id", "recipients", "recipients_fault", F.lit(True).alias("found")
        )
    )


def resolve_recipients(parsed: DataFrame, recipient_docs: DataFrame) -> DataFrame:
    """Look up missing recipients in `recipient_docs` and add the validation result.

    Only rows that need a lookup are joined, so `parsed` is read more than once and should be
    written or checkpointed. Adds `source` (embedded, lookup or unavailable), and the failure
    `stage` and `reason`, which are both null for a valid document.
    """
    unresolved = parsed.where("needs_lookup").drop("recipients", "recipients_fault")
    found = F.col("found")
    looked_up = unresolved.join(
        _look_up_recipients(unresolved, recipient_docs), "envelope_id", "left"
    ).withColumns(
        {
            "source": F.when(found, "lookup").otherwise("unavailable"),
            "recipients_fault": F.when(found, F.col("recipients_fault")).otherwise(
                "the recipients are not embedded and their lookup failed"
            ),
        }
    )
    embedded = parsed.where(~F.col("needs_lookup")).withColumn(
        "source", F.lit("embedded")
    )
    failed_stage = _first_error(
        {
            "envelope": F.isnotnull("envelope_fault"),
            "recipients": F.isnotnull("recipients_fault"),
        }
    )
    return embedded.unionByName(looked_up.select(embedded.columns)).withColumns(
        {
            "stage": failed_stage,
            "reason": F.coalesce("envelope_fault", "recipients_fault"),
        }
    )


def validate_documents(
    deliveries: DataFrame, recipient_docs: DataFrame, *extra_cols: str
) -> DataFrame:
    """Validate each delivery, returning its `seq`, `envelope_id`, `source`, `stage` and `reason`.

    `extra_cols` names additional columns to return from the deliveries or `parse_documents`.
    Unused columns are neither computed nor checkpointed.
    """
    parsed = materialize(
        parse_documents(deliveries).select("seq", *_VERDICT_COLUMNS, *extra_cols)
    )
    validated = resolve_recipients(parsed, recipient_docs)
    return validated.select(
        "seq", "envelope_id", "source", "stage", "reason", *extra_cols
    )


def envelope_rows(parsed: DataFrame, now: datetime, *extra_cols: str) -> DataFrame:
    """Build an envelopes table row, without `id`, for each document passing the envelope stage."""
    derived_cols = {
        "hours_to_sign": hours_to_sign(F.col("sent_at"), F.col("completed_at")),
        "raw_json": F.col("payload"),
        "synced_at": time_literal(now),
    }
    accepted = parsed.where(F.isnull("envelope_fault"))
    return accepted.withColumns(derived_cols).select(
        *extra_cols, *ENVELOPES.columns_except("id")
    )


@cache
def _recipient_columns(element: str) -> dict[str, Column]:
    recipient = F.col(element)
    return {
        **{name: recipient[key] for name, key in RECIPIENT_TEXT_FIELDS.items()},
        **{
            name: parse_time(recipient[key])
            for name, key in RECIPIENT_TIME_FIELDS.items()
        },
        "routing_order": F.coalesce(
            recipient[ROUTING_ORDER].cast("double").cast("int"), F.lit(0)
        ),
    }


def recipient_rows(validated: DataFrame, *extra_cols: str) -> DataFrame:
    """Build a recipients table row, without `id`, for each recipient of each valid document.

    `pos` is the recipient's index in its document, counted across the `RECIPIENT_KINDS` arrays.
    """
    exploded = validated.where(F.isnull("stage")).select(
        *extra_cols, "envelope_id", F.posexplode("recipients").alias("pos", "element")
    )
    return (
        exploded.withColumns(_recipient_columns("element"))
        .withColumn(
            "hours_to_sign", hours_to_sign(F.col("sent_at"), F.col("signed_at"))
        )
        .select(*extra_cols, "pos", *RECIPIENTS.columns_except("id"))
    )


def reject_rows(validated: DataFrame, *extra_cols: str) -> DataFrame:
    """Return the rejected documents with their original payload so they can be replayed."""
    envelope_id = F.coalesce("envelope_id", F.lit("?")).alias("envelope_id")
    failed = validated.where(F.isnotnull("stage"))
    return failed.select(*extra_cols, envelope_id, "stage", "reason", "payload")


def find_rejects(deliveries: DataFrame, recipient_docs: DataFrame) -> DataFrame:
    """Return invalid deliveries. Valid rows that need no lookup are filtered out at the scan."""
    parsed = parse_documents(deliveries).select("seq", *_VERDICT_COLUMNS, "payload")
    may_fail = F.col("needs_lookup") | F.isnotnull(
        F.coalesce("envelope_fault", "recipients_fault")
    )
    candidates = materialize(
        with_column_evaluated_once(parsed, "may_fail", may_fail).where("may_fail")
    )
    return reject_rows(resolve_recipients(candidates, recipient_docs), "seq")


def recipient_sources(deliveries: DataFrame, recipient_docs: DataFrame) -> DataFrame:
    """Return the recipient source and recipient count for each accepted document."""
    validated = validate_documents(deliveries, recipient_docs, "recipients")
    return validated.where(~F.col("stage").eqNullSafe("envelope")).select(
        "seq",
        "envelope_id",
        "source",
        F.array_size("recipients").alias("recipient_count"),
    )


def time_fields(deliveries: DataFrame) -> DataFrame:
    """Return each envelope timestamp string with its parsed value in two ISO 8601 formats."""
    df, document = parse_json(deliveries, "payload")
    fields = [
        F.struct(F.lit(key).alias("field"), document[key].string().alias("raw_text"))
        for key in ENVELOPE_TIME_FIELDS.values()
    ]
    parsed = F.col("parsed")
    return (
        df.select("seq", F.inline(F.array(*fields)))
        .where(F.isnotnull("raw_text"))
        .withColumn("parsed", parse_time(F.col("raw_text")))
        .withColumns(
            {"iso_seconds": iso_seconds(parsed), "iso_micros": iso_micros(parsed)}
        )
    )
