"""Predict a recipient's time to sign, using features known when the request is sent."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from inktrail.functions.status import PENDING_STATUSES, has_status
from inktrail.functions.text import email_domain, normalize_text
from inktrail.functions.timestamps import time_literal
from inktrail.models.features import subject_words, template_family
from inktrail.models.mixed import NUMERIC, MixedModel, fit_mixed, terms
from inktrail.sync.backfill import with_raw_json_fields

FEATURES = (
    "domain",
    "role",
    "turn",
    "weekday",
    "hour",
    "hour_of_week",
    "sender",
    "template",
)


def signing_examples(
    envelopes: DataFrame, recipients: DataFrame, train_before: datetime
) -> DataFrame:
    """Build examples from signing requests, with a `split` and the `label` ln(1 + hours).

    The `person` column identifies the signer. Requests sent before `train_before` but signed
    after it are excluded: their outcome was unknown at the cutoff, and they predate the test
    period.
    """
    sent_at = F.col("sent_at")
    cutoff = time_literal(train_before)
    hours = F.when(
        F.isnotnull("signed_at") & (F.col("hours_to_sign") >= 0), F.col("hours_to_sign")
    )
    split = (
        F.when(F.isnull(hours), F.when(has_status(*PENDING_STATUSES), "pending"))
        .when(sent_at >= cutoff, "test")
        .when(F.col("signed_at") < cutoff, "train")
    )
    weekday = F.dayname(sent_at.cast("date"))
    hour = F.hour(sent_at).cast("string")
    requests = recipients.where(F.isnotnull(sent_at) & F.isnotnull(split)).select(
        "id",
        "envelope_id",
        split.alias("split"),
        hours.alias("actual_hours"),
        F.log1p(hours).alias("label"),
        normalize_text("email").alias("person"),
        email_domain(normalize_text("email")).alias("domain"),
        F.col("role_name").alias("role"),
        F.col("routing_order").cast("string").alias("turn"),
        weekday.alias("weekday"),
        hour.alias("hour"),
        F.concat(weekday, hour).alias("hour_of_week"),
    )
    envelope_features = with_raw_json_fields(envelopes, "template_id").select(
        "envelope_id",
        normalize_text("sender_email").alias("sender"),
        template_family().alias("template"),
        subject_words().alias("subject"),
    )
    return requests.join(envelope_features, "envelope_id", "left").select(
        "id", "split", "actual_hours", "label", "person", terms(FEATURES, "subject")
    )


def fit_signing_time(examples: DataFrame) -> MixedModel:
    """Fit a ridge regression on the training split."""
    return fit_mixed(examples.where(F.col("split") == "train"), NUMERIC)


def predict_signing_time(model: MixedModel, examples: DataFrame) -> DataFrame:
    """Return `predicted_hours` for test and pending requests, clipped at zero."""
    hours = F.expm1(F.greatest("score", F.lit(0.0)))
    scored = model.score(examples.where(F.col("split") != "train"), "id")
    return scored.select("id", "split", "actual_hours", hours.alias("predicted_hours"))
