"""Predict the probability that an envelope is completed, using features known at send time."""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from inktrail.functions.status import PENDING_STATUSES, has_status
from inktrail.functions.text import email_domain, normalize_text
from inktrail.functions.timestamps import time_literal
from inktrail.models.features import subject_words, template_family
from inktrail.models.mixed import BINARY, MixedModel, fit_mixed, terms
from inktrail.sync.backfill import with_raw_json_fields

FEATURES = (
    "template",
    "department",
    "is_resend",
    "weekday",
    "first_role",
    "first_domain",
    "people",
    "steps",
)


def _log_bucket(count: Column) -> Column:
    """Bucket a count on a log scale, with two buckets per doubling and no upper bound."""
    return F.floor(2 * F.log2(count + 0.5))


def completion_examples(
    envelopes: DataFrame, recipients: DataFrame, train_before: datetime
) -> DataFrame:
    """Build examples from sent envelopes, with a `split` of train, test or pending.

    The `person` column identifies the sender.
    """
    first_recipient = F.min(F.struct("routing_order", "id", "role_name", "email"))
    recipient_features = recipients.groupBy("envelope_id").agg(
        _log_bucket(F.count("*")).alias("people"),
        _log_bucket(F.count_distinct("routing_order")).alias("steps"),
        first_recipient["role_name"].alias("first_role"),
        email_domain(normalize_text(first_recipient["email"])).alias("first_domain"),
    )
    label = F.when(has_status("completed"), 1).when(has_status("voided", "declined"), 0)
    split = (
        F.when(has_status(*PENDING_STATUSES), "pending")
        .when(F.col("sent_at") < time_literal(train_before), "train")
        .otherwise("test")
    )
    sent = envelopes.where(
        F.isnotnull("sent_at") & (F.isnotnull(label) | has_status(*PENDING_STATUSES))
    )
    return (
        with_raw_json_fields(sent, "template_id", "department", "replaces")
        .select(
            "envelope_id",
            split.alias("split"),
            label.alias("label"),
            normalize_text("sender_email").alias("person"),
            template_family().alias("template"),
            subject_words().alias("subject"),
            normalize_text("department").alias("department"),
            F.isnotnull("replaces").alias("is_resend"),
            F.dayname(F.col("sent_at").cast("date")).alias("weekday"),
        )
        .join(recipient_features, "envelope_id", "left")
        .select("envelope_id", "split", "label", "person", terms(FEATURES, "subject"))
    )


def fit_completion(examples: DataFrame) -> MixedModel:
    """Fit a logistic regression on the training split."""
    return fit_mixed(examples.where(F.col("split") == "train"), BINARY)


def score_completion(model: MixedModel, examples: DataFrame) -> DataFrame:
    """Predict `p_complete` for test and pending envelopes; 0.5 if there was no training data."""
    scored = model.score(examples.where(F.col("split") != "train"), "envelope_id")
    probability = BINARY.expected(F.col("score"))
    return scored.select(
        "envelope_id", "split", "label", probability.alias("p_complete")
    )
