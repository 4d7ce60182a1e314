"""Plans that train models on the stored tables and return results with evaluation data."""

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

from inktrail.models import completion, forecast, segments, signing_time, topics
from inktrail.models.mixed import MixedModel
from inktrail.plans.dates import FORECAST_START, TRAIN_BEFORE
from inktrail.reports.workflow import count_reasons
from inktrail.schemas import ENVELOPES
from inktrail.session import materialize, new_scratch_path
from inktrail.sources.inputs import read_envelopes_and_recipients, read_table


def completion_model(
    spark: SparkSession,
    data_dir: str,
    train_before: datetime = TRAIN_BEFORE,
    output: str | None = None,
) -> DataFrame:
    """Train and save the completion model, then score holdout and pending envelopes."""
    examples = completion.completion_examples(
        *read_envelopes_and_recipients(spark, data_dir), train_before
    )
    examples = materialize(examples)
    model_path = output or new_scratch_path(spark, "completion_model")
    completion.fit_completion(examples).save(model_path)
    return completion.score_completion(MixedModel.load(spark, model_path), examples)


def signing_time_model(
    spark: SparkSession,
    data_dir: str,
    train_before: datetime = TRAIN_BEFORE,
    output: str | None = None,
) -> DataFrame:
    """Train and save the signing time model, then score holdout and pending requests."""
    examples = signing_time.signing_examples(
        *read_envelopes_and_recipients(spark, data_dir), train_before
    )
    examples = materialize(examples)
    model_path = output or new_scratch_path(spark, "signing_time_model")
    signing_time.fit_signing_time(examples).save(model_path)
    return signing_time.predict_signing_time(
        MixedModel.load(spark, model_path), examples
    )


def volume_forecast(
    spark: SparkSession, data_dir: str, first_day: date = FORECAST_START
) -> DataFrame:
    """Return forecast and actual daily envelope counts per sender over four weeks."""
    return forecast.forecast_volume(read_table(spark, data_dir, ENVELOPES), first_day)


def sender_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster senders by volume, outcomes and speed."""
    return segments.segment_senders(read_table(spark, data_dir, ENVELOPES))


def failure_reason_topics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group void and decline reasons into labelled topics."""
    reasons = count_reasons(*read_envelopes_and_recipients(spark, data_dir))
    return topics.summarize_topics(topics.assign_topics(reasons))
