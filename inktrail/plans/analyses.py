"""Analyses of the stored tables that go beyond the dashboard."""

from datetime import date, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession

from inktrail.plans.dates import HISTORY_START, STORED_AS_OF
from inktrail.reports import estimates, networks, recipients, senders, trends, workflow
from inktrail.schemas import ENVELOPES, RECIPIENTS
from inktrail.sources.inputs import read_envelopes_and_recipients, read_table
from inktrail.sources.tables import write_table


def period_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up the KPIs by month, quarter, year and overall."""
    return trends.roll_up_periods(read_table(spark, data_dir, ENVELOPES))


def daily_open_backlog(
    spark: SparkSession,
    data_dir: str,
    first_day: date = HISTORY_START,
    last_day: date = STORED_AS_OF.date() - timedelta(days=1),
) -> DataFrame:
    """Compute the daily count and age of envelopes awaiting signature."""
    return trends.open_backlog(
        *read_envelopes_and_recipients(spark, data_dir), first_day, last_day
    )


def completion_survival(
    spark: SparkSession, data_dir: str, as_of: datetime = STORED_AS_OF
) -> DataFrame:
    """Compute the envelope completion rate by days elapsed for each send-month cohort."""
    return trends.completion_curves(
        *read_envelopes_and_recipients(spark, data_dir), as_of
    )


def signing_time_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact median and tail percentiles of signing time per month."""
    return trends.monthly_percentiles(read_table(spark, data_dir, ENVELOPES))


def top_senders_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten senders by volume for each month."""
    return senders.monthly_top_senders(read_table(spark, data_dir, ENVELOPES))


def sender_rolling_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each sender's rolling volume and flag daily spikes."""
    return senders.rolling_volume(read_table(spark, data_dir, ENVELOPES))


def department_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare departments by volume, completion and turnaround time."""
    return senders.department_scorecard(*read_envelopes_and_recipients(spark, data_dir))


def double_sends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find envelopes that were accidentally sent twice."""
    return senders.find_duplicate_sends(*read_envelopes_and_recipients(spark, data_dir))


def recipient_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a scorecard for each recipient."""
    return recipients.recipient_scorecard(read_table(spark, data_dir, RECIPIENTS))


def recipient_queue_depth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the requests a recipient already had open when each new request arrived."""
    return recipients.compute_queue_depths(
        *read_envelopes_and_recipients(spark, data_dir)
    )


def signing_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group each recipient's signatures into sessions."""
    return recipients.sessionize_signatures(read_table(spark, data_dir, RECIPIENTS))


def signing_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute funnel drop-off from envelope creation to completion for each template."""
    return workflow.funnel_by_template(*read_envelopes_and_recipients(spark, data_dir))


def working_hours_to_sign(
    spark: SparkSession, data_dir: str, as_of: datetime = STORED_AS_OF
) -> DataFrame:
    """Measure turnaround in business hours against an SLA of two business days."""
    return workflow.business_hours_turnaround(
        read_table(spark, data_dir, ENVELOPES), as_of
    )


def pending_blockers(
    spark: SparkSession, data_dir: str, as_of: datetime = STORED_AS_OF
) -> DataFrame:
    """List the recipients blocking each pending envelope, with wait times, for reminders."""
    return workflow.find_blocking_recipients(
        *read_envelopes_and_recipients(spark, data_dir), as_of
    )


def expiring_envelopes(
    spark: SparkSession, data_dir: str, as_of: datetime = STORED_AS_OF
) -> DataFrame:
    """Find pending envelopes that have expired or will expire within two weeks."""
    return workflow.find_expiring_envelopes(
        read_table(spark, data_dir, ENVELOPES), as_of, timedelta(days=14)
    )


def routing_step_latency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the latency of each routing step to identify bottlenecks."""
    return workflow.step_latencies(*read_envelopes_and_recipients(spark, data_dir))


def failure_reasons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank void and decline reasons."""
    return workflow.rank_reasons(*read_envelopes_and_recipients(spark, data_dir))


def co_signer_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pairs of recipients who regularly sign the same envelopes."""
    return networks.find_co_signers(read_table(spark, data_dir, RECIPIENTS))


def replacement_chains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each re-sent envelope traced back to the first attempt."""
    return networks.trace_replacements(read_table(spark, data_dir, ENVELOPES))


def recipient_identities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve email addresses that belong to the same person."""
    return networks.resolve_identities(read_table(spark, data_dir, RECIPIENTS))


def handoff_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank recipients by how much signing work is routed to them."""
    return networks.rank_handoffs(read_table(spark, data_dir, RECIPIENTS))


def approx_distinct_recipients(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write monthly address sketches and use them to estimate distinct recipient counts."""
    monthly_sketches = estimates.monthly_reach(read_table(spark, data_dir, RECIPIENTS))
    return estimates.estimate_distinct_addresses(
        write_table(monthly_sketches, "monthly_reach", output)
    )


def approx_signing_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and tail quantiles of recipient signing time, per role and overall."""
    return estimates.estimate_signing_quantiles(read_table(spark, data_dir, RECIPIENTS))


def approx_frequent_recipients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate which addresses receive a large share of all requests."""
    return estimates.estimate_frequent_addresses(
        read_table(spark, data_dir, RECIPIENTS)
    )
