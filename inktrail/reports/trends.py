"""Time series reports: period rollups, daily backlog, completion curves and percentiles.

Standard windows run only after aggregating to one row per day, so the date range bounds their size.
"""

from datetime import date, datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from inktrail.functions.measures import headline_figures, summed_tallies
from inktrail.functions.timestamps import month_label, time_literal, whole_days_between
from inktrail.operators.ranks import exact_percentiles
from inktrail.reports.views import creation_month, aggregate_totals_by


def with_periods(monthly_df: DataFrame, *levels: str) -> DataFrame:
    """Explode each row into one row per `level`, with the `period` containing its `year_month`."""
    month = F.col("year_month")
    year = F.substring(month, 1, 4)
    quarter = F.ceil(F.substring(month, 6, 2).cast("int") / 3).cast("string")
    periods = {
        "month": month,
        "quarter": F.concat(year, F.lit("-Q"), quarter),
        "year": year,
        "all": F.lit("all"),
    }
    structs = (
        F.struct(F.lit(level).alias("level"), periods[level].alias("period"))
        for level in levels
    )
    return monthly_df.select("*", F.inline(F.array(*structs)))


def roll_up_periods(envelopes: DataFrame) -> DataFrame:
    """Roll up KPIs and distinct sender email counts by month, quarter, year and overall."""
    monthly_sender_totals = aggregate_totals_by(
        envelopes, creation_month(), "sender_email"
    )
    return (
        with_periods(monthly_sender_totals, "month", "quarter", "year", "all")
        .groupBy("level", "period")
        .agg(*summed_tallies(), F.count_distinct("sender_email").alias("senders"))
        .select("level", "period", *headline_figures(), "senders")
    )


def monthly_percentiles(envelopes: DataFrame) -> DataFrame:
    """Compute exact quartiles and tail percentiles of the time to sign per creation month."""
    return exact_percentiles(
        envelopes.select(creation_month(), "hours_to_sign"),
        ["year_month"],
        "hours_to_sign",
        min_hours=0,
        p25=0.25,
        p50=0.5,
        p75=0.75,
        p90=0.9,
        p99=0.99,
        max_hours=1,
    )


def _envelope_lifetimes(envelopes: DataFrame, recipients: DataFrame) -> DataFrame:
    """Return sent envelopes with `ended_at`, the earliest completion, void or decline, if any."""
    declines = (
        recipients.where(F.isnotnull("declined_at"))
        .groupBy("envelope_id")
        .agg(F.min("declined_at").alias("declined_at"))
    )
    ended_at = F.least("completed_at", "voided_at", "declined_at").alias("ended_at")
    sent = envelopes.where(F.isnotnull("sent_at"))
    return sent.join(declines, "envelope_id", "left").select(
        "sent_at", "completed_at", ended_at
    )


def open_backlog(
    envelopes: DataFrame, recipients: DataFrame, first_day: date, last_day: date
) -> DataFrame:
    """Compute daily opened, closed and backlog envelope counts, and the backlog's mean age.

    Each envelope becomes two events rather than one row per open day. Running sums over the
    events give the backlog and the sum of its opening day offsets, which determine the mean age.
    """
    num_days = (last_day - first_day).days + 1
    open_day = F.datediff(F.col("sent_at").cast("date"), F.lit(first_day))
    end_day = F.datediff(F.col("ended_at").cast("date"), F.lit(first_day))
    close_day = F.when(end_day < open_day, open_day).otherwise(end_day)
    events = F.array(
        F.struct(open_day.alias("day_no"), F.lit(1).alias("step")),
        F.struct(close_day.alias("day_no"), F.lit(-1).alias("step")),
    )
    day_no, delta = F.col("day_no"), F.col("step")
    date_spine = envelopes.sparkSession.range(num_days).select(
        F.lit(0).alias("opens"),
        F.col("id").cast("int").alias("day_no"),
        F.lit(0).alias("step"),
    )
    daily = (
        _envelope_lifetimes(envelopes, recipients)
        .select(open_day.alias("opens"), F.inline(events))
        .where(day_no < num_days)
        .unionByName(date_spine)
        .groupBy(F.greatest(day_no, F.lit(-1)).alias("day_no"))
        .agg(
            F.count_if(delta > 0).alias("opened"),
            F.count_if(delta < 0).alias("closed"),
            F.sum(delta * F.col("opens")).alias("opening_days"),
        )
    )
    cumulative_window = Window.orderBy(day_no)
    backlog = F.sum(F.col("opened") - F.col("closed")).over(cumulative_window)
    total_age = backlog * day_no - F.sum("opening_days").over(cumulative_window)
    return (
        daily.withColumns(
            {"backlog": backlog, "avg_age_days": F.try_divide(total_age, backlog)}
        )
        .where(day_no >= 0)
        .withColumn("day", F.date_add(F.lit(first_day), day_no))
        .select("day", "opened", "closed", "backlog", "avg_age_days")
    )


def completion_curves(
    envelopes: DataFrame, recipients: DataFrame, as_of: datetime
) -> DataFrame:
    """Estimate the open and completed shares by send-month cohort and age in days.

    Uses the Aalen-Johansen estimator. Voids and declines are competing risks, and envelopes
    still open at `as_of` are right-censored.
    """
    cutoff = time_literal(as_of)
    ended_at = F.col("ended_at")
    outcomes = ("completed", "failed", "censored")
    outcome = (
        F.when(F.isnull(ended_at) | (ended_at >= cutoff), "censored")
        .when(ended_at == F.col("completed_at"), "completed")
        .otherwise("failed")
    )
    counts = (
        _envelope_lifetimes(envelopes, recipients)
        .where(F.col("sent_at") < cutoff)
        .groupBy(
            month_label(F.col("sent_at")).alias("cohort"),
            whole_days_between(F.col("sent_at"), F.least(ended_at, cutoff)).alias(
                "days"
            ),
        )
        .agg(*(F.count_if(outcome == name).alias(name) for name in outcomes))
    )
    completed, failed, censored = map(F.col, outcomes)
    at_risk = F.col("at_risk")
    cohort_window = Window.partitionBy("cohort")
    asc_window = cohort_window.orderBy("days")
    desc_window = cohort_window.orderBy(F.desc("days"))
    previous_open_share = F.lag("open_share", default=1.0).over(asc_window)
    return (
        counts.withColumn(
            "at_risk", F.sum(completed + failed + censored).over(desc_window)
        )
        .withColumn(
            "open_share", F.product(1 - (completed + failed) / at_risk).over(asc_window)
        )
        .withColumn("gain", completed / at_risk * previous_open_share)
        .withColumn("completed_share", F.sum("gain").over(asc_window))
        .select("cohort", "days", "at_risk", *outcomes, "open_share", "completed_share")
    )
