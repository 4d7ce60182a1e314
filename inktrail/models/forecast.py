"""Forecast daily envelope volume per sender.

Most senders have too little data for their own model, so the forecast is top-down: the recent
total volume for each weekday, multiplied by the sender's share of recent volume.
"""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from inktrail.reports.senders import daily_counts
from inktrail.session import materialize

# Decay half-lives in days. Shares are estimated from fewer rows, so they need a longer half-life.
VOLUME_HALF_LIFE = 42
SHARE_HALF_LIFE = 120


def forecast_volume(envelopes: DataFrame, first_day: date, days: int = 28) -> DataFrame:
    """Return daily `forecast` and `actual` volume per known sender for `days` days.

    The forecast starts on `first_day` and uses only the history before that date.
    """
    counts = materialize(daily_counts(envelopes))
    start = F.lit(first_day)
    created = F.col("created")
    history = counts.where(F.col("day") < start).withColumn(
        "age", F.datediff(start, "day")
    )

    # Weekly exponential smoothing. Zero-volume days have no row, so sum the weights in closed form.
    decay = 0.5 ** (7 / VOLUME_HALF_LIFE)
    weeks_ago = F.floor((F.col("age") - 1) / 7)
    weight_sum = (1 - F.pow(decay, F.greatest(F.max("age") / 7, F.lit(1)))) / (
        1 - decay
    )
    weighted_count = created * F.pow(decay, weeks_ago)
    weekday_volumes = (
        F.sum(F.when(F.weekday("day") == weekday, weighted_count).otherwise(0))
        / weight_sum
        for weekday in range(7)
    )
    activity = F.sum(created * F.pow(0.5, F.col("age") / SHARE_HALF_LIFE)).alias(
        "activity"
    )
    overall = history.agg(
        F.struct(F.array(*weekday_volumes).alias("volumes"), activity)
    ).scalar()

    share = F.coalesce(F.try_divide("activity", "overall.activity"), F.lit(0.0))
    horizon = F.explode(F.sequence(start, F.date_add(start, days - 1)))
    return (
        history.groupBy("sender")
        .agg(activity)
        .withColumns({"overall": overall})
        .withColumn("day", horizon)
        .withColumn("forecast", share * F.get("overall.volumes", F.weekday("day")))
        .join(counts.where(F.col("day") >= start), ["sender", "day"], "left")
        .select(
            "sender", "day", F.coalesce(created, F.lit(0)).alias("actual"), "forecast"
        )
    )
