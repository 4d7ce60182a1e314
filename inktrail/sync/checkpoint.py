"""The sync checkpoint: the high-water mark from which the next run requests changes."""

from datetime import datetime, timedelta, timezone

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

CHECKPOINT_KEY = "last_sync_at"
LOOKBACK_DAYS = 90


def utc_now() -> datetime:
    """Return the current UTC time as a naive datetime, matching stored timestamps."""
    return datetime.now(timezone.utc).replace(tzinfo=None)


def read_checkpoint(sync_state: DataFrame) -> datetime | None:
    """Return the stored checkpoint, or None before the first run.

    An unparsable value raises: treating it as a first run could silently skip older changes.
    """
    row = sync_state.where(F.col("key") == CHECKPOINT_KEY).orderBy("id").first()
    if row is None:
        return None
    try:
        return datetime.fromisoformat(row["value"]).replace(tzinfo=None)
    except (TypeError, ValueError) as error:
        raise ValueError(
            f"{CHECKPOINT_KEY} is not an ISO 8601 time: {row['value']!r}"
        ) from error


def get_resume_time(
    sync_state: DataFrame, now: datetime, lookback_days: int = LOOKBACK_DAYS
) -> datetime:
    """Return the checkpoint, or `lookback_days` before `now` if there is none."""
    return read_checkpoint(sync_state) or now - timedelta(days=lookback_days)


def with_checkpoint(sync_state: DataFrame, timestamp: datetime) -> DataFrame:
    """Return the state table with `timestamp` upserted as the checkpoint, other rows unchanged."""
    is_checkpoint = F.col("key") == CHECKPOINT_KEY
    value = F.lit(timestamp.isoformat())
    updated = sync_state.withColumn(
        "value", F.when(is_checkpoint, value).otherwise(F.col("value"))
    )
    inserted = (
        sync_state.agg(
            (F.coalesce(F.max("id"), F.lit(0)) + 1).alias("id"),
            F.count_if(is_checkpoint).alias("existing"),
        )
        .where(F.col("existing") == 0)
        .select("id", F.lit(CHECKPOINT_KEY).alias("key"), value.alias("value"))
    )
    return updated.unionByName(inserted)
