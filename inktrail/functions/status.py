"""Status constants and predicates. Any string may be stored; only exact matches are recognized."""

from pyspark.sql import Column
from pyspark.sql import functions as F

PENDING_STATUSES = ("sent", "delivered")
TERMINAL_STATUSES = ("completed", "voided", "declined")
KNOWN_STATUSES = ("created", *PENDING_STATUSES, *TERMINAL_STATUSES)

# Maps each reporting outcome to the statuses it includes.
OUTCOME_STATUSES = {
    "completed": ("completed",),
    "voided": ("voided",),
    "declined": ("declined",),
    "pending": PENDING_STATUSES,
}


def has_status(*statuses: str, column: str = "status") -> Column:
    """Check whether `column` is in `statuses`. A null status returns false rather than null."""
    return F.coalesce(F.col(column).isin(*statuses), F.lit(False))


def outcome_flag(outcome: str) -> Column:
    """Return 1 for rows with the given outcome, otherwise 0."""
    return has_status(*OUTCOME_STATUSES[outcome]).cast("int")
