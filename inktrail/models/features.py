"""Envelope features shared by both supervised models."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from inktrail.functions.text import WORD_PATTERN


def template_family() -> Column:
    """Strip the trailing revision number from `template_id`."""
    return F.regexp_replace("template_id", r"[-_.]v?\d+$", "")


def subject_words() -> Column:
    """Tokenize the full subject into distinct lowercase words."""
    return F.array_distinct(
        F.regexp_extract_all(F.lower("subject"), F.lit(WORD_PATTERN), 0)
    )
