"""Normalization of user-entered text."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Chinese and Japanese have no spaces between words, so each character counts as one word.
UNSPACED_SCRIPTS = r"\p{IsHan}\p{IsHiragana}\p{IsKatakana}"
WORD_PATTERN = rf"[{UNSPACED_SCRIPTS}]|[\p{{L}}\p{{M}}\p{{N}}&&[^{UNSPACED_SCRIPTS}]]+"


def normalize_text(text: Column | str) -> Column:
    """Trim spaces and lowercase `text`, returning null if the result is empty."""
    trimmed = F.trim(text)
    return F.when(trimmed != "", F.lower(trimmed))


def normalize_prose(text: Column | str) -> Column:
    """Collapse runs of spaces, tabs and line breaks to one space, then apply `normalize_text`."""
    return normalize_text(F.regexp_replace(text, r"[ \t\r\n]+", " "))


def email_domain(address: Column) -> Column:
    """Extract the domain after the last @ of an email address, or null if there is none."""
    has_domain = address.contains("@") & ~address.endswith("@")
    return F.when(has_domain, F.substring_index(address, "@", -1))
