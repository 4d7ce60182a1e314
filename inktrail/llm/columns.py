"""Text column expressions and helpers for isolating input columns from intermediate columns."""

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# ASCII whitespace characters used as word delimiters.
ASCII_WHITESPACE = " \t\n\v\f\r"


def text_or_empty(column_name: str = "text") -> Column:
    """Return a column as valid UTF-8, replacing null with an empty string."""
    return F.coalesce(F.make_valid_utf8(F.col(column_name).cast("string")), F.lit(""))


def lower_ascii(text: Column) -> Column:
    """Lowercase A to Z only, so results are independent of locale and Unicode version."""
    return F.translate(text, ascii_uppercase, ascii_lowercase)


def word_count(text: Column) -> Column:
    """Count the words delimited by `ASCII_WHITESPACE`."""
    return F.regexp_count(text, F.lit(f"[^{ASCII_WHITESPACE}]+")).cast("bigint")


def digest(value: Column) -> Column:
    """Return a 128-bit hash of a string or binary value, for use as a compact shuffle key."""
    return F.substring(F.unhex(F.sha2(value, 256)), 1, 16)


def named(**columns: Column) -> list[Column]:
    """Alias each column with its keyword argument name."""
    return [column.alias(name) for name, column in columns.items()]


def nest(df: DataFrame, **temp_columns: Column) -> DataFrame:
    """Nest all input columns in a `row` struct and add `temp_columns` without name collisions."""
    return df.select(F.struct("*").alias("row"), *named(**temp_columns))


def unnest(df: DataFrame, **result_columns: Column) -> DataFrame:
    """Undo `nest` and add `result_columns`, replacing any columns of the same name."""
    field_names = df.schema["row"].dataType.names
    input_columns = {
        name.lower(): F.col("row")[name].alias(name) for name in field_names
    }
    return df.select(
        *(input_columns | dict(zip(result_columns, named(**result_columns)))).values()
    )
