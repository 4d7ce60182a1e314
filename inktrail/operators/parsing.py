"""Parallel parsing of JSON string columns, evaluated once per row."""

from statistics import mean
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from inktrail.functions.json_values import Json
from inktrail.session import ALLOW_DUPLICATE_KEYS_SETTING
from inktrail.sources.files import Folder

_MIN_TASK_BYTES = 256 * 1024
_SPLIT_BYTES = 128 * 1024 * 1024
_FILE_SIZE_SAMPLE_COUNT = 8


def repartition_small_input(df: DataFrame) -> DataFrame:
    """Repartition input read from only a few files to parallelize expensive per-row work.

    A Parquet row group is read by a single task. Input with at least one file or one full split
    per core already has enough parallelism and is never shuffled here.
    """
    spark = df.sparkSession
    files = [] if df.isStreaming else df.inputFiles()
    num_cores = spark.sparkContext.defaultParallelism
    if not 0 < len(files) < num_cores:
        return df
    estimated_bytes = len(files) * mean(
        Folder(spark, unquote(file)).size() for file in files[:_FILE_SIZE_SAMPLE_COUNT]
    )
    num_partitions = min(num_cores, int(estimated_bytes / _MIN_TASK_BYTES))
    if num_partitions <= len(files) or estimated_bytes >= num_cores * _SPLIT_BYTES:
        return df
    return df.repartition(num_partitions)


def with_column_evaluated_once(df: DataFrame, name: str, value: Column) -> DataFrame:
    """Add an expensive column that is evaluated exactly once per row.

    Predicate pushdown inlines a column's expression into each filter. Generator output cannot be
    inlined, so filters on it stay above the generator. The array is projected as its own column
    because Spark's size estimates ignore generator output: otherwise, dropping the column later
    would make the estimate far too low and cause a large table to be broadcast.
    """
    return df.withColumn(name, F.array(value)).withColumn(name, F.explode_outer(name))


def parsed_column_name(column: str) -> str:
    """Return the name of the optional column holding the pre-parsed JSON value of `column`."""
    return f"{column}_value"


def parse_json(df: DataFrame, column: str) -> tuple[DataFrame, Json]:
    """Parse a string column once. Return `df` with a temporary column, and its JSON value.

    Malformed JSON is treated as a missing value. Spark's parser stops after the first value, so
    the text is parsed as the first of two array elements. The second is a checksum of the text,
    which trailing garbage cannot reproduce.

    For duplicate keys, the last value is used. Spark supports this only through a session setting
    read at execution time, so it is enabled here unless the session has already set it.
    """
    if parsed_column_name(column) in df.columns:
        return df, Json(parsed_column_name(column))
    conf = df.sparkSession.conf
    if conf.get(ALLOW_DUPLICATE_KEYS_SETTING, None) is None:
        conf.set(ALLOW_DUPLICATE_KEYS_SETTING, "true")
    temp_col = f"_{column}_json"
    checksum = f"xxhash64(`{column}`)"
    parsed = F.expr(f"try_parse_json(concat('[', `{column}`, ',', {checksum}, ']'))")
    is_valid = Json(temp_col, "$[1]").cast("bigint") == F.expr(checksum)
    df = with_column_evaluated_once(
        with_column_evaluated_once(repartition_small_input(df), temp_col, parsed),
        temp_col,
        F.when(is_valid, F.col(temp_col)),
    )
    return df, Json(temp_col, "$[0]")
