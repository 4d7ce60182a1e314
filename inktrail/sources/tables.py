"""Plain Parquet tables, always read with an explicit schema."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession

from inktrail.schemas import Table
from inktrail.session import new_scratch_path


def read_parquet(spark: SparkSession, path: str, table: Table) -> DataFrame:
    """Read a Parquet file or directory with the schema of `table`."""
    return spark.read.schema(table.ddl).parquet(path)


def write_table(
    df: DataFrame, name: str, path: str | None = None, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Write `df` to `path`, which must not exist, and return the written rows.

    `path` defaults to a new directory, named after `name`, in the shared scratch directory.
    """
    spark = df.sparkSession
    path = path or new_scratch_path(spark, name)
    df.write.partitionBy(*partition_by).parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def single_row(spark: SparkSession, **columns: Column) -> DataFrame:
    """Return a single-row DataFrame of literals or scalar subqueries."""
    return spark.range(1, numPartitions=1).select(
        *(value.alias(name) for name, value in columns.items())
    )


def empty_table(spark: SparkSession, table: Table) -> DataFrame:
    """Return an empty DataFrame with the schema of `table`."""
    null_columns = (
        f"CAST(NULL AS {dtype}) AS `{name}`" for name, dtype in table.types.items()
    )
    return spark.range(1).selectExpr(*null_columns).limit(0)
