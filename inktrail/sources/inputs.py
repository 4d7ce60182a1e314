"""Read tables by name from a store or from a directory of `<name>.parquet` datasets."""

from pyspark.sql import DataFrame, SparkSession

from inktrail.schemas import ENVELOPES, RECIPIENTS, SYNCED_TABLES, Table
from inktrail.sources.store import EARLIER_COMMITS, Snapshot, Store
from inktrail.sources.tables import read_parquet


def table_path(data_dir: str, table: Table) -> str:
    return f"{str(data_dir).rstrip('/')}/{table.name}.parquet"


def read_tables(spark: SparkSession, data_dir: str, *tables: Table) -> list[DataFrame]:
    """Read `tables` from `data_dir`. Tables in a store are all read from the same snapshot."""
    snapshot = Store(spark, str(data_dir)).snapshot()

    def read(table: Table) -> DataFrame:
        if snapshot.holds(table):
            return snapshot.read(table)
        return read_parquet(spark, table_path(data_dir, table), table)

    return [read(table) for table in tables]


def read_table(spark: SparkSession, data_dir: str, table: Table) -> DataFrame:
    """Read a single table from `data_dir`."""
    return read_tables(spark, data_dir, table)[0]


def read_envelopes_and_recipients(
    spark: SparkSession, data_dir: str
) -> list[DataFrame]:
    """Read the envelopes and recipients tables, in the argument order that reports expect."""
    return read_tables(spark, data_dir, ENVELOPES, RECIPIENTS)


def bootstrap_store(store: Store, data_dir: str) -> Snapshot:
    """Initialize an empty store from the three synced tables in `data_dir` without copying data."""
    source = Store(store.spark, str(data_dir)).snapshot()
    txn = store.begin_first()
    for table in SYNCED_TABLES:
        txn.adopt(
            table,
            source.folders(table) if source.version else table_path(data_dir, table),
        )
    txn.marks[EARLIER_COMMITS] = source.number
    return txn.commit()
