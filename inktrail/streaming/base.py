"""Shared helpers for streaming jobs that read from a directory and write to a store.

A job writes each micro-batch in one transaction that also records the stream id and batch id.
If Spark replays a committed batch after a failure, the job skips it, so every batch is applied
exactly once. No job sets a watermark, because snapshots can arrive months late and must still
be processed.
"""

import json
from collections.abc import Callable
from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader, StreamingQuery

from inktrail.operators.parsing import repartition_small_input
from inktrail.schemas import Table
from inktrail.session import new_scratch_path
from inktrail.sources.files import Folder
from inktrail.sources.store import Store, Transaction


class ProgressMismatchError(RuntimeError):
    """A job's checkpoint does not match the progress committed with the store's tables."""


def stream_reader(
    spark: SparkSession, max_files: int | None = None
) -> DataStreamReader:
    """Return a stream reader limited to `max_files` files per micro-batch, if given."""
    return spark.readStream.options(
        **({"maxFilesPerTrigger": max_files} if max_files else {})
    )


def read_parquet_stream(
    spark: SparkSession, path: str, table: Table, max_files: int | None = None
) -> DataFrame:
    """Read the Parquet files that land in `path` as a stream."""
    return stream_reader(spark, max_files).schema(table.ddl).parquet(path)


def start_job(
    stream: DataFrame,
    store: Store,
    job_name: str,
    stage_batch: Callable[[Transaction, DataFrame], object],
    interval: str | None = None,
    output_mode: str = "append",
) -> StreamingQuery:
    """Pass each micro-batch to `stage_batch` and commit its writes, checkpointing in the store.

    With an `interval` such as "1 hour" the job runs until stopped; without one it processes the
    available data and exits. If the checkpoint is lost or out of sync with the tables, the job
    fails, since it could neither skip nor apply batches safely.
    """
    checkpoint_dir = f"{store.root}/progress/{job_name}"

    def commit_batch(batch_df: DataFrame, batch_id: int) -> None:
        txn = store.begin()
        stream_id = json.loads(
            Folder(store.spark, checkpoint_dir).read_text("metadata")
        )["id"]
        last = txn.marks.get(job_name, {"stream": stream_id, "batch": -1})
        if last["stream"] != stream_id or batch_id - last["batch"] not in (0, 1):
            raise ProgressMismatchError(
                f"{checkpoint_dir} does not continue batch {last['batch']} of stream {last['stream']};"
                " restore that folder, or start a new store from this one with import-files"
            )
        if batch_id == last["batch"]:
            # Stateful operators save their state only when the batch is computed.
            batch_df.write.format("noop").mode("append").save()
            return
        stage_batch(txn, batch_df)
        txn.marks[job_name] = {"stream": stream_id, "batch": batch_id}
        txn.commit()

    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    return (
        stream.writeStream.outputMode(output_mode)
        .option("checkpointLocation", checkpoint_dir)
        .foreachBatch(commit_batch)
        .trigger(**trigger)
        .start()
    )


def replay(
    df: DataFrame,
    table: Table,
    order_by: str,
    start_query: Callable[[DataFrame], StreamingQuery],
    num_batches: int = 3,
) -> None:
    """Replay `df` through a streaming job in consecutive `order_by` ranges of similar size.

    The job is restarted for each batch and stops after it, like a scheduled job that resumes
    from its checkpoint.
    """
    spark = df.sparkSession
    order_col = F.col(order_by)
    landing_dir = new_scratch_path(spark, "landing")
    quantiles = [i / num_batches for i in range(1, num_batches + 1)]
    boundaries = (
        df.agg(F.percentile_approx(order_col, quantiles, 1000)).first()[0] or []
    )
    for lower, upper in pairwise([None, *sorted(set(boundaries[:-1])), None]):
        batch_df = df if lower is None else df.where(order_col > lower)
        batch_df = batch_df if upper is None else batch_df.where(order_col <= upper)
        repartition_small_input(batch_df).write.mode("append").parquet(landing_dir)
        start_query(read_parquet_stream(spark, landing_dir, table)).awaitTermination()
