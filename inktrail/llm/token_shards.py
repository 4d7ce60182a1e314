"""Store a tokenized corpus as wavelet-matrix shards that support decoding, counting and search.

    <path>/shards/   one zstd Parquet file per shard: its documents, alphabet and bit planes
    <path>/ranges/   the global token offset of each document id range

Files are written through Spark's output committer, so task retries leave no duplicates. `ranges`
is written last and is required to read the corpus.
"""

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from inktrail.llm.batches import from_byte_buffer, lengths_to_offsets, iter_text_slices
from inktrail.llm.columns import text_or_empty
from inktrail.llm.tokens import ID_TYPE, text_encoder
from inktrail.llm.wavelet import WaveletMatrix

_SHARD_SCHEMA = (
    "start bigint, n_tokens bigint, doc_ids array<bigint>, doc_tokens array<bigint>,"
    " alphabet binary, planes array<binary>"
)
_RANGES_SCHEMA = "range int, range_start bigint"


class Shard(NamedTuple):
    """An in-memory shard. Document `i` spans token positions `[offsets[i], offsets[i + 1])`."""

    start: int
    doc_ids: pa.Array
    offsets: np.ndarray
    tokens: WaveletMatrix


def _shard_row(
    start: int, documents: list[tuple[int | None, np.ndarray]]
) -> pa.RecordBatch:
    doc_ids, token_ids = zip(*documents)
    matrix = WaveletMatrix.build(np.concatenate(token_ids))
    return pa.record_batch(
        {
            "start": [start],
            "n_tokens": [matrix.length],
            "doc_ids": pa.array([doc_ids], pa.list_(pa.int64())),
            "doc_tokens": [list(map(len, token_ids))],
            "alphabet": [matrix.alphabet.tobytes()],
            "planes": pa.array(
                [[plane.packed for plane in matrix.planes]], pa.list_(pa.binary())
            ),
        }
    )


def _load_shard(row: dict) -> Shard:
    matrix = WaveletMatrix(
        np.frombuffer(row["alphabet"], ID_TYPE), row["planes"], row["n_tokens"]
    )
    doc_ids = pa.array(row["doc_ids"], pa.int64())
    return Shard(row["start"], doc_ids, lengths_to_offsets(row["doc_tokens"]), matrix)


def _map_shards(
    shards: DataFrame, func: Callable[[Shard], dict], schema: str
) -> DataFrame:
    def map_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_struct_array():
                yield pa.record_batch(func(_load_shard(row.as_py())))

    return shards.mapInArrow(map_batches, schema)


@dataclass(frozen=True)
class TokenShards:
    """Reader for a corpus written to `path` by `write_token_shards`. Positions are global."""

    spark: SparkSession
    path: str

    def shard_rows(self) -> DataFrame:
        """Read the raw shard rows, where `start` is relative to the shard's `range`."""
        return self.spark.read.schema(f"{_SHARD_SCHEMA}, range int").parquet(
            f"{self.path}/shards"
        )

    def documents(self) -> DataFrame:
        """Return each `doc_id` with its `start`, `n_tokens` and `ids` (little-endian uint32)."""

        def decode_documents(shard: Shard) -> dict:
            byte_offsets = shard.offsets * ID_TYPE.itemsize
            return {
                "doc_id": shard.doc_ids,
                "start": shard.start + shard.offsets[:-1],
                "n_tokens": np.diff(shard.offsets),
                "ids": from_byte_buffer(
                    shard.tokens.decode(), byte_offsets, pa.binary()
                ),
            }

        schema = "doc_id bigint, start bigint, n_tokens bigint, ids binary"
        return _map_shards(self._placed(), decode_documents, schema)

    def tokens_between(self, start: int, stop: int) -> DataFrame:
        """Return the `token` at each `position` in `[start, stop)`."""

        def read_tokens(shard: Shard) -> dict:
            bounds = np.array([start, stop]) - shard.start
            positions = np.arange(*bounds.clip(0, shard.tokens.length))
            tokens = shard.tokens.access(positions).astype(np.int64)
            return {"position": shard.start + positions, "token": tokens}

        return _map_shards(
            self._holding(start, stop), read_tokens, "position bigint, token bigint"
        )

    def count(self, tokens: Sequence[int]) -> DataFrame:
        """Count the `occurrences` of each `token`. An empty corpus yields no rows."""
        unique_tokens = np.unique(np.array(tokens, np.int64))

        def count_tokens(shard: Shard) -> dict:
            counts = [
                shard.tokens.rank(token, shard.offsets[-1:])[0]
                for token in unique_tokens
            ]
            return {"token": unique_tokens, "occurrences": np.array(counts, np.int64)}

        shard_counts = _map_shards(
            self._placed(), count_tokens, "token bigint, occurrences bigint"
        )
        return shard_counts.groupBy("token").agg(
            F.sum("occurrences").alias("occurrences")
        )

    def find(self, token: int) -> DataFrame:
        """Return the `position`, `doc_id` and document `offset` of each occurrence of `token`."""

        def locate(shard: Shard) -> dict:
            positions = shard.tokens.locate(token)
            doc_indices = np.searchsorted(shard.offsets, positions, "right") - 1
            return {
                "position": shard.start + positions,
                "doc_id": shard.doc_ids.take(doc_indices),
                "offset": positions - shard.offsets[doc_indices],
            }

        return _map_shards(
            self._placed(), locate, "position bigint, doc_id bigint, offset bigint"
        )

    def _holding(self, start: int, stop: int) -> DataFrame:
        """Return shards overlapping `[start, stop)`, using predicate pushdown to skip the rest."""
        range_id, offset = F.col("range"), F.col("start")
        overlapping = self._placed().where(
            (offset < stop) & (offset + F.col("n_tokens") > start)
        )
        shard_key = F.struct(range_id, (offset - F.col("range_start")).alias("start"))
        first, last = overlapping.agg(F.min(shard_key), F.max(shard_key)).first()
        if first is None:
            return overlapping.limit(0)
        lower_bound = (range_id > first.range) | (
            (range_id == first.range) & (offset >= first.start)
        )
        upper_bound = (range_id < last.range) | (
            (range_id == last.range) & (offset <= last.start)
        )
        return self._placed(lower_bound & upper_bound)

    def _placed(self, predicate: Column | str = "true") -> DataFrame:
        """Return shards matching `predicate`, with `start` converted to a global position.

        The ranges table has one row per writer shuffle partition, so it is safe to broadcast.
        """
        ranges = self.spark.read.schema(_RANGES_SCHEMA).parquet(f"{self.path}/ranges")
        shards = self.shard_rows().where(predicate).join(F.broadcast(ranges), "range")
        return shards.withColumn("start", F.col("range_start") + F.col("start"))


def write_token_shards(
    docs: DataFrame,
    path: str,
    tokenizer_path: str,
    end_id: int,
    shard_tokens: int = 2**22,
) -> TokenShards:
    """Tokenize `(doc_id, text)` rows and write them to a new directory in ascending id order.

    Each document ends with `end_id`; null or empty text yields only `end_id`. A shard contains
    whole documents and is flushed once it reaches `shard_tokens` tokens. Null ids sort first,
    and rows with duplicate ids are all written, ordered by text. Other columns are ignored.
    Empty input produces an empty corpus.
    """
    spark = docs.sparkSession
    encode = text_encoder(spark, tokenizer_path, end_id)

    def build_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        start, end, buffered_docs = 0, 0, []
        for batch in batches:
            for rows, texts in iter_text_slices(batch["text"]):
                ids, offsets = encode(texts)
                for document in zip(
                    batch["doc_id"][rows].to_pylist(), np.split(ids, offsets[1:])
                ):
                    buffered_docs.append(document)
                    end += len(document[1])
                    if end - start >= shard_tokens:
                        yield _shard_row(start, buffered_docs)
                        start, buffered_docs = end, []
        if buffered_docs:
            yield _shard_row(start, buffered_docs)

    texts = docs.select(F.col("doc_id").cast("bigint"), text_or_empty()).toDF(
        "doc_id", "text"
    )
    ordered = texts.repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
    shards = ordered.mapInArrow(build_shards, _SHARD_SCHEMA).withColumn(
        "range", F.spark_partition_id()
    )
    shards.write.option("maxRecordsPerFile", 1).parquet(
        f"{path}/shards", compression="zstd"
    )

    corpus = TokenShards(spark, path)
    sizes = corpus.shard_rows().groupBy("range").agg(F.sum("n_tokens").alias("size"))
    range_start = F.sum("size").over(Window.orderBy("range")) - F.col("size")
    sizes.select("range", range_start.alias("range_start")).write.parquet(
        f"{path}/ranges"
    )
    return corpus
