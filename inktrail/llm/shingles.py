"""Build word shingle sets and count the shingles exclusive to each document."""

import math
from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest, xxh3_128_digest

from inktrail.llm.batches import (
    from_byte_buffer,
    lengths_to_offsets,
    to_byte_buffer,
    split_words,
    iter_text_slices,
    text_udf,
)
from inktrail.llm.staging import shuffle_partitions

# Approximate amount of input text per bucket. Each bucket's shingles are counted in one call.
BUCKET_TEXT_BYTES = 2**23

_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_POSTINGS_SCHEMA = (
    "bucket long, prints binary, owners binary, repeats binary, sizes binary"
)
_SHARED_COUNTS_SCHEMA = "home long, shared binary, sizes binary"


def _extend_hashes(hashes: np.ndarray, word_hashes: np.ndarray) -> np.ndarray:
    """Extend each n-gram hash by one word."""
    mixed = (hashes ^ word_hashes) * _HASH_MULTIPLIER
    return mixed ^ (mixed >> np.uint64(32))


def _first_occurrence_mask(sorted_values: np.ndarray) -> np.ndarray:
    is_first = np.ones(len(sorted_values), bool)
    is_first[1:] = sorted_values[1:] != sorted_values[:-1]
    return is_first


def shingle_sets(texts: pa.Array, width: int) -> list[np.ndarray]:
    """Return the sorted, distinct hashes of each text's `width`-word shingles.

    A text with fewer than `width` words yields one shingle, or none if it has no words.
    """
    words = split_words(pc.ascii_lower(texts))
    vocab_bytes = words.vocabulary.cast(pa.large_binary()).to_numpy(
        zero_copy_only=False
    )
    word_hashes = np.fromiter(
        map(xxh3_64_intdigest, vocab_bytes), np.uint64, len(vocab_bytes)
    )[words.codes]
    ngram_hashes = [np.zeros(len(word_hashes) + 1, np.uint64)]
    for offset in range(width):
        ngram_hashes.append(_extend_hashes(ngram_hashes[-1][:-1], word_hashes[offset:]))
    hash_sets = []
    for start, stop in pairwise(words.offsets.tolist()):
        length = max(1, min(width, stop - start))
        hashes = np.sort(ngram_hashes[length][start : stop - length + 1].view(np.int64))
        hash_sets.append(hashes[_first_occurrence_mask(hashes)])
    return hash_sets


def shingle_set(text: Column, width: int) -> Column:
    """Return a non-null text's `shingles` and their 128-bit digest `content` (null if no shingles)."""

    def shingle_batch(texts: pa.Array) -> pa.StructArray:
        hash_sets = shingle_sets(texts, width)
        offsets = lengths_to_offsets([len(hashes) for hashes in hash_sets]).astype(
            np.int32
        )
        digests = [
            xxh3_128_digest(hashes) if len(hashes) else None for hashes in hash_sets
        ]
        shingles = pa.ListArray.from_arrays(offsets, np.concatenate(hash_sets))
        fields = {"shingles": shingles, "content": pa.array(digests, pa.binary())}
        return pa.record_batch(fields).to_struct_array()

    return text_udf(shingle_batch, "shingles array<bigint>, content binary")(text)


def _shingle_bucket(hashes: np.ndarray, n_buckets: int) -> np.ndarray:
    return ((hashes >> 32) % n_buckets).astype(np.min_scalar_type(n_buckets))


def _document_bucket(doc_ids: np.ndarray, n_buckets: int) -> np.ndarray:
    """Return the bucket in which each document's counts are aggregated."""
    return _shingle_bucket(
        _extend_hashes(doc_ids.view(np.uint64), _HASH_MULTIPLIER), n_buckets
    )


def _pack(
    buckets: np.ndarray, used_buckets: np.ndarray, **columns: np.ndarray
) -> dict[str, pa.Array]:
    """Serialize each of the `columns` into one binary value per bucket in `used_buckets`."""
    order = np.argsort(buckets, kind="stable")
    offsets = np.append(np.searchsorted(buckets[order], used_buckets), len(order))
    return {
        name: from_byte_buffer(
            values[order].ravel(), offsets * values[:1].nbytes, pa.binary()
        )
        for name, values in columns.items()
    }


def _unpack(column: pa.ChunkedArray, dtype: type = np.int64) -> np.ndarray:
    return to_byte_buffer(column.cast(pa.large_binary()).combine_chunks())[0].view(
        dtype
    )


def _build_postings(
    doc_ids: np.ndarray, hash_sets: list[np.ndarray], n_buckets: int
) -> pa.RecordBatch:
    """Hash-partition the shingles of a batch of documents into one packed row per bucket.

    Within a bucket, a 32-bit fingerprint identifies a shingle; a collision only makes two shingles
    appear shared. To avoid hot keys, a shingle shared within the batch is emitted once, in
    `repeats`. `sizes` carries each document's id, shingle set size and number of emitted postings
    to its document bucket.
    """
    sizes = [len(hashes) for hashes in hash_sets]
    hashes = np.concatenate(hash_sets)
    shingle_doc_ids = np.repeat(doc_ids, sizes)
    order = np.argsort(hashes)
    is_first = _first_occurrence_mask(hashes[order])
    is_last = np.roll(is_first, -1)
    is_unique = np.zeros(len(hashes), bool)
    repeated_indices = order[is_first & ~is_last]
    is_unique[order] = is_first & is_last
    n_emitted = np.diff(lengths_to_offsets(is_unique)[lengths_to_offsets(sizes)])

    buckets = _shingle_bucket(hashes, n_buckets)
    doc_buckets = _document_bucket(doc_ids, n_buckets)
    used_buckets = np.union1d(buckets, doc_buckets).astype(np.int64)
    fingerprints = hashes.astype(np.uint32)
    return pa.record_batch(
        {"bucket": used_buckets}
        | _pack(
            buckets[is_unique],
            used_buckets,
            prints=fingerprints[is_unique],
            owners=shingle_doc_ids[is_unique],
        )
        | _pack(
            buckets[repeated_indices],
            used_buckets,
            repeats=fingerprints[repeated_indices],
        )
        | _pack(
            doc_buckets,
            used_buckets,
            sizes=np.column_stack([doc_ids, sizes, n_emitted]),
        )
    )


def _count_shared_shingles(postings: pa.Table, n_buckets: int) -> pa.Table:
    """Count each document's shared shingles in one shingle bucket, keyed by document bucket."""
    doc_ids = _unpack(postings["owners"])
    sizes = _unpack(postings["sizes"]).reshape(-1, 3)
    fingerprints = np.concatenate(
        [_unpack(postings[name], np.uint32) for name in ("prints", "repeats")]
    )
    sorted_keys = np.sort(
        fingerprints.astype(np.int64) << 31 | np.arange(len(fingerprints))
    )
    is_first = _first_occurrence_mask(sorted_keys >> 31)
    shared_idx = sorted_keys[~(is_first & np.roll(is_first, -1))] & (2**31 - 1)
    counts = np.column_stack(
        np.unique(doc_ids[shared_idx[shared_idx < len(doc_ids)]], return_counts=True)
    )
    count_buckets = _document_bucket(counts[:, 0], n_buckets)
    size_buckets = _document_bucket(sizes[:, 0], n_buckets)
    used_buckets = np.union1d(count_buckets, size_buckets).astype(np.int64)
    packed = _pack(count_buckets, used_buckets, shared=counts) | _pack(
        size_buckets, used_buckets, sizes=sizes
    )
    return pa.table({"home": used_buckets} | packed)


def _aggregate_document_counts(replies: pa.Table) -> pa.Table:
    doc_ids, sizes, n_emitted = _unpack(replies["sizes"]).reshape(-1, 3).T
    shared_doc_ids, n_shared = _unpack(replies["shared"]).reshape(-1, 2).T
    counts = pa.table(
        {
            "id": np.append(doc_ids, shared_doc_ids),
            "private": np.append(n_emitted, -n_shared),
        }
    )
    padded_sizes = pa.concat_arrays(
        [pa.array(sizes), pa.nulls(len(shared_doc_ids), pa.int64())]
    )
    by_id = counts.append_column("size", padded_sizes).group_by("id", use_threads=False)
    totals = by_id.aggregate([("size", "count"), ("size", "max"), ("private", "sum")])
    return totals.rename_columns(["id", "rows", "size", "private"])


def count_exclusive_shingles(texts: DataFrame, width: int) -> DataFrame:
    """Return the number of `rows`, shingle set `size` and `private` shingle count for each `id`.

    Expects non-null `(id, text)` rows. `private` counts the shingles that occur in no other row,
    and never overestimates.
    """
    (text_bytes,) = texts.agg(F.sum(F.octet_length("text"))).first()
    min_buckets = math.ceil((text_bytes or 0) / BUCKET_TEXT_BYTES)
    n_buckets = max(min_buckets, shuffle_partitions(texts.sparkSession))

    def emit_postings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_slice, text_slice in iter_text_slices(batch["text"]):
                yield _build_postings(
                    batch["id"][row_slice].to_numpy(),
                    shingle_sets(text_slice, width),
                    n_buckets,
                )

    def count_shared(postings: pa.Table) -> pa.Table:
        return _count_shared_shingles(postings, n_buckets)

    partial_counts = (
        texts.mapInArrow(emit_postings, _POSTINGS_SCHEMA)
        .groupBy("bucket")
        .applyInArrow(count_shared, _SHARED_COUNTS_SCHEMA)
    )
    return partial_counts.groupBy("home").applyInArrow(
        _aggregate_document_counts, "id long, rows long, size long, private long"
    )
