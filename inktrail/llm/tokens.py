"""Encode texts as token ids using a tokenizer file from the `tokenizers` library.

Most words in a corpus repeat, so texts are split into chunks at boundaries no token can span.
Each worker caches recent chunks and only runs the tokenizer on cache misses.
"""

import os
from collections.abc import Callable
from string import ascii_letters

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from inktrail.llm.batches import from_byte_buffer, lengths_to_offsets, to_byte_buffer

# Token ids are serialized with this dtype.
ID_TYPE = np.dtype("<u4")
# Each worker has 2**CACHE_BITS cache slots of 64 bytes. Long chunks rarely repeat and are skipped.
CACHE_BITS = 20
_CHUNK_BYTES, _CHUNK_IDS = 24, 10
# Odd multipliers for hashing a chunk to its cache slot.
_HASH_MULTIPLIERS = np.array(
    [0x9E3779B97F4A7C15, 0xBF58476D1CE4E5B9, 0x94D049BB133111EB], np.uint64
)

# The last two UTF-8 bytes of each non-ASCII whitespace character.
_UNICODE_SPACE_SUFFIXES = [
    int.from_bytes(char.encode()[-2:])
    for char in map(chr, range(0x80, 0x3001))
    if char.isspace()
]
_LETTERS = list(ascii_letters.encode())
# Covers every kind of split point, to check that chunking does not change a tokenizer's output.
_PROBE_TEXT = "It's one  of the,  e.g. a.com...\n\n Été \u00a0 à 3.14,x\n\tend. (New York),\n中文 。 \n"


def tokenizer_file(name: str, directory: str | None = None) -> str:
    """Return the path of a tokenizer file in `directory`, which defaults to $TOKENIZER_DIR."""
    return os.path.join(directory or os.environ["TOKENIZER_DIR"], name)


def _safe_split_points(data: np.ndarray) -> np.ndarray:
    """Return a mask of positions where whitespace starts or a period or comma follows a letter."""
    padded = np.concatenate([np.zeros(2, np.uint8), data])
    prev2, prev = padded[:-2], padded[1:-1]
    is_split = ((data == ord(" ")) | (data == ord("\n"))) & (prev > ord(" "))
    after_multibyte = np.flatnonzero(is_split & (prev >= 0x80))
    suffixes = 256 * prev2[after_multibyte].astype(np.int32) + prev[after_multibyte]
    is_split[after_multibyte] = ~np.isin(suffixes, _UNICODE_SPACE_SUFFIXES)
    punct_positions = np.flatnonzero((data == ord(".")) | (data == ord(",")))
    is_split[punct_positions] = np.isin(prev[punct_positions], _LETTERS)
    return is_split


def _to_padded_matrix(
    values: np.ndarray, offsets: np.ndarray, width: int, filler: int
) -> np.ndarray:
    """Return one row per segment of `values`, truncated or padded to `width`."""
    rows = sliding_window_view(np.pad(values, (0, width)), width)[offsets[:-1]]
    return np.where(np.arange(width) < np.diff(offsets)[:, None], rows, filler)


class _ChunkEncoder:
    """A tokenizer with a fixed-size, direct-mapped cache. A collision evicts the existing entry.

    Each slot stores the chunk's bytes, padded with 0xFF (never valid in UTF-8), and its token
    ids plus 1, padded with 0.
    """

    def __init__(self, tokenizer: Tokenizer):
        self._tokenizer = tokenizer
        self._keys = np.zeros((2**CACHE_BITS, _CHUNK_BYTES // 8), np.uint64)
        self._ids = np.zeros((2**CACHE_BITS, _CHUNK_IDS), ID_TYPE)

    def encode(self, chunks: pa.LargeStringArray) -> pa.LargeBinaryArray:
        """Return the token ids of each chunk."""
        data, offsets = to_byte_buffer(chunks)
        keys = _to_padded_matrix(data, offsets, _CHUNK_BYTES, 0xFF).view(np.uint64)
        slots = (keys @ _HASH_MULTIPLIERS) >> (64 - CACHE_BITS)
        is_short = np.diff(offsets) < _CHUNK_BYTES
        is_miss = ~is_short | (self._keys[slots] != keys).any(axis=1)
        cached_ids = self._ids[slots[~is_miss]]

        new_ids, new_lengths = self._tokenize(
            chunks.filter(is_miss).to_numpy(False).tolist()
        )
        cacheable = np.flatnonzero(is_short[is_miss] & (new_lengths <= _CHUNK_IDS))
        new_slots, first = np.unique(slots[is_miss][cacheable], return_index=True)
        new_rows = _to_padded_matrix(
            new_ids + 1, lengths_to_offsets(new_lengths), _CHUNK_IDS, 0
        )
        self._keys[new_slots], self._ids[new_slots] = (
            keys[is_miss][cacheable[first]],
            new_rows[cacheable[first]],
        )

        ids = np.concatenate([cached_ids[cached_ids > 0] - 1, new_ids], dtype=ID_TYPE)
        id_offsets = lengths_to_offsets(
            np.append(np.count_nonzero(cached_ids, axis=1), new_lengths)
        )
        indices = (
            np.where(is_miss, len(cached_ids) + np.cumsum(is_miss), np.cumsum(~is_miss))
            - 1
        )
        return from_byte_buffer(
            ids, id_offsets * ID_TYPE.itemsize, pa.large_binary()
        ).take(indices)

    def _tokenize(self, chunks: list[str]) -> tuple[np.ndarray, np.ndarray]:
        ids, lengths = [], []
        for start in range(0, len(chunks), 256):
            batch = chunks[start : start + 256]
            for encoding in self._tokenizer.encode_batch_fast(
                batch, add_special_tokens=False
            ):
                ids += encoding.ids
                lengths.append(len(encoding))
        return np.array(ids, ID_TYPE), np.array(lengths, np.int64)


def _encode(
    texts: pa.LargeStringArray, encoder: _ChunkEncoder, end_id: int, may_cut: bool
) -> tuple[np.ndarray, np.ndarray]:
    data, text_offsets = to_byte_buffer(texts)
    is_boundary = np.zeros(len(data) + 1, bool)
    if may_cut:
        is_boundary[:-1] = _safe_split_points(data)
    is_boundary[text_offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    chunks = from_byte_buffer(data, boundaries, pa.large_string()).dictionary_encode()
    end_token = pa.array([np.array(end_id, ID_TYPE).tobytes()], pa.large_binary())
    lookup = pa.concat_arrays([encoder.encode(chunks.dictionary), end_token])

    first_chunks = np.searchsorted(boundaries, text_offsets)
    lookup_indices = np.insert(
        chunks.indices.to_numpy(), first_chunks[1:], len(lookup) - 1
    )
    ids, offsets = to_byte_buffer(lookup.take(lookup_indices))
    token_offsets = (
        offsets[first_chunks + np.arange(len(first_chunks))] // ID_TYPE.itemsize
    )
    return ids.view(ID_TYPE), token_offsets


def text_encoder(
    spark: SparkSession, tokenizer_path: str, end_id: int
) -> Callable[[pa.LargeStringArray], tuple[np.ndarray, np.ndarray]]:
    """Build an executor-side function that encodes texts as flat token ids and per-text offsets.

    Each text is followed by `end_id`; no other special token is added. The tokenizer is loaded on
    the driver and broadcast, so executors do not need a copy of the file.
    """
    tokenizer = Tokenizer.from_file(tokenizer_path)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    probe = pa.array([_PROBE_TEXT], pa.large_string())
    chunked_ids, _ = _encode(probe, _ChunkEncoder(tokenizer), end_id, may_cut=True)
    may_cut = (
        chunked_ids[:-1].tolist()
        == tokenizer.encode(_PROBE_TEXT, add_special_tokens=False).ids
    )
    # Each worker deserializes a broadcast once, so its tasks share the same cache.
    worker_state = spark.sparkContext.broadcast({"tokenizer": tokenizer})

    def encode(texts: pa.LargeStringArray) -> tuple[np.ndarray, np.ndarray]:
        if "encoder" not in worker_state.value:
            os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
            worker_state.value["encoder"] = _ChunkEncoder(
                worker_state.value["tokenizer"]
            )
        return _encode(texts, worker_state.value["encoder"], end_id, may_cut)

    return encode
