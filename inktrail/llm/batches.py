"""Helpers for processing Arrow string arrays within a task, a few megabytes at a time."""

from collections.abc import Callable, Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

# Intermediate arrays are about twenty times the size of the input text.
SLICE_BYTES = 2**20


def iter_text_slices(texts: pa.Array) -> Iterator[tuple[slice, pa.LargeStringArray]]:
    """Yield consecutive slices of whole texts, each with one text plus under `SLICE_BYTES` more."""
    end_offsets = np.cumsum(pc.binary_length(texts).to_numpy())
    slice_starts = np.flatnonzero(
        np.diff(end_offsets // SLICE_BYTES, prepend=-1)
    ).tolist()
    for start, stop in pairwise([*slice_starts, len(texts)]):
        # Copy so that offsets start at 0, which some of Arrow's string functions assume.
        yield slice(start, stop), pa.concat_arrays([texts[start:stop]]).cast(
            pa.large_string()
        )


def text_udf(
    func: Callable[[pa.Array], pa.Array], return_type: str
) -> Callable[..., Column]:
    """Create an Arrow UDF that applies `func` to slices of non-null texts."""

    def process_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for _, texts in iter_text_slices(batch):
                yield func(texts)

    return F.arrow_udf(process_batches, return_type)


def lengths_to_offsets(lengths: np.ndarray | list[int]) -> np.ndarray:
    """Convert segment lengths to start offsets, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def offsets_to_parent_indices(offsets: np.ndarray) -> np.ndarray:
    """Return the index of the segment that contains each element."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def to_byte_buffer(
    values: pa.LargeStringArray | pa.LargeBinaryArray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return a zero-copy view of the values' bytes and each value's offset into it."""
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(values) + 1, 8 * values.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def from_byte_buffer(
    data: np.ndarray, offsets: np.ndarray, kind: pa.DataType
) -> pa.Array:
    """Build a string or binary array of type `kind`; the inverse of `to_byte_buffer`."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(data)]
    values = pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)
    return values.cast(options=pc.CastOptions(kind, allow_invalid_utf8=True))


class EncodedWords(NamedTuple):
    """Dictionary-encoded words: text `i` has `vocabulary[codes[offsets[i]:offsets[i + 1]]]`."""

    codes: np.ndarray
    offsets: np.ndarray
    vocabulary: pa.Array


def split_words(texts: pa.Array) -> EncodedWords:
    """Split texts on ASCII whitespace and dictionary-encode the words."""
    token_lists = pc.ascii_split_whitespace(texts)
    tokens = token_lists.flatten()
    is_word = pc.binary_length(tokens).to_numpy() > 0
    words = tokens.filter(is_word).dictionary_encode()
    offsets = lengths_to_offsets(is_word)[token_lists.offsets.to_numpy()]
    return EncodedWords(words.indices.to_numpy(), offsets, words.dictionary)
