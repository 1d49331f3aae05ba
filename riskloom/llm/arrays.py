"""Texts as flat NumPy arrays, for the code that runs inside tasks.

Ragged data is one flat array with *bounds*: item ``i`` is ``flat[bounds[i]:bounds[i + 1]]``.
"""

import string
from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa

_BLANK = ord(" ")
# Working on this much text at a time keeps the temporary arrays small and in the cache.
_CPU_CACHE_BYTES = 1 << 18


def _build_translation_table(separators: bytes) -> bytes:
    """A byte table that lower-cases A-Z and turns ``separators`` into blanks."""
    return bytes.maketrans(separators, b" " * len(separators)).lower()


WHITESPACE_SPLIT_TABLE = _build_translation_table(string.whitespace.encode())
PUNCTUATION_SPLIT_TABLE = _build_translation_table(
    bytes(code for code in range(128) if not chr(code).isalnum())
)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """The bounds of consecutive items with these lengths."""
    return np.concatenate(([0], np.cumsum(lengths, dtype=np.int64)))


def parent_indices(bounds: np.ndarray) -> np.ndarray:
    """For each flat position, the item that it belongs to."""
    return np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The ranges ``start, ..., start + length - 1``, one after the other."""
    bounds = lengths_to_offsets(lengths)
    return np.repeat(starts - bounds[:-1], lengths) + np.arange(bounds[-1])


def run_start_mask(values: np.ndarray) -> np.ndarray:
    """A mask of the values that differ from their predecessor, the first included."""
    heads = np.ones(len(values), bool)
    heads[1:] = values[1:] != values[:-1]
    return heads


def run_offsets(values: np.ndarray) -> np.ndarray:
    """The bounds of the runs of equal values."""
    return np.append(np.flatnonzero(run_start_mask(values)), len(values))


def sorted_distinct(values: np.ndarray) -> np.ndarray:
    """The distinct values in ascending order."""
    ordered = np.sort(values)
    return ordered[run_start_mask(ordered)]


def iter_chunk_ranges(bounds: np.ndarray, size: int) -> Iterator[tuple[int, int]]:
    """Ranges of whole items of about ``size`` positions each, longer by one item at most."""
    return pairwise(run_offsets(bounds[:-1] // size).tolist())


def flatten_to_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes and bounds of an Arrow array of texts without nulls."""
    texts = texts.cast(pa.large_binary())
    _, offsets, data = texts.buffers()
    bounds = np.frombuffer(offsets, np.int64, len(texts) + 1, texts.offset * 8)
    return (
        np.frombuffer(data or b"", np.uint8)[bounds[0] : bounds[-1]],
        bounds - bounds[0],
    )


def sliding_uint64_view(data: np.ndarray, margin: int = 0) -> np.ndarray:
    """A view of the eight bytes from each position on as one number, which sorts as they do.

    Bytes beyond the end read as zero, and ``margin`` positions beyond it may be looked up.
    """
    padded = np.concatenate((data, np.zeros(margin + 8, np.uint8)))
    return np.ndarray(len(data) + margin, ">u8", padded, strides=(1,))


def binary_array(data: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """The items of a flat array as Arrow binary values."""
    offsets = (bounds * data.itemsize).astype(np.int64)
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(np.ascontiguousarray(data))]
    return pa.Array.from_buffers(pa.large_binary(), len(bounds) - 1, buffers).cast(
        pa.binary()
    )


def list_array(values: np.ndarray | pa.Array, bounds: np.ndarray) -> pa.Array:
    """The items of a flat array as Arrow lists."""
    return pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), values)


def iter_text_blocks(
    batches: Iterable[pa.RecordBatch], block_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Cut batches into blocks of whole documents with about ``block_bytes`` of ``text``."""
    for batch in batches:
        for first, end in iter_chunk_ranges(
            flatten_to_bytes(batch["text"])[1], block_bytes
        ):
            yield batch.slice(first, end - first)


def _split_words_chunk(texts: pa.Array, folding: bytes) -> tuple[pa.Array, np.ndarray]:
    data, bounds = flatten_to_bytes(texts)
    folded = data.tobytes().translate(folding)
    inside = np.frombuffer(folded, np.uint8) != _BLANK
    joined = np.zeros(len(data) + 1, bool)
    joined[1:-1] = inside[1:] & inside[:-1]
    joined[bounds] = False
    starts = np.flatnonzero(inside & ~joined[:-1])
    lengths = np.flatnonzero(inside & ~joined[1:]) + 1 - starts
    letters = np.frombuffer(folded.translate(None, b" "), np.uint8)
    return binary_array(letters, lengths_to_offsets(lengths)), np.diff(
        np.searchsorted(starts, bounds)
    )


def split_words(texts: pa.Array, folding: bytes) -> tuple[pa.Array, np.ndarray]:
    """All words of the texts under a folding table, and each text's bounds among them."""
    cuts = list(iter_chunk_ranges(flatten_to_bytes(texts)[1], _CPU_CACHE_BYTES)) or [
        (0, 0)
    ]
    words, counts = zip(
        *(_split_words_chunk(texts[a:b], folding) for a, b in cuts), strict=True
    )
    return pa.concat_arrays(words), lengths_to_offsets(np.concatenate(counts))
