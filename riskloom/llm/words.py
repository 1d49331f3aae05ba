"""Exact dictionary encoding and lookup of words within a task. Words must not contain spaces.

Most words are at most eight bytes long. Each of these is packed into one integer, its *code*, and
compared with the single code stored in its hash table slot. Only longer words and hash collisions
fall back to Arrow's string hash table, which is several times slower.
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from riskloom.llm.arrays import sliding_uint64_view, flatten_to_bytes

_SLOT_BITS = 19
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_BLANKS = np.uint64(int.from_bytes(b" " * 8))
# Byte masks indexed by word length. The last entry covers all words longer than eight bytes.
_MASKS = np.array([*((1 << 8 * length) - 1 for length in range(9)), 0], np.uint64)


def _codes_and_slots(words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return each word's code (zero if it cannot be packed) and hash slot.

    Only a space would encode to a zero byte, so distinct words never share a nonzero code.
    """
    data, offsets = flatten_to_bytes(words)
    codes = sliding_uint64_view(data, margin=1).view("<u8")[offsets[:-1]]
    codes ^= _BLANKS
    codes &= _MASKS.take(np.diff(offsets), mode="clip")
    slots = codes * _HASH_MULTIPLIER
    slots >>= 64 - _SLOT_BITS
    return codes, slots.view(np.int64)


def _build_slot_table(
    codes: np.ndarray, slots: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the position and code of one word per hash slot, or -1 and zero for an empty slot."""
    positions = np.full(1 << _SLOT_BITS, -1, np.int32)
    slot_codes = np.zeros(1 << _SLOT_BITS, np.uint64)
    positions[slots] = np.arange(len(slots), dtype=np.int32)
    occupied = np.flatnonzero(positions >= 0)
    slot_codes[occupied] = codes.take(positions.take(occupied))
    return positions, slot_codes


def _unmatched_positions(
    codes: np.ndarray, slots: np.ndarray, slot_codes: np.ndarray
) -> np.ndarray:
    return np.flatnonzero((slot_codes.take(slots) != codes) | (codes == 0))


def dictionary_encode_words(words: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Return the distinct words in arbitrary order, and each input word's index into them."""
    codes, slots = _codes_and_slots(words)
    positions, slot_codes = _build_slot_table(codes, slots)
    unmatched = _unmatched_positions(codes, slots, slot_codes)
    occupied = np.flatnonzero(slot_codes != 0)
    short_words = words.take(positions.take(occupied))
    fallback = words.take(unmatched).dictionary_encode()
    positions[occupied] = np.arange(len(occupied))
    word_ids = positions.take(slots)
    word_ids[unmatched] = fallback.indices.to_numpy() + len(short_words)
    return pa.concat_arrays([short_words, fallback.dictionary]), word_ids


class WordIndex:
    """A hash index over distinct words. Lookups are fastest if the most queried words come last."""

    def __init__(self, vocabulary: pa.Array) -> None:
        codes, slots = _codes_and_slots(vocabulary)
        self._positions, self._held = _build_slot_table(codes, slots)
        unmatched = _unmatched_positions(codes, slots, self._held)
        self._others = vocabulary.take(unmatched)
        self._other_positions = np.append(unmatched, -1)

    def find(self, words: pa.Array) -> np.ndarray:
        """Return each word's position in the vocabulary, or -1 if it is missing."""
        codes, slots = _codes_and_slots(words)
        positions = self._positions.take(slots)
        unmatched = _unmatched_positions(codes, slots, self._held)
        fallback_indices = (
            pc.index_in(words.take(unmatched), self._others).fill_null(-1).to_numpy()
        )
        positions[unmatched] = self._other_positions.take(fallback_indices)
        return positions
