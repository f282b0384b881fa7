"""NumPy helpers for ragged arrays: variable-length segments stored in one flat array and delimited by offsets."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa

GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_VALUE_BITS = 24


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each segment, followed by the end offset of the last."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def offsets_to_segment_ids(offsets: np.ndarray) -> np.ndarray:
    """Return the segment index of each value."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges defined by ``starts`` and ``lengths``."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


def segment_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum the integer or boolean values in each segment."""
    return np.diff(lengths_to_offsets(values)[offsets])


def to_list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.ListArray:
    """Build an Arrow list array with one list per segment."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def concat_lists(lists: pa.ListArray, offsets: np.ndarray | pa.Array) -> pa.ListArray:
    """Concatenate the lists in each segment without copying their values."""
    return pa.ListArray.from_arrays(lists.offsets.take(offsets), lists.values)


def string_bytes(strings: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the UTF-8 bytes and offsets of an Arrow string array."""
    strings = strings.cast(pa.large_binary())
    _, offset_buffer, data = strings.buffers()
    offsets = np.frombuffer(offset_buffer, np.int64)[
        strings.offset : strings.offset + len(strings) + 1
    ]
    return np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]], offsets - offsets[0]


def mix64(values: np.ndarray) -> np.ndarray:
    """Hash unsigned 64-bit integers with the bijective SplitMix64 finaliser."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)


@dataclass(frozen=True)
class KeyTable:
    """A read-only hash table with vectorised lookups, stored in a flat array that can be memory-mapped.

    Each slot packs a key of up to 39 bits and a value of up to 24 bits. Empty slots hold -1.
    """

    slots: np.ndarray

    @classmethod
    def of(cls, entries: dict[int, int]) -> "KeyTable":
        """Build a table from ``entries``, resolving collisions with linear probing."""
        keys = np.fromiter(entries, np.int64)
        values = np.fromiter(entries.values(), np.int64)
        if (keys >> (63 - _VALUE_BITS)).any() or (values >> _VALUE_BITS).any():
            raise ValueError("A key or a value has too many bits.")
        table = cls(np.full(4 * (len(keys) + 1), -1, np.int64))
        initial_slots = table._homes(keys)
        order = np.argsort(initial_slots)
        rank = np.arange(len(keys))
        table.slots[np.maximum.accumulate(initial_slots[order] - rank) + rank] = (
            keys << _VALUE_BITS | values
        )[order]
        return table

    def get(self, keys: np.ndarray, default: int = -1) -> np.ndarray:
        """Return the value for each key, or ``default`` if the key is missing."""
        initial_slots = self._homes(keys)
        entries = self.slots.take(initial_slots)
        pending = np.flatnonzero((entries >> _VALUE_BITS != keys) & (entries >= 0))
        probe_offset = 0
        while len(pending):
            probe_offset += 1
            entries[pending] = probed = self.slots.take(
                initial_slots.take(pending) + probe_offset
            )
            pending = pending[
                (probed >> _VALUE_BITS != keys.take(pending)) & (probed >= 0)
            ]
        return np.where(entries >= 0, entries & ((1 << _VALUE_BITS) - 1), default)

    def _homes(self, keys: np.ndarray) -> np.ndarray:
        """Hash keys to initial slots in the first three quarters of the array, so probing stays in bounds."""
        return (
            ((keys.view(np.uint64) * GOLDEN_GAMMA) >> 32) * (len(self.slots) // 4 * 3)
            >> 32
        ).view(np.int64)
