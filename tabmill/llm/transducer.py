"""A minimal acyclic transducer mapping words to token ids (Mihov and Maurel, 2001), stored as flat arrays.

Each arc consumes a byte and emits the common prefix of the remaining ids of all words that pass through it.
States with identical arcs and outputs are merged, so words share suffixes as well as prefixes.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from os.path import commonprefix

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tabmill.llm.arrays import (
    KeyTable,
    concat_lists,
    to_list_array,
    lengths_to_offsets,
    string_bytes,
)

# Words never contain whitespace, so a space is a safe terminator.
_WORD_END = " "

_Arc = tuple[int, tuple[int, ...], int]
"""An arc's input byte, output token ids and target state."""


@dataclass(frozen=True)
class Transducer:
    """A compiled transducer. ``arcs`` maps ``state * 256 + byte`` to an index into ``targets`` and ``outputs``."""

    start: int
    arcs: KeyTable
    targets: np.ndarray
    outputs: pa.ListArray

    @classmethod
    def open(cls, path: str) -> "Transducer":
        """Memory-map a compiled transducer file so that all processes on a machine share one copy."""
        content = np.asarray(np.memmap(path, "<i8", mode="r"))
        start, *section_ends = content[:4]
        slots, targets, offsets, ids = np.split(content[4:], section_ends)
        return cls(int(start), KeyTable(slots), targets, to_list_array(ids, offsets))

    def translate(self, words: pa.Array) -> tuple[pa.ListArray, np.ndarray]:
        """Return each word's token ids and a mask of known words. The ids of unknown words are undefined."""
        data, offsets = string_bytes(pc.binary_join_element_wise(words, _WORD_END, ""))
        matched_arcs = np.full(len(data), -1)
        positions = offsets[:-1]
        states = np.full(len(words), self.start)
        while len(positions):
            input_bytes = data.take(positions)
            matched_arcs[positions] = arcs = self.arcs.get(states << 8 | input_bytes)
            active = np.flatnonzero((arcs >= 0) & (input_bytes != ord(_WORD_END)))
            positions = positions.take(active) + 1
            states = self.targets.take(arcs.take(active))

        has_output = np.append(self.outputs.value_lengths().to_numpy() > 0, False)
        positions = np.flatnonzero(has_output[matched_arcs])
        ids = concat_lists(
            self.outputs.take(matched_arcs[positions]),
            np.searchsorted(positions, offsets),
        )
        return ids.cast(pa.list_(pa.int32())), matched_arcs[offsets[1:] - 1] >= 0


def compile_transducer(entries: Mapping[str, Sequence[int]]) -> bytes:
    """Compile a mapping of words to token ids into the binary format read by :meth:`Transducer.open`.

    Words are inserted in sorted order. When a word diverges from the previous one, the states past their common
    prefix are frozen: their common output is pushed to the incoming arc, and equivalent states are merged.
    """
    states: dict[tuple[_Arc, ...], int] = {(): 0}
    path: list[list[_Arc]] = [[]]

    def freeze_suffix(word: bytes, prefix_length: int) -> None:
        while len(path) > prefix_length + 1:
            arcs = path.pop()
            common_output = (
                arcs[0][1]
                if len(arcs) == 1
                else commonprefix([ids for _, ids, _ in arcs])
            )
            state = tuple(
                (byte, ids[len(common_output) :], target) for byte, ids, target in arcs
            )
            path[-1].append(
                (
                    word[len(path) - 1],
                    common_output,
                    states.setdefault(state, len(states)),
                )
            )

    previous = b""
    for word, ids in sorted(
        (word.encode(), tuple(ids)) for word, ids in entries.items()
    ):
        freeze_suffix(previous, len(commonprefix([previous, word])))
        path.extend([] for _ in range(len(word) + 1 - len(path)))
        path[-1].append((ord(_WORD_END), ids, 0))
        previous = word
    freeze_suffix(previous, 0)
    return _serialise_states(states, states.setdefault(tuple(path[0]), len(states)))


def _serialise_states(states: dict[tuple[_Arc, ...], int], start: int) -> bytes:
    arcs = [
        (state_id << 8 | byte, ids, target)
        for state, state_id in states.items()
        for byte, ids, target in state
    ]
    sections = [
        KeyTable.of(
            {key: arc_index for arc_index, (key, _, _) in enumerate(arcs)}
        ).slots,
        [target for _, _, target in arcs],
        lengths_to_offsets(np.array([len(ids) for _, ids, _ in arcs])),
        [token for _, ids, _ in arcs for token in ids],
    ]
    header = [start, *np.cumsum([len(section) for section in sections[:-1]])]
    return b"".join(
        np.array(section, "<i8").tobytes() for section in [header, *sections]
    )
