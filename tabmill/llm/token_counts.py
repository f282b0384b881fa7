"""Counts greedy longest-match WordPiece tokens in linear time, without materialising them (Song et al., 2021).

The vocabulary is stored as a trie over UTF-8 bytes. When a byte has no transition, greedy matching would emit
tokens for a prefix of the bytes read so far and continue with the remainder. Each state stores that token count
and a failure link to the remainder's state, so there is no backtracking. Counting takes one pass and no shuffle.
"""

from collections import deque
from collections.abc import Iterable
from dataclasses import dataclass
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from tabmill.functions.expressions import Names, cols
from tabmill.llm.arrays import KeyTable, segment_sums, string_bytes
from tabmill.llm.tasks import map_texts
from tabmill.llm.words import split_words

COUNT_COLUMNS = ("n_words", "n_tokens", "n_unknown")

_WORD_START, _WORD_INSIDE, _NOWHERE = 0, 1, -1
# Pieces never contain whitespace, so appending a space to each word flushes its remaining tokens.
_WORD_END = " "
_SMALL_BATCH_WORDS = 16


@dataclass(frozen=True)
class WordPieces:
    """A vocabulary split into word-initial and continuation pieces."""

    starting: frozenset[str]
    continuing: frozenset[str]

    @classmethod
    def from_entries(cls, entries: Iterable[str]) -> "WordPieces":
        """Build a vocabulary from WordPiece entries, where a ``##`` prefix marks a continuation piece."""
        entries = frozenset(entries)
        prefixed = {entry for entry in entries if entry.startswith("##")}
        return cls(entries - prefixed, frozenset(entry[2:] for entry in prefixed))

    @classmethod
    def read(cls, path: str) -> "WordPieces":
        """Load a vocabulary from a file with one WordPiece entry per line, or from a SentencePiece ``.model``.

        In SentencePiece, a ``▁`` prefix marks a word-initial piece. Single characters may also start a word,
        since few of them have a prefixed form.
        """
        if not path.endswith(".model"):
            return cls.from_entries(Path(path).read_text("utf-8").split("\n"))
        model = SentencePieceProcessor(model_file=path)
        special_checks = (model.is_control, model.is_unknown, model.is_byte)
        pieces = {
            model.id_to_piece(i)
            for i in range(len(model))
            if not any(check(i) for check in special_checks)
        }
        prefixed = {piece for piece in pieces if piece.startswith("▁")}
        characters = {piece for piece in pieces - prefixed if len(piece) == 1}
        return cls(
            frozenset({piece[1:] for piece in prefixed} | characters),
            frozenset(pieces - prefixed),
        )


class LongestMatchTrie:
    """A vocabulary trie with a failure link and a failure pop count for each state."""

    def __init__(self, pieces: WordPieces):
        children: list[dict[int, int]] = [{}, {}]
        terminal_states = set()
        for root, entries in (
            (_WORD_START, pieces.starting),
            (_WORD_INSIDE, pieces.continuing),
        ):
            for entry in sorted(
                entry for entry in entries if entry and _WORD_END not in entry
            ):
                state = root
                for byte in entry.encode():
                    state = children[state].setdefault(byte, len(children))
                    if state == len(children):
                        children.append({})
                terminal_states.add(state)

        failure_links = [_NOWHERE] * len(children)
        failure_pops = [0] * len(children)
        queue = deque([_WORD_START, _WORD_INSIDE])
        while queue:
            parent = queue.popleft()
            queue.extend(children[parent].values())
            for byte, state in children[parent].items():
                link = failure_links[parent]
                pop_count = failure_pops[parent]
                while link != _NOWHERE and byte not in children[link]:
                    link, pop_count = (
                        failure_links[link],
                        pop_count + failure_pops[link],
                    )
                if state in terminal_states:
                    failure_links[state], failure_pops[state] = _WORD_INSIDE, 1
                elif link != _NOWHERE:
                    failure_links[state], failure_pops[state] = (
                        children[link][byte],
                        pop_count,
                    )

        self._moves = {
            src << 8 | byte: dst
            for src, arcs in enumerate(children)
            for byte, dst in arcs.items()
        }
        self._move_table = KeyTable.of(self._moves)
        self._links = np.array(failure_links)
        self._pops = np.array(failure_pops)

    def count(self, words: pa.Array) -> np.ndarray:
        """Return the token count of each non-empty word, or 0 if greedy matching fails.

        Matching is vectorised across words. The last few, which may be very long, are finished in a scalar loop.
        """
        data, offsets = string_bytes(pc.binary_join_element_wise(words, _WORD_END, ""))
        counts = np.zeros(len(words), np.int64)
        active, positions = np.arange(len(words)), offsets[:-1]
        states, pop_counts = np.full(len(words), _WORD_START), np.zeros(
            len(words), np.int64
        )
        while len(active) > _SMALL_BATCH_WORDS:
            input_bytes = data.take(positions)
            next_states = self._move_table.get(states << 8 | input_bytes, _NOWHERE)
            positions = positions + (next_states != _NOWHERE)
            failed = np.flatnonzero(next_states == _NOWHERE)
            pop_counts[failed] += self._pops.take(states.take(failed))
            next_states[failed] = self._links.take(states.take(failed))
            is_finished = (next_states == _WORD_INSIDE) & (
                input_bytes == ord(_WORD_END)
            )
            counts[active[is_finished]] = pop_counts[is_finished]
            remaining = np.flatnonzero(~is_finished & (next_states != _NOWHERE))
            active, positions, states, pop_counts = (
                values.take(remaining)
                for values in (active, positions, next_states, pop_counts)
            )
        for word_index, position, state, pop_count in zip(
            active, positions, states, pop_counts
        ):
            counts[word_index] = self._finish(
                data[position : offsets[word_index + 1]].tobytes(),
                int(state),
                pop_count,
            )
        return counts

    def _finish(self, suffix: bytes, state: int, pop_count: int) -> int:
        for byte in suffix:
            while (next_state := self._moves.get(state << 8 | byte)) is None:
                if self._links[state] == _NOWHERE:
                    return (
                        pop_count
                        if (state, chr(byte)) == (_WORD_INSIDE, _WORD_END)
                        else 0
                    )
                state, pop_count = (
                    int(self._links[state]),
                    pop_count + self._pops[state],
                )
            state = next_state
        raise AssertionError("No state has a move for the end of a word.")


def count_tokens(docs: DataFrame, pieces: WordPieces) -> DataFrame:
    """Add ``n_words``, ``n_tokens`` and ``n_unknown`` columns, replacing any existing ones.

    Words are split on Unicode whitespace and have no length limit. As in WordPiece, a word that cannot be fully
    matched counts as one unknown token. All three counts are 0 for null, empty or blank text.
    """
    broadcast_trie = docs.sparkSession.sparkContext.broadcast(LongestMatchTrie(pieces))

    def count_batch(texts: pa.Array) -> pa.Array:
        words, offsets = split_words(texts, unicode_spaces=True)
        token_counts = broadcast_trie.value.count(words)
        num_unknown = segment_sums(token_counts == 0, offsets)
        return pa.StructArray.from_arrays(
            [
                np.diff(offsets),
                segment_sums(token_counts, offsets) + num_unknown,
                num_unknown,
            ],
            COUNT_COLUMNS,
        )

    counts = map_texts(
        count_batch, ", ".join(f"{name} bigint" for name in COUNT_COLUMNS)
    )
    return docs.withColumns({name: counts[name] for name in COUNT_COLUMNS})


def token_totals(counts_df: DataFrame, by: Names = ()) -> DataFrame:
    """Return the document count and summed counts per group, for planning a training mix. Null keys are included."""
    sums = [F.coalesce(F.sum(name), F.lit(0)).alias(name) for name in COUNT_COLUMNS]
    return counts_df.groupBy(*cols(by)).agg(F.count("*").alias("documents"), *sums)
