"""Vectorised pre-tokenization, merging and decoding for byte-level BPE tokenizers with an end-of-word suffix."""

import json
import re
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tabmill.llm.arrays import KeyTable, to_list_array, lengths_to_offsets, string_bytes
from tabmill.llm.vocabularies import byte_alphabet, load_tokenizer, merge_pairs

# Fast path: Latin-1 letters followed by trailing punctuation form two words that only need lowercasing.
_SIMPLE_CHUNK_PATTERN = r'^(?P<letters>[A-Za-zÀ-ÖØ-öø-ÿ]*)(?P<signs>[!"#$%&)*,.:;?]*)$'
_PROBE = "Déjà Vu?!\n\tOK."
_PROBE_WORDS = ["déjà", "vu", "?!", "ok", "."]

_ID_BITS = 19
_MAX_VECTORISED_BYTES = 64


class WordBpe:
    """A BPE tokenizer that lowercases text, drops whitespace and adds a suffix to the last token of each word."""

    def __init__(self, definition: str):
        spec = json.loads(definition)
        model = spec["model"]
        self._library = load_tokenizer(definition)
        self._word_end = model.get("end_of_word_suffix")
        if not (
            self._word_end and spec["normalizer"] and self._cut(_PROBE) == _PROBE_WORDS
        ):
            raise ValueError(
                "The tokenizer must be a BPE with word ends that lower-cases and drops white space."
            )

        self.added_tokens = {
            token["content"]: token["id"] for token in spec["added_tokens"]
        }
        longest_first = sorted(self.added_tokens, key=len, reverse=True)
        self._added_pattern = re.compile(
            f"({'|'.join(map(re.escape, longest_first)) or '(?!)'})"
        )
        self._spaced = lru_cache(maxsize=1 << 14)(self._space_words)

        vocab = model["vocab"] | self.added_tokens
        pairs = merge_pairs(model)
        self._alphabet = byte_alphabet()
        self._inner_ids = np.array([vocab[character] for character in self._alphabet])
        self._last_ids = np.array(
            [vocab[character + self._word_end] for character in self._alphabet]
        )
        self._ranks = KeyTable.of(
            {vocab[a] << _ID_BITS | vocab[b]: rank for rank, (a, b) in enumerate(pairs)}
        )
        self._merged_ids = np.array([vocab[a + b] for a, b in pairs])
        id_to_token = {token_id: token for token, token_id in vocab.items()}
        self._tokens = pa.array(
            map(id_to_token.get, range(max(id_to_token) + 2)), pa.string()
        )

    def words(self, chunks: pa.Array) -> pa.ListArray:
        """Split each whitespace-free chunk into normalised words. Empty words in the result should be ignored.

        Each special token is one word. Chunks that miss the fast path fall back to the ``tokenizers`` library.
        """
        matches = pc.extract_regex(chunks, _SIMPLE_CHUNK_PATTERN)
        normalised = pc.binary_join_element_wise(
            pc.utf8_lower(matches.field("letters")), matches.field("signs"), " "
        )
        fallback_results = [
            (
                self._spaced(chunk)
                if len(chunk) <= _MAX_VECTORISED_BYTES
                else self._space_words(chunk)
            )
            for chunk in chunks.filter(matches.is_null()).to_numpy(zero_copy_only=False)
        ]
        normalised = pc.replace_with_mask(
            normalised, matches.is_null(), pa.array(fallback_results, pa.string())
        )
        return pc.ascii_split_whitespace(pc.ascii_trim_whitespace(normalised))

    def merge(self, words: pa.Array) -> pa.ListArray:
        """Encode each word's bytes as token ids by merging the lowest-ranked pair until no merge applies.

        Words with the same symbol count take each merge step as a batch, then join the batch one symbol shorter.
        """
        data, offsets = string_bytes(words)
        lengths = np.diff(offsets)
        ids = np.full(len(data), -1, np.int32)
        for i in np.flatnonzero(lengths > _MAX_VECTORISED_BYTES):
            byte_level_word = "".join(
                self._alphabet[byte]
                for byte in data[offsets[i] : offsets[i + 1]].tolist()
            )
            tokens = self._library.model.tokenize(byte_level_word)
            ids[offsets[i] : offsets[i] + len(tokens)] = [token.id for token in tokens]

        max_width = min(lengths.max(initial=0), _MAX_VECTORISED_BYTES)
        starts = np.empty(0, int)
        symbols = np.empty((0, max_width), int)
        ranks = np.empty((0, max_width), int)
        for width in range(max_width, 0, -1):
            new_starts = offsets[:-1][lengths == width]
            new_symbols, new_ranks = self._unmerged(
                data[new_starts[:, None] + np.arange(width)]
            )
            starts = np.concatenate([starts, new_starts])
            symbols = np.vstack([symbols, new_symbols])
            ranks = np.vstack([ranks, new_ranks])
            best_positions = ranks.argmin(axis=1)
            can_merge = ranks[np.arange(len(best_positions)), best_positions] < len(
                self._merged_ids
            )
            ids[starts[~can_merge, None] + np.arange(width)] = symbols[~can_merge]
            starts = starts[can_merge]
            symbols, ranks = self._merge_once(
                symbols[can_merge], ranks[can_merge], best_positions[can_merge]
            )
        return to_list_array(ids[ids >= 0], lengths_to_offsets(ids >= 0)[offsets])

    def spell(self, ids: pa.ListArray) -> pa.Array:
        """Convert each list of ids to space-separated tokens, skipping null and out-of-vocabulary ids."""
        flat_ids = ids.flatten().fill_null(-1).to_numpy()
        unknown_id = len(self._tokens) - 1
        tokens = self._tokens.take(
            np.where(flat_ids < 0, unknown_id, np.minimum(flat_ids, unknown_id))
        )
        offsets = lengths_to_offsets(ids.value_lengths().fill_null(0).to_numpy())
        if tokens.null_count:
            offsets = lengths_to_offsets(
                tokens.is_valid().to_numpy(zero_copy_only=False)
            )[offsets]
        return pc.binary_join(to_list_array(tokens.drop_null(), offsets), " ")

    def _cut(self, text: str) -> list[str]:
        normalised = self._library.normalizer.normalize_str(text)
        return [
            normalised[start:end]
            for _, (start, end) in self._library.pre_tokenizer.pre_tokenize_str(
                normalised
            )
        ]

    def _space_words(self, chunk: str) -> str:
        parts = self._added_pattern.split(chunk)
        return " ".join(
            part if part in self.added_tokens else " ".join(self._cut(part))
            for part in parts
        )

    def _rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return each pair's merge rank, or one past the last rank if it has no merge rule."""
        return self._ranks.get(
            (left << _ID_BITS | right).ravel(), len(self._merged_ids)
        ).reshape(left.shape)

    def _unmerged(self, word_bytes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the initial symbols, one per byte, and the merge rank of the pair starting at each position."""
        symbols = np.hstack(
            [self._inner_ids[word_bytes[:, :-1]], self._last_ids[word_bytes[:, -1:]]]
        )
        ranks = np.full(symbols.shape, len(self._merged_ids))
        ranks[:, :-1] = self._rank(symbols[:, :-1], symbols[:, 1:])
        return symbols, ranks

    def _merge_once(
        self, symbols: np.ndarray, ranks: np.ndarray, positions: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        rows = np.arange(len(positions))
        width = symbols.shape[1] - 1
        symbols[rows, positions + 1] = self._merged_ids[ranks[rows, positions]]
        keep_mask = np.arange(width + 1) != positions[:, None]
        symbols = symbols[keep_mask].reshape(len(positions), width)
        ranks = ranks[keep_mask].reshape(len(positions), width)
        merged_indices = rows * width + positions
        stale_indices = np.concatenate(
            [merged_indices[positions > 0] - 1, merged_indices[positions < width - 1]]
        )
        ranks.put(
            stale_indices,
            self._rank(symbols.take(stale_indices), symbols.take(stale_indices + 1)),
        )
        return symbols, ranks


@lru_cache(maxsize=2)
def load_word_bpe(definition: str) -> WordBpe:
    """Load a :class:`WordBpe` from the contents of a ``tokenizer.json``, cached per process."""
    return WordBpe(definition)
