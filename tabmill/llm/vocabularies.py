"""Reads the vocabulary files of public tokenizers."""

import json
import os
from collections.abc import Callable
from functools import lru_cache
from itertools import pairwise
from pathlib import Path

import numpy as np
import tiktoken
from tokenizers import Tokenizer

# Byte-level pre-tokenizer pattern: matches contractions, letters, numbers, other symbols and whitespace.
_BYTE_LEVEL_PATTERN = (
    r"(?:'(?:[sdmt]|ll|ve|re)| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+)|\s+(?!\S)|\s+"
)


def resolve_tokenizer_path(name: str, folder: str | None = None) -> str:
    """Return the path of a vocabulary file in ``folder``, which defaults to ``$TOKENIZER_DIR``."""
    return str(Path(folder or os.environ["TOKENIZER_DIR"], name))


def byte_alphabet() -> list[str]:
    """Return the character for each byte in a byte-level vocabulary. Printable non-space bytes map to themselves."""
    substitutes = map(chr, range(256, 512))
    return [
        chr(byte) if chr(byte).isprintable() and byte != 32 else next(substitutes)
        for byte in range(256)
    ]


def merge_pairs(model: dict) -> list[list[str]]:
    """Return a BPE model's merge rules as token pairs, in rank order."""
    return [
        pair.split(" ") if isinstance(pair, str) else pair for pair in model["merges"]
    ]


@lru_cache(maxsize=2)
def load_tokenizer(definition: str) -> Tokenizer:
    """Load a tokenizer from the contents of a ``tokenizer.json``, with truncation and padding disabled."""
    tokenizer = Tokenizer.from_str(definition)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


def build_text_encoder(definition: str) -> Callable[[str], np.ndarray]:
    """Build an encoder that returns the same ids as the ``tokenizers`` library, without adding special tokens.

    Plain byte-level BPE uses ``tiktoken``, which produces identical ids about ten times faster. The encoder is not
    cached because its tables are large and Python workers are reused across tasks, so build it once per task.
    """

    def encode_with_tokenizers(text: str) -> np.ndarray:
        return np.array(
            load_tokenizer(definition).encode(text, add_special_tokens=False).ids,
            np.uint32,
        )

    spec = json.loads(definition)
    if not _is_plain_byte_level(spec):
        return encode_with_tokenizers

    char_to_byte = {character: byte for byte, character in enumerate(byte_alphabet())}
    added_tokens = {token["content"]: token["id"] for token in spec["added_tokens"]}
    vocabulary = spec["model"]["vocab"].items()
    ranks = {
        bytes(map(char_to_byte.get, token)): rank
        for token, rank in vocabulary
        if token not in added_tokens
    }
    encoding = tiktoken.Encoding(
        "bpe",
        pat_str=_BYTE_LEVEL_PATTERN,
        mergeable_ranks=ranks,
        special_tokens=added_tokens,
    )

    def encode_with_tiktoken(text: str) -> np.ndarray:
        try:
            return encoding.encode_to_numpy(text, allowed_special="all")
        except ValueError:
            # tiktoken's regex engine fails on a run of about a million characters of the same class.
            return encode_with_tokenizers(text)

    return encode_with_tiktoken


def _is_plain_byte_level(spec: dict) -> bool:
    """Return whether the spec is a byte-level BPE with no extra text processing and ids increasing in merge order."""
    model = spec["model"]
    pre_tokenizer = spec["pre_tokenizer"] or {}
    model_options = ("dropout", "continuing_subword_prefix", "end_of_word_suffix")
    token_options = ("single_word", "lstrip", "rstrip")
    return (
        model["type"] == "BPE"
        and spec["normalizer"] is None
        and pre_tokenizer.items()
        >= {("type", "ByteLevel"), ("add_prefix_space", False), ("use_regex", True)}
        and not any(map(model.get, model_options))
        and not any(
            token[option] for token in spec["added_tokens"] for option in token_options
        )
        and all(
            a < b
            for a, b in pairwise(
                model["vocab"]["".join(pair)] for pair in merge_pairs(model)
            )
        )
    )
