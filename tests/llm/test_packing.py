import random
from collections import Counter
from pathlib import Path

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tabmill.llm.packing import (
    TOKEN_ID_DTYPE,
    best_fit_decreasing,
    pack_documents,
    explode_pieces,
)
from tabmill.llm.queries import PACKING_TOKENIZER, WORD_TOKENIZER
from tabmill.llm.vocabularies import build_text_encoder, resolve_tokenizer_path
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, generate_prose

TOKENIZER_PATH = resolve_tokenizer_path(PACKING_TOKENIZER)
DEFINITION = Path(TOKENIZER_PATH).read_text("utf-8")
LIBRARY = Tokenizer.from_file(TOKENIZER_PATH)
ENCODE = build_text_encoder(DEFINITION)


def reference_token_ids(text):
    return LIBRARY.encode(text or "", add_special_tokens=False).ids


@settings(max_examples=200)
@given(
    st.integers(1, 40).flatmap(
        lambda size: st.tuples(st.just(size), st.lists(st.integers(1, size)))
    )
)
def test_segment_tree_best_fit_matches_linear_search(case):
    capacity, lengths = case
    loads = []
    for length in sorted(lengths, reverse=True):
        if feasible_loads := [load for load in loads if load + length <= capacity]:
            loads[loads.index(max(feasible_loads))] += length
        else:
            loads.append(length)
    bins = best_fit_decreasing(lengths, capacity)
    assert sorted(item for bin_items in bins for item in bin_items) == list(
        range(len(lengths))
    )
    assert sorted(
        sum(lengths[item] for item in bin_items) for bin_items in bins
    ) == sorted(loads)


@settings(max_examples=300)
@given(
    st.text()
    | st.lists(st.sampled_from([*" \n\t'sdé1.", "ll", "the", "<|endoftext|>"])).map(
        "".join
    )
)
def test_fast_encoder_matches_reference_tokenizer(text):
    assert ENCODE(text).tolist() == reference_token_ids(text)


def test_encoding_falls_back_when_fast_encoder_fails():
    text = " " * 1_000_001 + "end"
    assert LIBRARY.decode(ENCODE(text).tolist()) == text


def test_tokenizer_without_fast_path_uses_tokenizers_library():
    path = resolve_tokenizer_path(WORD_TOKENIZER)
    expected = (
        Tokenizer.from_file(path)
        .encode(EDGE_CASE_TEXTS[4], add_special_tokens=False)
        .ids
    )
    assert (
        build_text_encoder(Path(path).read_text("utf-8"))(EDGE_CASE_TEXTS[4]).tolist()
        == expected
    )


def test_packing_is_lossless_dense_and_independent_of_partitioning(spark):
    rng = random.Random(1)
    texts = [
        *EDGE_CASE_TEXTS,
        " a" * 63,
        " a" * 127,
        *(generate_prose(rng, rng.randint(1, 60)) for _ in range(600)),
    ]
    docs = documents(spark, enumerate(texts))
    pieces = sorted(
        explode_pieces(
            pack_documents(docs, TOKENIZER_PATH, capacity=64, pool_documents=250)
        ).collect()
    )

    tokens_by_doc = {doc_id: [] for doc_id in range(len(texts))}
    for piece in pieces:
        assert piece.start == len(tokens_by_doc[piece.doc_id])
        assert piece.length == min(64, piece.doc_tokens - piece.start)
        tokens_by_doc[piece.doc_id] += np.frombuffer(
            piece.token_ids, TOKEN_ID_DTYPE
        ).tolist()
    assert list(tokens_by_doc.values()) == [
        [*reference_token_ids(text), 0] for text in texts
    ]

    sequence_lengths = Counter()
    for piece in sorted(pieces, key=lambda piece: piece.offset):
        assert piece.offset == sequence_lengths[piece.sequence_id]
        sequence_lengths[piece.sequence_id] += piece.length
    assert (
        max(sequence_lengths.values()) == 64
        and sequence_lengths.total() / (64 * len(sequence_lengths)) > 0.98
    )

    repacked_df = pack_documents(
        docs.repartition(5), TOKENIZER_PATH, capacity=64, pool_documents=250
    )
    assert sorted(explode_pieces(repacked_df).collect()) == pieces


def test_packs_duplicate_rows_and_null_ids(spark):
    docs = documents(spark, [(7, "same")] * 25 + [(None, "other")])
    pieces = explode_pieces(
        pack_documents(docs, TOKENIZER_PATH, capacity=8, pool_documents=4)
    ).collect()
    assert Counter(piece.doc_id for piece in pieces) == {7: 25, None: 1}
    assert len({(piece.sequence_id, piece.offset) for piece in pieces}) == 26


def test_empty_input_returns_no_rows_and_zero_capacity_raises(spark):
    assert pack_documents(documents(spark, []), TOKENIZER_PATH).collect() == []
    with pytest.raises(ValueError, match="capacity"):
        pack_documents(documents(spark, []), TOKENIZER_PATH, capacity=0)
