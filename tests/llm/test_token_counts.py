import random

import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from tokenizers.models import WordPiece

from tabmill.llm.queries import PIECE_VOCABULARY
from tabmill.llm.token_counts import (
    LongestMatchTrie,
    WordPieces,
    count_tokens,
    token_totals,
)
from tabmill.llm.vocabularies import resolve_tokenizer_path
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, generate_prose
from tests.support import get_physical_plan

PIECES = st.frozensets(st.text("abé", min_size=1, max_size=4), max_size=25)


def greedy_count(word, pieces):
    count, start, vocab = 0, 0, pieces.starting
    while start < len(word):
        match_ends = [
            end
            for end in range(start + 1, min(start + 20, len(word)) + 1)
            if word[start:end] in vocab
        ]
        if not match_ends:
            return 0
        count, start, vocab = count + 1, max(match_ends), pieces.continuing
    return count


@settings(max_examples=200)
@given(
    PIECES,
    PIECES,
    st.lists(st.text("abé", min_size=1, max_size=12), min_size=1),
    st.sampled_from([1, 20]),
)
def test_trie_counts_match_greedy_tokenization(starting, continuing, words, repeats):
    pieces = WordPieces(starting | {"a"}, continuing | {"a", "b"})
    counts = LongestMatchTrie(pieces).count(pa.array(words * repeats))
    assert counts.tolist() == [greedy_count(word, pieces) for word in words] * repeats


def test_trie_counts_match_reference_wordpiece_model(tmp_path):
    pieces = WordPieces.read(resolve_tokenizer_path(PIECE_VOCABULARY))
    vocab = sorted(
        {
            "[UNK]",
            *filter(str.isalpha, pieces.starting),
            *(f"##{piece}" for piece in pieces.continuing),
        }
    )
    (tmp_path / "vocab.txt").write_text("\n".join(vocab), "utf-8")
    model = WordPiece(
        {token: token_id for token_id, token in enumerate(vocab)}, unk_token="[UNK]"
    )
    words = generate_prose(random.Random(3), 2000).split()
    counts = LongestMatchTrie(WordPieces.read(str(tmp_path / "vocab.txt"))).count(
        pa.array(words)
    )
    assert counts.tolist() == [len(model.tokenize(word)) for word in words]


def test_counts_tokens_for_all_rows_in_one_pass_without_shuffle(spark):
    pieces = WordPieces.read(resolve_tokenizer_path(PIECE_VOCABULARY))
    rows = [
        *enumerate(
            [
                *EDGE_CASE_TEXTS,
                generate_prose(random.Random(4), 300),
                "\U000f0000 known",
            ]
        ),
        (3, "x"),
        (None, "no id"),
    ]
    counts_df = count_tokens(
        documents(spark, rows).withColumn("n_tokens", F.lit("stale")), pieces
    )
    assert (
        "Exchange" not in get_physical_plan(counts_df)
        and get_physical_plan(counts_df).count("over_slices(") == 1
    )
    actual = counts_df.collect()
    for row in actual:
        counts = [greedy_count(word, pieces) for word in (row.text or "").split()]
        n_unknown = counts.count(0)
        assert (row.n_words, row.n_tokens, row.n_unknown) == (
            len(counts),
            sum(counts) + n_unknown,
            n_unknown,
        )
    totals = token_totals(counts_df).first()
    assert (totals.documents, totals.n_tokens) == (
        len(rows),
        sum(row.n_tokens for row in actual),
    )
    assert tuple(token_totals(count_tokens(documents(spark, []), pieces)).first()) == (
        0,
        0,
        0,
        0,
    )
