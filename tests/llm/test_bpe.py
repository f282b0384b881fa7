import random
from pathlib import Path

import pyarrow as pa
import pyarrow.compute as pc
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tabmill.llm.bpe import Lexicon
from tabmill.llm.queries import PACKING_TOKENIZER, WORD_TOKENIZER
from tabmill.llm.transducer import Transducer, compile_transducer
from tabmill.llm.vocabularies import resolve_tokenizer_path
from tabmill.llm.word_bpe import WordBpe, load_word_bpe
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, generate_prose

TOKENIZER_PATH = resolve_tokenizer_path(WORD_TOKENIZER)
DEFINITION = Path(TOKENIZER_PATH).read_text("utf-8")
LIBRARY = Tokenizer.from_file(TOKENIZER_PATH)
WORDS = st.text("abé", max_size=5)


def reference_token_ids(text):
    return LIBRARY.encode(text or "", add_special_tokens=False).ids


def build_transducer(folder, entries):
    (folder / "lexicon").write_bytes(compile_transducer(entries))
    return Transducer.open(str(folder / "lexicon"))


@settings(max_examples=150)
@given(
    st.dictionaries(WORDS, st.lists(st.integers(0, 3), max_size=3)),
    st.lists(WORDS, min_size=1),
)
def test_transducer_lookup_matches_dict(tmp_path_factory, entries, extra_words):
    words = [*entries, *extra_words]
    ids, known = build_transducer(
        tmp_path_factory.mktemp("lexicon"), entries
    ).translate(pa.array(words))
    assert [
        word_ids if is_known else None
        for word_ids, is_known in zip(ids.tolist(), known)
    ] == [*map(entries.get, words)]


def test_transducer_shares_common_suffixes(tmp_path):
    stems = {"walk": [1], "talk": [2], "balk": [3, 4]}
    suffixes = {"ing": [8], "ed": [9]}
    entries = {
        stem + suffix: stem_ids + suffix_ids
        for stem, stem_ids in stems.items()
        for suffix, suffix_ids in suffixes.items()
    }
    assert len(build_transducer(tmp_path, entries).targets) == len(
        "wtb" + "alk" + "ing" + "ed" + " "
    )


@settings(max_examples=400)
@given(
    st.text()
    | st.text(st.characters(max_codepoint=0x17F))
    | st.text("aAbéÉ's.!1 \ń", max_size=90)
)
def test_word_bpe_token_ids_match_reference_tokenizer(text):
    tokenizer = load_word_bpe(DEFINITION)
    words = tokenizer.words(pc.ascii_split_whitespace(pa.array([text])).flatten())
    assert tokenizer.merge(words.flatten()).flatten().tolist() == reference_token_ids(
        text
    )


def test_decoding_skips_invalid_token_ids():
    ids = pa.array([[1, 10**6, -5, None, 2], None, []], pa.list_(pa.int32()))
    assert load_word_bpe(DEFINITION).spell(ids).tolist() == [
        LIBRARY.decode([1, 10**6, 2]),
        "",
        "",
    ]


def test_rejects_tokenizer_without_end_of_word_suffix():
    with pytest.raises(ValueError, match="word ends"):
        WordBpe(Path(resolve_tokenizer_path(PACKING_TOKENIZER)).read_text("utf-8"))


@pytest.mark.parametrize("learned_rows", [0, 30])
def test_encode_and_decode_match_reference_regardless_of_lexicon(spark, learned_rows):
    rng = random.Random(2)
    rows = [
        *enumerate([*EDGE_CASE_TEXTS, *(generate_prose(rng, 80) for _ in range(40))]),
        (3, "x"),
        (None, "no id"),
    ]
    lexicon = Lexicon.build(
        documents(spark, rows[:learned_rows]), TOKENIZER_PATH, size=300
    )
    results = (
        documents(spark, rows)
        .select("text", lexicon.round_trip(), lexicon.decode(lexicon.encode()))
        .collect()
    )
    assert len(results) == len(rows)
    for text, (ids, decoded), decoded_separately in results:
        assert ids == reference_token_ids(text)
        assert (
            decoded
            == decoded_separately
            == LIBRARY.decode(ids, skip_special_tokens=False)
        )
    assert documents(spark, []).select(lexicon.encode()).collect() == []
