import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from tabmill.llm.arrays import KeyTable
from tabmill.llm.tasks import iter_text_slices
from tabmill.llm.words import hash_words, split_words

KEYS = st.integers(0, 2**39 - 1) | st.integers(0, 300)


@settings(max_examples=100)
@given(st.dictionaries(KEYS, st.integers(0, 2**24 - 1), max_size=200), st.lists(KEYS))
def test_key_table_lookup_matches_dict(entries, extra_keys):
    keys = [*entries, *extra_keys]
    assert KeyTable.of(entries).get(np.array(keys, np.int64)).tolist() == [
        entries.get(key, -1) for key in keys
    ]


@settings(max_examples=100)
@given(st.lists(st.text("aé\0 \t\n\x0b\xa0", max_size=40), min_size=1))
def test_words_split_on_ascii_whitespace_and_hash_without_collisions(texts):
    words, offsets = split_words(pa.array(["skipped", *texts])[1:])
    actual = [
        [word.encode() for word in words[start:end].tolist()]
        for start, end in zip(offsets, offsets[1:])
    ]
    assert actual == [text.encode().split() for text in texts]
    hashes = hash_words(words).tolist()
    assert (
        len(set(hashes))
        == len(set(words.tolist()))
        == len(set(zip(hashes, words.tolist())))
    )


def test_iter_text_slices_preserves_texts_and_order():
    texts = ["", "a" * 25, "b", "", "c" * 9, "d" * 9, ""]
    slices = [
        text_slice.tolist()
        for text_slice in iter_text_slices(pa.array(texts), slice_bytes=10)
    ]
    assert sum(slices, []) == texts and len(slices) > 2
