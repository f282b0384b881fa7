import random

import pytest
from pyspark.sql import functions as F

from tabmill.llm import line_dedup
from tabmill.llm.line_dedup import (
    ChunkingSettings,
    drop_repeated_lines,
    remove_repeated_chunks,
)
from tests.llm.corpus import (
    CONFLICTING_COLUMNS,
    EDGE_CASE_TEXTS,
    documents,
    generate_prose,
)
from tests.support import evaluate_column_function

RNG = random.Random(7)


def lines(count):
    return [generate_prose(RNG, 8) for _ in range(count)]


PASSAGE = lines(40)
PARAGRAPH = generate_prose(RNG, 51)
FOOTER = "See the index for more pages."
ORIGINAL = lines(9)
TEXTS = [
    *("\n".join([*lines(shift), *PASSAGE, *lines(3)]) for shift in range(4)),
    "\n".join(ORIGINAL),
    "\n".join(ORIGINAL),
    *("\n\n".join([*lines(2), PARAGRAPH, *lines(2), FOOTER]) for _ in range(2)),
    "\n".join(lines(12) * 3),
    "}\n}",
    "}\n}",
    "same line\n" * 5000,
    *EDGE_CASE_TEXTS,
]


def compute_chunks(spark, texts, settings):
    return evaluate_column_function(
        spark, lambda text: settings.chunks(F.split(text, "\n")), texts
    )


def find_long_runs(doc_lines):
    """Return (start, line count) for each run of over 50 words that starts and ends on a non-blank line.

    Runs are capped at 60 lines, which is enough for these tests.
    """
    word_counts = [len(line.encode().split()) for line in doc_lines]
    return [
        (start, end - start + 1)
        for start in range(len(doc_lines))
        for end in range(start, min(start + 60, len(doc_lines)))
        if word_counts[start]
        and word_counts[end]
        and sum(word_counts[start : end + 1]) > 50
    ]


def find_duplicate_lines(spark, texts):
    """Return the line numbers to remove from each text by matching its chunks and long runs against earlier ones."""
    first_seen_ends, results = {}, []
    for doc_id, (text, chunks) in enumerate(
        zip(texts, compute_chunks(spark, texts, ChunkingSettings()))
    ):
        doc_lines = (text or "").split("\n")
        removed = set()
        for start, count in sorted([*(chunks or []), *find_long_runs(doc_lines)]):
            content = "\n".join(doc_lines[start : start + count])
            is_duplicate = first_seen_ends.setdefault(
                content, (doc_id, start + count)
            ) <= (doc_id, start)
            if is_duplicate and len(content.encode()) >= ChunkingSettings().least_bytes:
                removed.update(range(start, start + count))
        results.append(sorted(removed))
    return results


@pytest.fixture(scope="module")
def expected(spark):
    """Return the expected deduplicated text and removed line numbers for each document."""
    results = []
    for text, removed in zip(TEXTS, find_duplicate_lines(spark, TEXTS)):
        deduped = "\n".join(
            line for i, line in enumerate((text or "").split("\n")) if i not in removed
        )
        results.append((deduped if removed else text, removed))
    return results


@pytest.mark.parametrize("reach", [1, 3])
def test_chunks_cover_all_lines_and_boundaries_are_shift_invariant(spark, reach):
    starts = []
    for shift, chunks in enumerate(
        compute_chunks(spark, TEXTS[:4], ChunkingSettings(reach))
    ):
        assert [i for start, count in chunks for i in range(start, start + count)] == [
            *range(shift + 43)
        ]
        assert min(count for _, count in chunks) > reach
        starts.append(
            {start - shift for start, _ in chunks if reach < start - shift < 40 - reach}
        )
    assert len(starts[0]) > 2 and starts == [starts[0]] * 4


@pytest.mark.parametrize("hashes", ["real", "all colliding"])
def test_removes_later_chunks_only_when_byte_identical(
    spark, monkeypatch, expected, hashes
):
    if hashes != "real":
        monkeypatch.setattr(
            line_dedup, "_chunk_hash", lambda: F.xxhash64(F.lit("the same"))
        )
    actual = (
        remove_repeated_chunks(documents(spark, enumerate(TEXTS)))
        .orderBy("doc_id")
        .collect()
    )
    assert [(row.text, row.removed_lines) for row in actual] == expected
    assert actual[0].text == TEXTS[0] and all(
        len(row.removed_lines) == 40 for row in actual[1:4]
    )
    assert (actual[4].text, actual[5].text) == (TEXTS[4], "")
    assert actual[7].removed_lines == [4] and actual[7].text.endswith(FOOTER)
    assert actual[8].removed_lines == [*range(12, 36)]
    assert [row.text for row in actual[9:]] == [
        *TEXTS[9:11],
        "same line\n" * 26,
        *TEXTS[12:],
    ]
    assert {*"\n".join(row.text or "" for row in actual).split("\n")} == {
        *"\n".join(filter(None, TEXTS)).split("\n")
    }


def test_removes_entire_duplicate_passage_over_fifty_words_between_unique_lines(
    spark, both_plans
):
    rng = random.Random(3)
    texts = []
    expected_removed = []
    uniform_counts = [[50 // count + 1] * count for count in range(2, 7)]
    for word_counts in [
        *uniform_counts * 5,
        [50, 1],
        [1, 50],
        [30, 30, 5, 5],
        [2, 60, 2],
        [26, 0, 0, 25],
        [1] * 51,
    ]:
        passage = [generate_prose(rng, n_words) for n_words in word_counts]
        texts += [
            "\n".join(
                [
                    *(generate_prose(rng, 8) for _ in range(shift)),
                    *passage,
                    generate_prose(rng, 8),
                ]
            )
            for shift in (2, 3)
        ]
        expected_removed += [[], [*range(3, 3 + len(word_counts))]]
    actual = (
        remove_repeated_chunks(documents(spark, enumerate(texts)))
        .orderBy("doc_id")
        .collect()
    )
    assert [row.removed_lines for row in actual] == expected_removed


def test_keeps_duplicate_two_line_passage_of_exactly_fifty_words(spark):
    rng = random.Random(4)
    passage = f"  {generate_prose(rng, 25)} \r\n\t{generate_prose(rng, 25)} "
    rows = [
        (doc_id, f"{generate_prose(rng, 8)}\n{passage}\n{generate_prose(rng, 8)}")
        for doc_id in range(2)
    ]
    assert sorted(remove_repeated_chunks(documents(spark, rows)).collect()) == [
        (*row, []) for row in rows
    ]


def test_removes_long_runs_with_an_earlier_non_overlapping_occurrence(spark):
    rng = random.Random(5)
    line_pool = [
        generate_prose(rng, n_words) for n_words in (0, 1, 5, 12, 20, 25, 26, 50, 51)
    ]
    texts = [
        "\n".join(rng.choices(line_pool, k=rng.randint(1, 6)) * rng.randint(1, 4))
        for _ in range(150)
    ]
    actual = (
        remove_repeated_chunks(documents(spark, enumerate(texts)))
        .orderBy("doc_id")
        .collect()
    )
    assert [row.removed_lines for row in actual] == find_duplicate_lines(spark, texts)


def test_drop_repeated_lines_preserves_schema_and_drops_only_emptied_documents(
    spark, both_plans
):
    rows = [
        (1, PARAGRAPH),
        (1, PARAGRAPH),
        (2, PARAGRAPH),
        (3, None),
        (4, ""),
        (None, f"Own line\n{PARAGRAPH}"),
    ]
    docs = documents(spark, rows).withColumns(
        {"n_chars": F.lit(-1), "removed_lines": F.lit("kept")}
    )
    cleaned_df = drop_repeated_lines(docs)
    assert cleaned_df.dtypes == docs.dtypes
    expected_rows = [
        (None, "Own line", 8),
        (1, PARAGRAPH, -1),
        (1, PARAGRAPH, -1),
        (3, None, -1),
        (4, "", -1),
    ]
    assert cleaned_df.orderBy("doc_id").collect() == [
        (i, text, *CONFLICTING_COLUMNS, size, "kept") for i, text, size in expected_rows
    ]


def test_empty_input_returns_no_rows(spark):
    assert remove_repeated_chunks(documents(spark, [])).collect() == []
