import random
import re
from collections import Counter, defaultdict

import pytest

from tabmill.llm.sharding import shard_documents, write_shards
from tests.llm.corpus import (
    CONFLICTING_COLUMNS,
    EDGE_CASE_TEXTS,
    generate_prose,
    with_conflicting_columns,
)
from tests.support import NAN, get_physical_plan, table


def make_corpus_df(spark, rows):
    return with_conflicting_columns(
        table(spark, "doc_id bigint, text string, source string, age double", rows)
    )


def shard_bytes(rows):
    sizes = Counter()
    for row in rows:
        sizes[row.shard] += len((row.text or "").encode()) + 1
    return sizes


def assert_contiguous_slots(rows):
    for shard, count in Counter(row.shard for row in rows).items():
        assert sorted(row.slot for row in rows if row.shard == shard) == list(
            range(count)
        )


def test_shards_are_balanced_with_skewed_sources_and_many_duplicates(spark, tmp_path):
    rng = random.Random(5)
    texts = [
        *EDGE_CASE_TEXTS[:-1],
        *(generate_prose(rng, rng.randint(1, 40)) for _ in range(1500)),
    ]
    texts += [*texts[:200], *["one text a thousand times " * 6] * 1000]
    ages = [None, NAN, float("inf"), *range(50)]
    sources = ["hot", "hot", "hot", "a", "b", None]
    rows = [
        (doc_id, text, rng.choice(sources), rng.choice(ages))
        for doc_id, text in enumerate(texts)
    ]
    rows += [rows[20], (None, "no id", None, None)]
    sharded_df = shard_documents(
        make_corpus_df(spark, rows), ["source", "age"], shards=5
    )
    assert not re.search(
        "Python|Pandas|Arrow|SinglePartition", get_physical_plan(sharded_df)
    )

    actual = sharded_df.collect()
    assert Counter(row[:3] for row in actual) == Counter(row[:3] for row in rows)
    assert [actual[0][name] for name in CONFLICTING_COLUMNS] == list(
        CONFLICTING_COLUMNS
    )
    assert_contiguous_slots(actual)
    sizes = shard_bytes(actual)
    assert sizes == {
        shard: pytest.approx(sizes.total() / 5, rel=0.02) for shard in range(5)
    }
    shards_by_text = defaultdict(set)
    for row in actual:
        shards_by_text[row.text].add(row.shard)
    assert [text for text, shards in shards_by_text.items() if len(shards) > 1] == [
        texts[-1]
    ]
    assert {
        row.shard: row.bytes
        for row in write_shards(sharded_df, str(tmp_path / "shards")).collect()
    } == sizes


def test_splits_each_node_at_median_of_widest_dimension(spark):
    """After the first split, the left half is widest in y. The right half has constant y, so it is widest in x."""
    points = [(x, x % 2 * 10 if x < 4 else 5) for x in range(8)]
    docs = table(
        spark,
        "doc_id bigint, text string, x int, y int",
        [(x, f"text {x}", x, y) for x, y in points],
    )
    actual = shard_documents(docs, ["x", "y"], target_bytes=14).orderBy("x").collect()
    assert [row.shard for row in actual] == [0, 1, 0, 1, 2, 2, 3, 3]


@pytest.mark.parametrize("count", [0, 1])
def test_fewer_rows_than_shards(spark, count):
    actual = shard_documents(
        make_corpus_df(spark, [(1, None, None, None)] * count), "age", shards=2
    ).collect()
    assert len(actual) == count and all(
        row.shard in (0, 1) and row.slot == 0 for row in actual
    )
