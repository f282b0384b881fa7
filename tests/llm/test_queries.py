"""Check each query on the full test tables against a brute-force reference or held-out labels."""

import zlib
from collections import Counter, defaultdict
from hashlib import sha256

import numpy as np
import pandas as pd
import pytest
from tokenizers import Tokenizer

from tabmill.cli import main
from tabmill.llm import queries
from tabmill.llm.jobs import JOBS
from tabmill.llm.vocabularies import resolve_tokenizer_path
from tests.llm.corpus import min_reachable_nodes, shingle_set


@pytest.fixture(scope="module")
def texts(medium_dir):
    return (
        pd.read_parquet(f"{medium_dir}/documents.parquet")
        .set_index("doc_id")
        .text.fillna("")
        .to_dict()
    )


@pytest.fixture(scope="module")
def vectors(medium_dir):
    embeddings = (
        pd.read_parquet(f"{medium_dir}/embeddings.parquet")
        .set_index("vec_id")
        .embedding.dropna()
    )
    valid_embeddings = embeddings[
        [np.isfinite(vector).all() and vector.any() for vector in embeddings]
    ].sort_index()
    return valid_embeddings.index.to_numpy(), np.stack(valid_embeddings).astype(float)


def encode_texts(tokenizer_name, texts):
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path(tokenizer_name))
    encodings = tokenizer.encode_batch_fast(
        list(texts.values()), add_special_tokens=False
    )
    return tokenizer, {
        doc_id: encoding.ids for doc_id, encoding in zip(texts, encodings)
    }


def test_packed_pieces_cover_all_tokens_with_little_padding(spark, medium_dir, texts):
    tokens_by_doc = {
        doc_id: np.array([*ids, 0], "<u4")
        for doc_id, ids in encode_texts(queries.PACKING_TOKENIZER, texts)[1].items()
    }
    pieces = queries.packed_pieces(spark, medium_dir).collect()
    windows = [
        (doc_id, start, ids[start : start + 1024])
        for doc_id, ids in tokens_by_doc.items()
        for start in range(0, len(ids), 1024)
    ]
    expected = [
        (doc_id, start, len(window), zlib.crc32(window), len(tokens_by_doc[doc_id]))
        for doc_id, start, window in windows
    ]
    assert sorted(piece[:5] for piece in pieces) == sorted(expected)
    assert (
        sum(map(len, tokens_by_doc.values()))
        / (1024 * len({piece.sequence_id for piece in pieces}))
        > 0.99
    )


def test_bpe_round_trip_digests_match_reference_tokenizer(spark, medium_dir, texts):
    tokenizer, tokens_by_doc = encode_texts(queries.WORD_TOKENIZER, texts)

    def compute_digests(ids):
        hash_inputs = (
            " ".join(map(str, ids)),
            tokenizer.decode(ids, skip_special_tokens=False),
        )
        return [sha256(text.encode()).hexdigest() for text in hash_inputs]

    expected = [
        (doc_id, len(ids), *compute_digests(ids))
        for doc_id, ids in tokens_by_doc.items()
    ]
    assert sorted(queries.bpe_round_trip(spark, medium_dir).collect()) == sorted(
        expected
    )


def test_eight_shards_are_balanced_with_contiguous_slots(spark, medium_dir, texts):
    actual = queries.balanced_shards(spark, medium_dir).toPandas()
    expected = {
        (doc_id, len(text.encode()) + 1, zlib.crc32(text.encode()))
        for doc_id, text in texts.items()
    }
    assert (
        len(actual) == len(texts)
        and set(zip(actual.doc_id, actual["size"], actual.text_crc32)) == expected
    )
    sizes = actual.groupby("shard")["size"].sum()
    assert (
        list(sizes.index) == list(range(8))
        and (sizes - sizes.mean()).abs().max() <= actual["size"].max()
    )
    assert all(
        sorted(slots) == list(range(len(slots)))
        for _, slots in actual.groupby("shard").slot
    )


def test_detects_all_license_notices_without_false_positives(spark, medium_dir, texts):
    notices = {
        "All-Rights-Reserved": "All rights reserved.",
        "Apache-2.0": "Licensed under the Apache License, Version 2.0.",
        "CC-BY-NC-4.0": "Licensed under CC BY-NC 4.0.",
        "GPL-3.0-only": "licensed under the GNU General Public License, version 3.",
        "MIT": "Released under the MIT",
    }
    actual = {
        row.doc_id: row.licenses
        for row in queries.license_findings(spark, medium_dir).collect()
    }
    assert actual == {
        i: [name for name, notice in notices.items() if notice in text]
        for i, text in texts.items()
    }


def test_quality_classifier_has_high_held_out_recall_for_both_classes(
    spark, medium_dir, texts
):
    scores = queries.quality_scores(spark, medium_dir).toPandas()
    assert dict(zip(scores.doc_id, scores.held_out)) == {
        i: zlib.crc32(str(i).encode()) % 5 == 0 for i in texts
    }
    labels = pd.read_parquet(f"{medium_dir}/labels.parquet")
    holdout = scores[scores.held_out & (scores.doc_id.map(texts) != "")].merge(labels)
    assert (holdout.predicted == holdout.quality).groupby(
        holdout.quality
    ).mean().min() > 0.95


def test_nearest_neighbour_recall_is_at_least_90_percent(spark, medium_dir, vectors):
    ids, matrix = vectors
    expected = set()
    for row in np.flatnonzero(ids % 20 == 0):
        nearest = [
            other
            for other in np.argsort(-matrix @ matrix[row], kind="stable")[:21]
            if other != row
        ]
        expected.update((ids[row], ids[other]) for other in nearest[:20])
    actual = {
        (row.query_id, row.vec_id)
        for row in queries.nearest_embeddings(spark, medium_dir).collect()
    }
    assert (
        len(actual) == len(expected) and len(actual & expected) / len(expected) >= 0.9
    )


def test_duplicate_embedding_link_counts_are_close_to_brute_force(
    spark, medium_dir, vectors
):
    ids, matrix = vectors
    normalized = matrix / np.linalg.norm(matrix, axis=1, keepdims=True)
    expected = np.concatenate(
        [
            (batch @ normalized.T >= 0.95).sum(axis=1) - 1
            for batch in np.array_split(normalized, 20)
        ]
    )
    actual = (
        queries.duplicate_embeddings(spark, medium_dir)
        .toPandas()
        .set_index("vec_id")
        .n_links[ids]
    )
    assert (actual <= expected).all() and actual.sum() >= 0.99 * expected.sum()


def test_duplicate_document_groups_match_brute_force(spark, medium_dir, texts):
    shingles_by_doc = {i: shingle_set(text, 3) for i, text in texts.items()}
    inverted_index = defaultdict(list)
    edges = []
    for doc_id, shingles in shingles_by_doc.items():
        for other_id, overlap in Counter(
            other_id for shingle in shingles for other_id in inverted_index[shingle]
        ).items():
            if 100 * overlap >= 85 * (
                len(shingles) + len(shingles_by_doc[other_id]) - overlap
            ):
                edges.append((doc_id, other_id))
        for shingle in shingles:
            inverted_index[shingle].append(doc_id)
    expected = [
        (i, len(shingles_by_doc[i]), root, i == root)
        for i, root in min_reachable_nodes(texts, edges).items()
    ]
    assert sorted(queries.duplicate_documents(spark, medium_dir).collect()) == sorted(
        expected
    )


def test_line_dedup_preserves_distinct_lines_and_deduplicates_long_lines(
    spark, medium_dir, texts
):
    deduped_rows = queries.texts_without_repeats(spark, medium_dir).collect()
    line_counts = Counter(
        line for row in deduped_rows for line in (row.text or "").split("\n") if line
    )
    assert len(deduped_rows) == len(texts) and set(line_counts) == {
        *"\n".join(texts.values()).split("\n")
    } - {""}
    assert all(
        count == 1 for line, count in line_counts.items() if len(line.split()) > 50
    )


def test_cli_token_counts_match_query(spark, medium_dir, texts, tmp_path):
    counts = sorted(queries.word_piece_counts(spark, medium_dir).collect())
    assert {row.doc_id: row.n_words for row in counts} == {
        i: len(text.split()) for i, text in texts.items()
    }
    inputs = [
        f"{medium_dir}/documents.parquet",
        resolve_tokenizer_path(queries.PIECE_VOCABULARY),
    ]
    main(["count-tokens", *inputs, f"{tmp_path}/counts"], JOBS)
    assert sorted(spark.read.parquet(f"{tmp_path}/counts").collect()) == counts
