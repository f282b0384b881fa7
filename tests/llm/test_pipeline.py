import random
import zlib

import numpy as np
from tokenizers import Tokenizer

import corpus_pipeline
from tabmill.llm.packing import TOKEN_ID_DTYPE
from tabmill.llm.queries import PACKING_TOKENIZER, quality_scores
from tabmill.llm.vocabularies import resolve_tokenizer_path
from tabmill.sources.inputs import read_table
from tests.llm.corpus import documents, replace_random_words, generate_prose
from tests.support import table


def write_data_folder(spark, data_dir, rows, labels):
    documents(spark, rows).write.parquet(f"{data_dir}/documents.parquet")
    table(spark, "doc_id bigint, quality int", labels).write.parquet(
        f"{data_dir}/labels.parquet"
    )
    return str(data_dir)


def test_pipeline_packs_filtered_deduplicated_text(spark, tmp_path):
    rng = random.Random(10)
    clean = [generate_prose(rng, rng.randint(120, 600)) for _ in range(120)]
    passage = generate_prose(rng, 60)
    # Simulate low-quality documents with uppercase text and excessive punctuation.
    low_quality = [
        generate_prose(rng, 100).upper().replace(" ", "!! ") for _ in range(40)
    ]
    rows = [
        *enumerate(clean[:-2]),
        (118, f"{clean[118]}\n{passage}"),
        (119, f"{passage}\n{clean[119]}"),
    ]
    rows += [
        (200, clean[0]),
        (201, replace_random_words(rng, clean[1], 1)),
        rows[2],
        (202, None),
        (203, ""),
        *enumerate(low_quality, 300),
    ]
    labels = [(doc_id, int(doc_id < 300)) for doc_id, _ in rows if doc_id % 10]

    tokens_by_doc = {}
    for piece in sorted(
        corpus_pipeline.run(
            spark, write_data_folder(spark, tmp_path, rows, labels)
        ).collect()
    ):
        assert (
            piece.ids_crc32 == zlib.crc32(piece.token_ids)
            and piece.offset + piece.length <= 1024
        )
        tokens_by_doc.setdefault(piece.doc_id, []).extend(
            np.frombuffer(piece.token_ids, TOKEN_ID_DTYPE).tolist()
        )
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path(PACKING_TOKENIZER))
    decoded_texts = {
        doc_id: tokenizer.decode(token_ids[:-1])
        for doc_id, token_ids in tokens_by_doc.items()
    }
    assert decoded_texts == dict(rows[:119]) | {119: clean[119], 202: "", 203: ""}


def test_pipeline_handles_empty_corpus(spark, tmp_path):
    assert (
        corpus_pipeline.run(spark, write_data_folder(spark, tmp_path, [], [])).collect()
        == []
    )


def test_quality_filter_keeps_positive_predictions_with_one_python_eval_node(
    spark, small_dir
):
    filtered_df = corpus_pipeline.filter_by_quality(
        spark, read_table(spark, small_dir, "documents"), small_dir
    )
    assert (
        filtered_df._jdf.queryExecution().sparkPlan().toString().count("EvalPython")
        == 1
    )
    expected_df = quality_scores(spark, small_dir).filter("predicted = 1")
    assert sorted(filtered_df.select("doc_id").collect()) == sorted(
        expected_df.select("doc_id").collect()
    )
