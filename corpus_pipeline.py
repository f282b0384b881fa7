"""Turn raw documents into packed training sequences: quality filtering, line dedup, near-dedup and packing.

Each stage takes a session, the previous stage's output and the data directory. All stages but the last
preserve their input columns. Null text is treated as empty, and empty input produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession

from tabmill.llm.line_dedup import drop_repeated_lines
from tabmill.llm.near_dedup import SimilaritySettings, drop_near_duplicates
from tabmill.llm.packing import pack_documents
from tabmill.llm.quality import (
    QualityModel,
    filter_by_quality_score,
    compute_document_statistics,
)
from tabmill.llm.queries import (
    PACKING_TOKENIZER,
    pieces_with_checksums,
    read_documents,
    training_labels,
)
from tabmill.llm.vocabularies import resolve_tokenizer_path
from tabmill.sources.inputs import read_table, repartition_small_scan
from tabmill.workspace import materialize_to_parquet


def filter_by_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter documents with a quality classifier trained on the labelled documents in ``sf_dir``."""
    model = QualityModel.fit(
        compute_document_statistics(read_documents(spark, sf_dir)),
        training_labels(spark, sf_dir),
    )
    return filter_by_quality_score(docs, model)


def dedup_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove duplicate chunks of lines, update ``n_chars``, and drop documents that contained only duplicates."""
    return drop_repeated_lines(repartition_small_scan(docs, "doc_id"))


def dedup_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the smallest ``doc_id`` in each near-duplicate cluster (five-word shingles, similarity >= 0.8)."""
    return drop_near_duplicates(
        repartition_small_scan(docs, "doc_id"),
        SimilaritySettings(shingle_words=5, threshold=0.8),
    )


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document piece, with its ``token_ids`` and position in a sequence of up to 1,024 tokens."""
    return pieces_with_checksums(
        pack_documents(docs, resolve_tokenizer_path(PACKING_TOKENIZER))
    )


STAGES = [
    ("quality_classifier", filter_by_quality),
    ("line_dedup", dedup_lines),
    ("minhash_near_dedup", dedup_documents),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materializing each stage's output to Parquet."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = materialize_to_parquet(stage(spark, docs, sf_dir), name)
    return docs
