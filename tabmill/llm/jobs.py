"""Entry points for the corpus operators. Each reads Parquet and writes to a directory that must not already exist."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from tabmill.llm import (
    embedding_dedup,
    line_dedup,
    near_dedup,
    neighbours,
    packing,
    quality,
    sharding,
)
from tabmill.llm.bpe import Lexicon
from tabmill.llm.licenses import scan_licenses
from tabmill.llm.line_dedup import ChunkingSettings
from tabmill.llm.near_dedup import SimilaritySettings
from tabmill.llm.token_counts import (
    COUNT_COLUMNS,
    WordPieces,
    count_tokens,
    token_totals,
)
from tabmill.sources.inputs import Source, TableInput
from tabmill.sources.sinks import write_parquet

_read_table = TableInput().open


def pack(
    spark: SparkSession, docs: Source, tokenizer: str, output: str, capacity: int = 1024
) -> DataFrame:
    """Tokenize the documents with a tokenizer.json and pack them into sequences."""
    return write_parquet(
        packing.pack_documents(_read_table(spark, docs), tokenizer, capacity), output
    )


def encode(spark: SparkSession, docs: Source, tokenizer: str, output: str) -> DataFrame:
    """Write each document's token IDs, using a BPE tokenizer with end-of-word markers."""
    docs = _read_table(spark, docs)
    return write_parquet(
        docs.select("doc_id", Lexicon.build(docs, tokenizer).encode().alias("ids")),
        output,
    )


def shard(
    spark: SparkSession,
    docs: Source,
    output: str,
    by: Sequence[str] = ("lang", "n_chars"),
    target_bytes: int = 1 << 30,
) -> DataFrame:
    """Write the documents as shards of roughly equal byte size, clustered by metadata."""
    return sharding.write_shards(
        sharding.shard_documents(_read_table(spark, docs), by, target_bytes), output
    )


def find_licenses(spark: SparkSession, docs: Source, output: str) -> DataFrame:
    """Write the licences detected in each document and return document counts by category and licences."""
    return (
        write_parquet(scan_licenses(_read_table(spark, docs)), output)
        .groupBy("category", "licenses")
        .count()
    )


def score_quality(
    spark: SparkSession, docs: Source, labels: Source, output: str
) -> DataFrame:
    """Train on the labelled documents and write a quality score for every document."""
    return write_parquet(
        quality.score_documents(_read_table(spark, docs), _read_table(spark, labels)),
        output,
    )


def count_word_pieces(
    spark: SparkSession,
    docs: Source,
    vocabulary: str,
    output: str,
    by: Sequence[str] = (),
) -> DataFrame:
    """Write each document's WordPiece token counts and return the totals by group."""
    counts_df = count_tokens(_read_table(spark, docs), WordPieces.read(vocabulary))
    return token_totals(
        write_parquet(counts_df.select("doc_id", *by, *COUNT_COLUMNS), output), by
    )


def search(
    spark: SparkSession, vectors: Source, queries: Source, output: str, k: int = 20
) -> DataFrame:
    """Write the top ``k`` neighbours of each query vector by inner product."""
    return write_parquet(
        neighbours.nearest_neighbours(
            _read_table(spark, vectors), _read_table(spark, queries), k
        ),
        output,
    )


def dedup_embeddings(
    spark: SparkSession, vectors: Source, output: str, threshold: float = 0.95
) -> DataFrame:
    """Write each vector's near-duplicate cluster assignment."""
    return write_parquet(
        embedding_dedup.cluster_duplicate_embeddings(
            _read_table(spark, vectors), threshold
        ),
        output,
    )


def dedup_lines(
    spark: SparkSession,
    docs: Source,
    output: str,
    chunking: ChunkingSettings = ChunkingSettings(),
) -> DataFrame:
    """Deduplicate chunks of lines across the corpus and write the cleaned documents."""
    return write_parquet(
        line_dedup.drop_repeated_lines(_read_table(spark, docs), chunking), output
    )


def dedup_documents(
    spark: SparkSession,
    docs: Source,
    output: str,
    likeness: SimilaritySettings = SimilaritySettings(),
) -> DataFrame:
    """Write one document from each near-duplicate cluster."""
    return write_parquet(
        near_dedup.drop_near_duplicates(_read_table(spark, docs), likeness), output
    )


JOBS = {
    "pack": pack,
    "encode": encode,
    "shard": shard,
    "licenses": find_licenses,
    "quality": score_quality,
    "count-tokens": count_word_pieces,
    "search": search,
    "dedup-embeddings": dedup_embeddings,
    "dedup-lines": dedup_lines,
    "dedup-documents": dedup_documents,
}
