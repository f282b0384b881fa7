"""Queries that run each corpus operator on the full tables of a data directory, with production parameters."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tabmill.llm.bpe import Lexicon
from tabmill.llm.embedding_dedup import cluster_duplicate_embeddings
from tabmill.llm.licenses import scan_licenses
from tabmill.llm.line_dedup import remove_repeated_chunks
from tabmill.llm.near_dedup import SimilaritySettings, near_duplicate_groups
from tabmill.llm.neighbours import nearest_neighbours
from tabmill.llm.packing import pack_documents, explode_pieces
from tabmill.llm.quality import score_documents
from tabmill.llm.sharding import document_size, shard_documents
from tabmill.llm.token_counts import COUNT_COLUMNS, WordPieces, count_tokens
from tabmill.llm.vocabularies import resolve_tokenizer_path
from tabmill.sources.inputs import read_table, repartition_small_scan

PACKING_TOKENIZER = "byte_bpe_50k.json"
WORD_TOKENIZER = "word_bpe_49k.json"
PIECE_VOCABULARY = "piece_bpe_32k.model"


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read all documents, repartitioning if there are too few files to use every core."""
    return repartition_small_scan(read_table(spark, data_dir, "documents"), "doc_id")


def is_held_out() -> Column:
    """Flag the 20% of documents held out for evaluating the quality classifier."""
    return F.crc32(F.col("doc_id").cast("string")) % 5 == 0


def training_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the labels in the quality classifier's training split."""
    return read_table(spark, data_dir, "labels").filter(~is_held_out())


def pieces_with_checksums(sequences: DataFrame) -> DataFrame:
    """Explode packed sequences into pieces, each with a checksum of its token ids."""
    checksum = F.crc32("token_ids").alias("ids_crc32")
    pieces = explode_pieces(sequences)
    return pieces.select(
        "doc_id",
        "start",
        "length",
        checksum,
        "doc_tokens",
        "sequence_id",
        "offset",
        "token_ids",
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack documents into sequences of at most 1,024 tokens and return the position of each piece."""
    sequences = pack_documents(
        read_table(spark, data_dir, "documents"),
        resolve_tokenizer_path(PACKING_TOKENIZER),
    )
    return pieces_with_checksums(sequences).drop("token_ids")


def bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count, with digests of its token ids and decoded text."""
    docs = read_documents(spark, data_dir)
    lexicon = Lexicon.build(docs, resolve_tokenizer_path(WORD_TOKENIZER))
    return docs.select("doc_id", lexicon.round_trip().alias("coded")).select(
        "doc_id",
        F.size("coded.ids").cast("bigint").alias("n_tokens"),
        F.sha2(F.concat_ws(" ", F.col("coded.ids").cast("array<string>")), 256).alias(
            "ids_sha256"
        ),
        F.sha2("coded.decoded", 256).alias("decoded_sha256"),
    )


def balanced_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign documents to eight shards of roughly equal byte size, partitioned by language and length.

    Source is excluded from the sharding dimensions so that every shard contains a mix of all sources.
    """
    return shard_documents(
        read_table(spark, data_dir, "documents"), ["lang", "n_chars"], shards=8
    ).select(
        "doc_id",
        document_size().alias("size"),
        F.crc32(F.coalesce("text", F.lit(""))).alias("text_crc32"),
        F.lit("bytes").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def license_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the licences declared in each document, with the matching sentences."""
    return scan_licenses(read_documents(spark, data_dir))


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's probability of being high quality and whether it was held out from training."""
    scored = score_documents(
        read_documents(spark, data_dir), training_labels(spark, data_dir)
    )
    return scored.select(
        "doc_id", is_held_out().alias("held_out"), "score", "predicted"
    )


def word_piece_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the words, greedily matched word pieces and unknown words in each document."""
    vocabulary = WordPieces.read(resolve_tokenizer_path(PIECE_VOCABULARY))
    return count_tokens(read_documents(spark, data_dir), vocabulary).select(
        "doc_id", *COUNT_COLUMNS
    )


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the top 20 neighbours by inner product among all embeddings, for each id divisible by 20."""
    vectors = read_table(spark, data_dir, "embeddings")
    return nearest_neighbours(vectors, vectors.filter(F.col("vec_id") % 20 == 0), k=20)


def duplicate_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster embeddings connected by a cosine similarity of at least 0.95."""
    return cluster_duplicate_embeddings(
        read_table(spark, data_dir, "embeddings"), threshold=0.95
    )


def texts_without_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove line chunks from each document's text that already appear earlier in the corpus."""
    return remove_repeated_chunks(read_documents(spark, data_dir))


def duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents whose three-word shingles have a Jaccard similarity of at least 0.85."""
    return near_duplicate_groups(
        read_documents(spark, data_dir),
        SimilaritySettings(shingle_words=3, threshold=0.85),
    )
