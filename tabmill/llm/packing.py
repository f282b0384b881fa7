"""Packs tokenized documents into training sequences using best-fit decreasing (Ding et al., 2024).

Documents are hash-partitioned into fixed-size pools, so each pool is a random sample of the corpus and packing
efficiency does not depend on input order or partitioning. This is the only shuffle. It moves raw text, which is
smaller than its token ids, and each task tokenizes and packs its pools in a streaming pass.
"""

import math
from collections import defaultdict
from collections.abc import Iterable, Iterator, Sequence
from itertools import batched, groupby
from operator import itemgetter
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from tabmill.llm.tasks import ship_package, sanitise_text
from tabmill.llm.vocabularies import build_text_encoder
from tabmill.settings import shuffle_partitions

TOKEN_ID_DTYPE = np.dtype("<u4")
"""Binary layout of ``token_ids``; decode with ``np.frombuffer(token_ids, TOKEN_ID_DTYPE)``."""

_PIECE_TYPE = pa.struct(
    [
        (name, pa.int64())
        for name in ("doc_id", "start", "length", "doc_tokens", "offset")
    ]
)
_SEQUENCE_SCHEMA = pa.schema(
    [
        ("sequence_id", pa.int64()),
        ("token_ids", pa.binary()),
        ("pieces", pa.list_(_PIECE_TYPE)),
    ]
)
_BATCH_SEQUENCES = 1024


class _Piece(NamedTuple):
    doc_id: int | None
    start: int
    doc_tokens: int
    ids: np.ndarray


def pack_documents(
    docs: DataFrame,
    tokenizer_path: str,
    capacity: int = 1024,
    separator_id: int = 0,
    pool_documents: int = 8192,
) -> DataFrame:
    """Return one row per sequence of at most ``capacity`` tokens: ``sequence_id``, ``token_ids`` and ``pieces``.

    Each document is encoded with the ``tokenizer.json`` at ``tokenizer_path`` and terminated with ``separator_id``.
    Only documents longer than a sequence are split, into full sequences and one remainder. Remainders are packed
    longest first, with ties broken by ``doc_id``. A null or empty text yields only the separator. Every row is
    packed, including duplicates, and a null ``doc_id`` stays null. Sequence ids are unique but not consecutive,
    and the result does not depend on partitioning.
    """
    if capacity < 1 or pool_documents < 1:
        raise ValueError("capacity and pool_documents must be at least 1.")
    spark = docs.sparkSession
    ship_package(spark)
    tokenizer_json = spark.sparkContext.broadcast(
        Path(tokenizer_path).read_text("utf-8")
    )

    def generate_sequences(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        encode = build_text_encoder(tokenizer_json.value)
        separator = np.array([separator_id], TOKEN_ID_DTYPE)
        documents = (
            (
                pool,
                doc_id,
                np.concatenate([encode(text.as_py()), separator], dtype=TOKEN_ID_DTYPE),
            )
            for batch in batches
            for pool, doc_id, text in zip(
                batch["pool"].tolist(), batch["doc_id"].tolist(), batch["text"]
            )
        )
        for pool, members in groupby(documents, itemgetter(0)):
            sequences = _pack_pool(
                map(itemgetter(1, 2), members), capacity, 2 * pool_documents
            )
            yield from (
                _build_sequence_row(pool << 32 | index, pieces)
                for index, pieces in enumerate(sequences)
            )

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in batched(generate_sequences(batches), _BATCH_SEQUENCES):
            yield pa.record_batch(list(zip(*rows)), _SEQUENCE_SCHEMA)

    num_pools = max(math.ceil(docs.count() / pool_documents), 1)
    return (
        docs.select(F.col("doc_id").cast("bigint"), sanitise_text().alias("text"))
        .withColumn("pool", F.pmod(F.xxhash64("doc_id", "text"), num_pools).cast("int"))
        .repartitionById(min(num_pools, shuffle_partitions(spark)), "pool")
        .sortWithinPartitions("pool", "doc_id", "text")
        .mapInArrow(pack_partition, from_arrow_schema(_SEQUENCE_SCHEMA))
    )


def explode_pieces(sequences: DataFrame) -> DataFrame:
    """Explode sequences into one row per piece, each with its own ``token_ids``.

    A piece spans ``length`` tokens from ``start`` in a ``doc_tokens``-token document, at ``offset`` in its sequence.
    """
    bytes_per_token = TOKEN_ID_DTYPE.itemsize
    piece_tokens = F.substring(
        "token_ids",
        F.col("offset") * bytes_per_token + 1,
        F.col("length") * bytes_per_token,
    )
    return sequences.select(F.inline("pieces"), "sequence_id", "token_ids").withColumn(
        "token_ids", piece_tokens
    )


class OpenBins:
    """Tracks bins with free space in a segment tree indexed by remaining capacity.

    Leaf ``c`` stores ``c`` if a bin has exactly that much free space, and 0 otherwise. Each internal node stores
    the maximum of its children, so a best-fit lookup takes ``log(capacity)`` steps regardless of the bin count.
    """

    def __init__(self, capacity: int):
        self._leaves = 1 << capacity.bit_length()
        self._tree = [0] * (2 * self._leaves)
        self._with_room: dict[int, list[int]] = defaultdict(list)

    def add(self, bin_id: int, free_space: int) -> None:
        """Register a bin with its remaining capacity."""
        self._with_room[free_space].append(bin_id)
        self._set(free_space, free_space)

    def take_tightest(self, length: int) -> tuple[int, int] | None:
        """Remove the best-fit bin for ``length`` and return its id and free space, or None if no bin fits."""
        if self._tree[1] < length:
            return None
        node = 1
        while node < self._leaves:
            node = 2 * node + (self._tree[2 * node] < length)
        free_space = node - self._leaves
        bin_id = self._with_room[free_space].pop()
        if not self._with_room[free_space]:
            self._set(free_space, 0)
        return bin_id, free_space

    def _set(self, free_space: int, value: int) -> None:
        node = self._leaves + free_space
        while node and self._tree[node] != value:
            self._tree[node] = value
            value = max(value, self._tree[node ^ 1])
            node //= 2


def best_fit_decreasing(lengths: Sequence[int], capacity: int) -> list[list[int]]:
    """Pack items with lengths from 1 to ``capacity`` into bins and return the item indices in each bin."""
    bins: list[list[int]] = []
    open_bins = OpenBins(capacity)
    for index in sorted(range(len(lengths)), key=lambda i: -lengths[i]):
        bin_id, free_space = open_bins.take_tightest(lengths[index]) or (
            len(bins),
            capacity,
        )
        if bin_id == len(bins):
            bins.append([])
        bins[bin_id].append(index)
        open_bins.add(bin_id, free_space - lengths[index])
    return bins


def _pack_pool(
    documents: Iterable[tuple[int | None, np.ndarray]],
    capacity: int,
    max_buffer_size: int,
) -> Iterator[list[_Piece]]:
    """Yield full sequences immediately and buffer remainders. A pool skewed by duplicate rows is packed in batches."""
    buffer: list[_Piece] = []

    def flush_buffer() -> Iterator[list[_Piece]]:
        for indices in best_fit_decreasing(
            [len(piece.ids) for piece in buffer], capacity
        ):
            yield [buffer[index] for index in indices]
        buffer.clear()

    for doc_id, ids in documents:
        remainder_start = len(ids) - len(ids) % capacity
        for start in range(0, remainder_start, capacity):
            yield [_Piece(doc_id, start, len(ids), ids[start : start + capacity])]
        if remainder_start < len(ids):
            buffer.append(
                _Piece(doc_id, remainder_start, len(ids), ids[remainder_start:].copy())
            )
        if len(buffer) == max_buffer_size:
            yield from flush_buffer()
    yield from flush_buffer()


def _build_sequence_row(
    sequence_id: int, pieces: list[_Piece]
) -> tuple[int, bytes, list[tuple]]:
    piece_metadata, offset = [], 0
    for piece in pieces:
        piece_metadata.append(
            (piece.doc_id, piece.start, len(piece.ids), piece.doc_tokens, offset)
        )
        offset += len(piece.ids)
    return sequence_id, b"".join(piece.ids for piece in pieces), piece_metadata
