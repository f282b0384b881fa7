"""Groups near-duplicate documents with LSH over HyperMinHash sketches, without enumerating each bucket's pairs.

Exact duplicates are linked by digest and banded only once. Documents that share a band are then compared in
bounded-size tiles, first by sketch and, if the sketches are similar, by their full shingle sets:

1. Each document is compared with its leader, the most connected document across its buckets. This resolves a
   near-duplicate group of any size in linear time.
2. In buckets that still span multiple groups, members outside the main group are compared with all members,
   block by block. This ensures that no candidate pair that could merge two groups is skipped.

Each tile emits at most one edge per document, and only candidate texts are sent to a tile.
"""

from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tabmill.functions.expressions import struct_of
from tabmill.llm.arrays import string_bytes
from tabmill.llm.components import TileComponents, connected_components
from tabmill.llm.hyperminhash import (
    NUM_BUCKETS,
    REGISTER_DTYPE,
    estimate_jaccard,
    exact_overlaps,
    compute_sketches,
)
from tabmill.llm.tasks import map_texts
from tabmill.operators.lookup import Lookup
from tabmill.settings import shuffle_partitions
from tabmill.workspace import materialize_to_parquet

# Each document counts as at least this many shingles in a block, which also caps the documents per tile.
_MIN_WEIGHT = 512
_STANDARD_ERRORS = 4.5


@dataclass(frozen=True)
class SimilaritySettings:
    """Two texts match if the Jaccard similarity of their ``shingle_words``-word shingles reaches ``threshold``.

    Words are split on ASCII whitespace, with A to Z lowercased. A text with fewer words is a single shingle.
    LSH bands are sized so that a pair exactly at the threshold is missed with probability at most about
    ``miss_rate``, which drops sharply at higher similarity. Each side of a tile holds about ``block_shingles``.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    miss_rate: float = 1e-4
    block_shingles: int = 1 << 19

    def __post_init__(self) -> None:
        if self.shingle_words < 1 or not 0 < self.threshold <= 1:
            raise ValueError(
                "A shingle needs a word, and the threshold must be above 0 and at most 1."
            )

    def banding(self) -> tuple[int, int]:
        """Return the most registers per band, and then the fewest bands, that satisfy the miss rate."""
        for registers_per_band in range(NUM_BUCKETS, 0, -1):
            for num_bands in range(1, NUM_BUCKETS // registers_per_band + 1):
                if (
                    1 - self.threshold**registers_per_band
                ) ** num_bands <= self.miss_rate:
                    return registers_per_band, num_bands
        return 1, NUM_BUCKETS


def near_duplicate_groups(
    docs: DataFrame, settings: SimilaritySettings = SimilaritySettings()
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and a ``kept`` flag for each input row.

    The component id is the smallest ``doc_id`` in the connected component, and that document is kept. Texts that
    are null or have no words never match. Neither do rows with a null id, which are kept with a null component.
    Rows that share an id are treated as one document, with the matches of all their texts.
    """
    sketches = _sketch_documents(docs, settings)
    components = _find_duplicate_components(
        docs, sketches, _find_duplicate_ids(sketches), settings
    )
    return (
        components.attach(
            sketches.select("doc_id", "n_shingles"), {"node": F.col("doc_id")}
        )
        .select(
            "doc_id",
            "n_shingles",
            F.coalesce("component", "doc_id").alias("component_id"),
        )
        .withColumn("kept", F.col("doc_id").eqNullSafe(F.col("component_id")))
    )


def drop_near_duplicates(
    docs: DataFrame, settings: SimilaritySettings = SimilaritySettings()
) -> DataFrame:
    """Return the original rows that :func:`near_duplicate_groups` keeps, deduplicated by id and text."""
    sketches = _sketch_documents(docs, settings)
    duplicate_ids = _find_duplicate_ids(sketches)
    components = _find_duplicate_components(docs, sketches, duplicate_ids, settings)
    doc_id = F.col("row.doc_id")
    rows = components.attach(docs.select(F.struct("*").alias("row")), {"node": doc_id})
    retained = rows.filter(
        F.col("component").isNull() | (F.col("component") == doc_id)
    ).select("row")
    if duplicate_ids.size_bytes:
        flagged = duplicate_ids.attach(retained, {"doc_id": doc_id})
        deduplicated = (
            flagged.filter("count > 1")
            .groupBy(doc_id, F.col("row.text"))
            .agg(F.first("row").alias("row"))
        )
        retained = (
            flagged.filter("count IS NULL")
            .select("row")
            .union(deduplicated.select("row"))
        )
    return retained.select("row.*")


def _sketch_documents(docs: DataFrame, settings: SimilaritySettings) -> DataFrame:
    def sketch_batch(texts: pa.Array) -> pa.Array:
        registers, shingle_counts = compute_sketches(texts, settings.shingle_words)
        packed = pa.array([row.tobytes() for row in registers], pa.binary())
        return pa.StructArray.from_arrays(
            [shingle_counts, packed], ["n_shingles", "registers"]
        )

    sketches = docs.select(
        F.col("doc_id").cast("bigint"),
        F.unhex(F.sha2("text", 256)).alias("digest"),
        map_texts(sketch_batch, "n_shingles bigint, registers binary").alias("sketch"),
    )
    return materialize_to_parquet(
        sketches.select("doc_id", "digest", "sketch.*"), "sketches"
    )


def _find_duplicate_ids(sketches: DataFrame) -> Lookup:
    return Lookup.of(
        sketches.groupBy("doc_id").count().filter("count > 1 AND doc_id IS NOT NULL")
    )


def _columns_by_name(*names: str) -> dict[str, Column]:
    return {name: F.col(name) for name in names}


def _find_duplicate_components(
    docs: DataFrame,
    sketches: DataFrame,
    duplicate_ids: Lookup,
    settings: SimilaritySettings,
) -> Lookup:
    valid_sketches = sketches.filter("doc_id IS NOT NULL AND n_shingles > 0")
    id_ranges = valid_sketches.groupBy("digest").agg(
        F.min("doc_id").alias("original"), F.max("doc_id").alias("last")
    )
    valid_sketches = Lookup.of(id_ranges.filter("original < last").drop("last")).attach(
        valid_sketches, _columns_by_name("digest")
    )
    originals = valid_sketches.filter("original IS NULL OR original = doc_id").drop(
        "original"
    )
    texts = docs.select(F.col("doc_id").cast("bigint"), "text")
    if duplicate_ids.size_bytes:
        originals = originals.distinct()
        texts = texts.distinct()

    members = _bucket_members(originals, settings)
    leader = F.max("pivot").doc_id.alias("leader")
    doc_leaders = materialize_to_parquet(
        members.groupBy("doc_id").agg(leader, F.max("weight").alias("weight")),
        "leaders",
    )
    candidates = _get_candidates(texts, originals, doc_leaders)

    leader_edges = _link_similar_documents(
        _build_leader_tiles(doc_leaders, settings), candidates, settings
    )
    remaining_edges = _link_similar_documents(
        _build_remaining_tiles(members, doc_leaders, leader_edges, settings),
        candidates,
        settings,
    )
    return connected_components(
        valid_sketches.filter("original < doc_id")
        .select("doc_id", "original")
        .union(leader_edges)
        .union(remaining_edges)
    )


def _bucket_members(sketches: DataFrame, settings: SimilaritySettings) -> DataFrame:
    """Return the members of every LSH ``bucket`` with multiple documents, along with the bucket's ``pivot``.

    The pivot is the member with the largest total bucket size, typically the original among its edited copies.
    """
    registers_per_band, num_bands = settings.banding()
    band_bytes = registers_per_band * REGISTER_DTYPE.itemsize
    bucket_keys = F.array(
        *[
            F.xxhash64(
                F.lit(band), F.substring("registers", band * band_bytes + 1, band_bytes)
            )
            for band in range(num_bands)
        ]
    )
    weight = F.greatest("n_shingles", F.lit(_MIN_WEIGHT))
    bands = sketches.select(
        "doc_id", weight.alias("weight"), F.explode(bucket_keys).alias("bucket")
    )
    shared_buckets = Lookup.of(bands.groupBy("bucket").count().filter("count > 1"))
    total_bucket_size = F.sum("count").over(Window.partitionBy("doc_id"))
    members = materialize_to_parquet(
        shared_buckets.attach(bands, _columns_by_name("bucket"), "inner").withColumn(
            "count", total_bucket_size
        ),
        "bucket_members",
    )
    pivot_priority = struct_of(
        company=F.col("count"), age=F.bitwise_not("doc_id"), doc_id=F.col("doc_id")
    )
    pivots = Lookup.of(
        members.groupBy("bucket").agg(F.max(pivot_priority).alias("pivot"))
    )
    return pivots.attach(members.drop("count"), _columns_by_name("bucket"), "inner")


def _get_candidates(
    texts: DataFrame, sketches: DataFrame, doc_leaders: DataFrame
) -> DataFrame:
    """Return the texts and sketches of documents that share a bucket with another document."""
    candidate_ids = Lookup.of(doc_leaders.select("doc_id"))
    texts = candidate_ids.attach(texts, _columns_by_name("doc_id"), "inner").withColumn(
        "digest", F.unhex(F.sha2("text", 256))
    )
    candidates = texts.join(
        candidate_ids.attach(sketches, _columns_by_name("doc_id"), "inner"),
        ["doc_id", "digest"],
    )
    return materialize_to_parquet(
        candidates.withColumn("text", F.make_valid_utf8("text")).drop("digest"),
        "candidates",
    )


def _assign_blocks(
    docs: DataFrame, keys: list[str], settings: SimilaritySettings
) -> DataFrame:
    """Add a ``block`` column that hash-partitions documents with the same ``keys`` into blocks of bounded weight."""
    block_counts = docs.groupBy(*keys).agg(
        F.ceil(F.sum("weight") / settings.block_shingles).alias("parts")
    )
    salt = F.pmod(F.xxhash64("doc_id"), F.coalesce("parts", F.lit(1)))
    with_block_counts = Lookup.of(block_counts.filter("parts > 1")).attach(
        docs, _columns_by_name(*keys)
    )
    return with_block_counts.withColumn("block", F.xxhash64(*keys, salt)).drop("parts")


def _build_leader_tiles(
    doc_leaders: DataFrame, settings: SimilaritySettings
) -> DataFrame:
    """Build tiles that compare each block of documents with its leader."""
    blocks = _assign_blocks(
        doc_leaders.filter("doc_id != leader"), ["leader"], settings
    )
    sides = F.array(
        struct_of(doc_id=F.col("leader"), side=0),
        struct_of(doc_id=F.col("doc_id"), side=1),
    )
    return blocks.select(F.col("block").alias("tile"), F.inline(sides))


def _build_remaining_tiles(
    members: DataFrame,
    doc_leaders: DataFrame,
    leader_edges: DataFrame,
    settings: SimilaritySettings,
) -> DataFrame:
    """Build tiles that compare bucket members outside the pivot's group with all members of the bucket.

    A document appears once per block it is compared with, regardless of how many buckets they share.
    """
    grouped = doc_leaders.join(
        leader_edges.select("doc_id", F.lit(True).alias("joined")).distinct(),
        "doc_id",
        "left",
    )
    grouped = grouped.withColumn(
        "group", F.when(F.col("joined"), F.col("leader")).otherwise(F.col("doc_id"))
    )
    grouped = grouped.withColumn("joined", F.col("group") == F.col("leader"))
    block_lookup = Lookup.of(
        _assign_blocks(grouped, ["leader", "joined"], settings).select(
            "doc_id", "group", "block"
        )
    )
    members = block_lookup.attach(members, _columns_by_name("doc_id"), "inner")

    main_group = F.max(F.when(F.col("doc_id") == F.col("pivot.doc_id"), F.col("group")))
    buckets = members.groupBy("bucket").agg(
        main_group.alias("main"), (F.min("group") < F.max("group")).alias("open")
    )
    members = Lookup.of(buckets.filter("open").drop("open")).attach(
        members, _columns_by_name("bucket"), "inner"
    )
    bucket_blocks = members.groupBy(
        "bucket", "block", (F.col("group") != F.col("main")).alias("stray")
    )
    bucket_blocks = materialize_to_parquet(
        bucket_blocks.agg(F.collect_set("doc_id").alias("ids")), "bucket_parties"
    )

    unmatched_blocks = bucket_blocks.filter("stray").selectExpr(
        "bucket", "block AS stray_block", "ids AS stray_ids"
    )
    is_new_pair = (
        "NOT stray OR stray_block < block OR stray_block = block AND size(ids) > 1"
    )
    block_pairs = unmatched_blocks.join(bucket_blocks, "bucket").filter(is_new_pair)
    sides = F.array(
        struct_of(side=0, ids=F.col("stray_ids")), struct_of(side=1, ids=F.col("ids"))
    )
    tile_sides = block_pairs.select(
        F.xxhash64("stray_block", "block").alias("tile"), F.inline(sides)
    )
    distinct_ids = F.array_distinct(F.flatten(F.collect_list("ids"))).alias("ids")
    return (
        tile_sides.groupBy("tile", "side")
        .agg(distinct_ids)
        .select("tile", F.explode("ids").alias("doc_id"), "side")
    )


def _link_similar_documents(
    tile_assignments: DataFrame, candidates: DataFrame, settings: SimilaritySettings
) -> DataFrame:
    """Return ``(doc_id, root)`` edges that connect similar documents across the two sides of each tile."""
    threshold = Fraction(str(settings.threshold))

    def compare_tile(tile: pa.Table) -> pa.Table:
        tile = tile.sort_by("side")
        tile = tile.filter(_has_likely_match(tile, settings.threshold))
        ids = tile["doc_id"].to_numpy()
        left_count = np.count_nonzero(tile["side"].to_numpy() == 0)
        components = TileComponents(len(ids))
        if len(ids):
            intersection_sizes, union_sizes = exact_overlaps(
                tile["text"].combine_chunks(), left_count, settings.shingle_words
            )
            is_match = (
                intersection_sizes * threshold.denominator
                >= union_sizes * threshold.numerator
            )
            for row in np.flatnonzero(is_match.any(axis=1)):
                components.join(row, left_count + np.flatnonzero(is_match[row]))
        roots = ids[components.roots]
        return pa.table({"doc_id": ids[ids != roots], "root": roots[ids != roots]})

    # Use a fixed partition count so that AQE does not coalesce these expensive rows into a few tasks.
    tiles = (
        tile_assignments.distinct()
        .join(candidates, "doc_id")
        .repartition(shuffle_partitions(tile_assignments.sparkSession), "tile")
    )
    return materialize_to_parquet(
        tiles.groupBy("tile").applyInArrow(compare_tile, "doc_id bigint, root bigint"),
        "links",
    )


def _has_likely_match(tile: pa.Table, threshold: float) -> np.ndarray:
    """Return a mask of documents whose size and estimated similarity allow a match on the tile's other side."""
    registers = (
        string_bytes(tile["registers"].combine_chunks())[0]
        .view(REGISTER_DTYPE)
        .reshape(-1, NUM_BUCKETS)
    )
    sizes = tile["n_shingles"].to_numpy()
    left_count = np.count_nonzero(tile["side"].to_numpy() == 0)
    right_registers = registers[left_count:]
    right_sizes = sizes[left_count:]
    ids = tile["doc_id"].to_numpy()
    mask = np.zeros(len(sizes), bool)
    for row, size in enumerate(sizes[:left_count]):
        estimates, bucket_counts = estimate_jaccard(
            registers[row], size, right_registers, right_sizes
        )
        margin = (
            _STANDARD_ERRORS * np.sqrt(threshold * (1 - threshold) / bucket_counts)
            + 1 / bucket_counts
        )
        has_similar_size = np.minimum(size, right_sizes) + 1 > threshold * np.maximum(
            size, right_sizes
        )
        is_candidate = (
            has_similar_size
            & (estimates >= threshold - margin)
            & (ids[left_count:] != ids[row])
        )
        mask[row] = is_candidate.any()
        mask[left_count:] |= is_candidate
    return mask
