"""Approximate maximum inner product search using an inverted file (IVF) index and adaptive dimension scans.

Centroids are fitted on a bounded sample, and each row is assigned to the list of its nearest centroid. The number
of lists to probe depends on the data, so it is estimated: a few pilot queries are run by brute force over all
rows, and the probe count is chosen to reach the target recall on their true neighbours.
"""

import logging
import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tabmill.llm import vectors as V
from tabmill.llm.dimension_scan import AdaptiveTopKScan, ColumnBlocks
from tabmill.llm.segments import Layout, cogroup_tiles
from tabmill.llm.tasks import ship_package
from tabmill.operators.columns import to_ddl, literal_table
from tabmill.workspace import materialize_to_parquet

log = logging.getLogger(__name__)

_RESULT_SCHEMA = {"query_id": "bigint", "vec_id": "bigint", "score": "double"}
_SAMPLE_ROWS_PER_LIST = 16
_ROUTING_BATCH_SIZE = 256
_SCANNED_QUERIES, _SCANNED_ROWS = 256, 128


@dataclass(frozen=True)
class SearchSettings:
    """Settings for an IVF index of about ``sqrt(rows)`` lists, capped by what a sample of ``sample_rows`` supports.

    The probe count is tuned to reach ``target_recall`` on ``pilot_queries`` queries. The pruning test after every
    ``block_columns`` dimensions drops a true neighbour with probability at most ``significance``. Each task holds
    about ``segment_rows`` candidates and ``block_queries`` queries.
    """

    target_recall: float = 0.97
    sample_rows: int = 16_384
    pilot_queries: int = 256
    block_columns: int = 16
    significance: float = 0.002
    segment_rows: int = 16_384
    block_queries: int = 2048
    seed: int = 0


@dataclass(frozen=True)
class _IvfIndex:
    centroids: np.ndarray
    rotation: np.ndarray

    def matrix(self, embeddings: pa.Array | pa.ChunkedArray) -> np.ndarray:
        return V.as_matrix(embeddings, len(self.rotation))

    def nearness(self, embeddings: pa.Array | pa.ChunkedArray) -> np.ndarray:
        """Return the cosine similarity between each vector and each list centroid."""
        return V.directions_and_norms(self.matrix(embeddings))[0] @ self.centroids.T


def nearest_neighbours(
    vectors: DataFrame,
    queries: DataFrame,
    k: int = 20,
    settings: SearchSettings = SearchSettings(),
) -> DataFrame:
    """Return each query's top ``k`` matches by inner product: ``query_id``, 1-based ``rank``, ``vec_id``, ``score``.

    The search is approximate, but scores are exact in double precision. Ties go to the smaller id. The row with
    the query's own id is excluded, and all candidates are returned if there are fewer than ``k``. Rows are ignored
    if the id is null or the vector is null, zero or has a null or non-finite component. Rows are deduplicated by
    id, and shorter vectors are zero-padded.
    """
    if k < 1:
        raise ValueError("k must be at least 1.")
    spark = vectors.sparkSession
    ship_package(spark)
    valid_vectors, queries = (
        V.dedup_by_id(df).filter(V.is_valid_vector()) for df in (vectors, queries)
    )
    (vector_count, dimension), (query_count, query_dimension) = map(
        V.count_and_dimension, (valid_vectors, queries)
    )
    if not (vector_count and query_count):
        return _top_k_per_query(literal_table(spark, [], _RESULT_SCHEMA), k)

    index = spark.sparkContext.broadcast(
        _fit_index(
            valid_vectors, vector_count, max(dimension, query_dimension), settings
        )
    )
    indexed_vectors = materialize_to_parquet(
        _assign_lists(_limit_duplicate_vectors(valid_vectors, k), index),
        "inverted_lists",
    )
    layout = Layout.of(
        indexed_vectors, len(index.value.centroids), settings.segment_rows
    )
    pilot_queries = V.draw_sample(queries, query_count, settings.pilot_queries)
    num_probes = _estimate_probe_count(
        indexed_vectors, pilot_queries, index.value, k, settings.target_recall
    )

    @F.arrow_udf("bigint")
    def assign_segment(cells: pa.Array, ids: pa.Array) -> pa.Array:
        return pa.array(layout.home(cells.to_numpy(), ids.to_numpy()))

    def search(tile_vectors: pa.Table, tile_queries: pa.Table) -> pa.Table:
        return _search_tile(tile_vectors, tile_queries, index.value, k, settings)

    routed_queries = materialize_to_parquet(
        _route_queries(queries, index, layout, num_probes, k), "routed_queries"
    )
    segmented_vectors = indexed_vectors.withColumn(
        "segment", assign_segment("cell", "vec_id")
    )
    return _top_k_per_query(
        cogroup_tiles(
            segmented_vectors,
            routed_queries,
            settings.block_queries,
            search,
            to_ddl(_RESULT_SCHEMA),
        ),
        k,
    )


def _top_k_per_query(matches: DataFrame, k: int) -> DataFrame:
    rank = F.row_number().over(
        Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    )
    return matches.select("query_id", rank.alias("rank"), *matches.columns[1:]).filter(
        F.col("rank") <= k
    )


def _limit_duplicate_vectors(vectors: DataFrame, k: int) -> DataFrame:
    """Keep the first ``k + 1`` copies of a vector, as no others can rank. Spark applies the limit before shuffling."""
    row_number = F.row_number().over(
        Window.partitionBy(F.xxhash64("embedding"), "embedding").orderBy("vec_id")
    )
    return (
        vectors.withColumn("place", row_number)
        .filter(F.col("place") <= k + 1)
        .drop("place")
    )


def _fit_index(
    vectors: DataFrame, vector_count: int, dimension: int, settings: SearchSettings
) -> _IvfIndex:
    rng = np.random.RandomState(settings.seed)
    sample = V.as_matrix(
        V.draw_sample(vectors, vector_count, settings.sample_rows)["embedding"],
        dimension,
    )
    num_lists = max(
        min(math.isqrt(vector_count), len(sample) // _SAMPLE_ROWS_PER_LIST), 1
    )
    centroids = V.fit_codebook(V.directions_and_norms(sample)[0], num_lists, rng)
    norms = np.linalg.norm(centroids, axis=1, keepdims=True)
    return _IvfIndex(
        centroids / np.where(norms > 0, norms, 1), V.random_rotation(dimension, rng)
    )


def _assign_lists(vectors: DataFrame, index: Broadcast[_IvfIndex]) -> DataFrame:
    @F.arrow_udf("bigint")
    def find_nearest_list(embeddings: pa.Array) -> pa.Array:
        unit_vectors = V.directions_and_norms(index.value.matrix(embeddings))[0]
        return pa.array(V.nearest_centroids(unit_vectors, index.value.centroids))

    return vectors.withColumn("cell", find_nearest_list("embedding"))


def _estimate_probe_count(
    indexed_vectors: DataFrame,
    pilot_queries: pa.Table,
    index: _IvfIndex,
    k: int,
    target_recall: float,
) -> int:
    """Return the minimum number of lists to probe to reach the target recall on the pilot queries."""
    query_ids = pilot_queries["vec_id"].to_numpy()
    query_matrix = index.matrix(pilot_queries["embedding"])

    def search_brute_force(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = (
                query_matrix @ V.as_matrix(batch["embedding"], query_matrix.shape[1]).T
            )
            top_n = min(k + 1, len(batch))
            query_idx = np.repeat(np.arange(len(query_ids)), top_n)
            row_idx = np.argpartition(scores, -top_n)[:, -top_n:].ravel()
            batch_matches = (
                batch.select(["vec_id", "cell"])
                .take(row_idx)
                .append_column("score", pa.array(scores[query_idx, row_idx]))
            )
            yield batch_matches.add_column(0, "query_id", pa.array(query_idx)).filter(
                query_ids[query_idx] != batch_matches["vec_id"].to_numpy()
            )

    matches = indexed_vectors.mapInArrow(
        search_brute_force, "query_id bigint, vec_id bigint, cell bigint, score double"
    )
    ground_truth = _top_k_per_query(matches, k).select("query_id", "cell").toArrow()
    if not len(ground_truth):
        return 1
    list_ranks = np.argsort(np.argsort(-index.nearness(pilot_queries["embedding"]))) + 1
    required_probes = list_ranks[
        ground_truth["query_id"].to_numpy(), ground_truth["cell"].to_numpy()
    ]
    num_probes = int(np.quantile(required_probes, target_recall, method="higher"))
    log.info(
        "%d of %d lists hold %.3f of the true neighbours.",
        num_probes,
        list_ranks.shape[1],
        (required_probes <= num_probes).mean(),
    )
    return num_probes


def _route_queries(
    queries: DataFrame,
    index: Broadcast[_IvfIndex],
    layout: Layout,
    num_probes: int,
    k: int,
) -> DataFrame:
    """Add the ``segments`` each query probes and its ``reach``, the similarity to the last probed centroid.

    A query probes more than ``num_probes`` lists if needed to get enough candidates.
    """

    def route_batch(embeddings: pa.Array) -> pa.Array:
        similarities = index.value.nearness(embeddings)
        order = np.argsort(-similarities)
        sizes = layout.sizes(order)
        is_probed = (np.arange(order.shape[1]) < num_probes) | (
            np.cumsum(sizes, axis=1) - sizes <= k
        )
        min_similarity = np.take_along_axis(similarities, order, axis=1).min(
            axis=1, where=is_probed, initial=np.inf
        )
        segments = layout.covering(
            np.nonzero(is_probed)[0], order[is_probed], np.zeros(len(order), np.int64)
        )
        return pa.StructArray.from_arrays(
            [min_similarity, segments], ["reach", "segments"]
        )

    @F.arrow_udf("reach double, segments array<bigint>")
    def route(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            yield from (
                route_batch(batch.slice(offset, _ROUTING_BATCH_SIZE))
                for offset in range(0, len(batch), _ROUTING_BATCH_SIZE)
            )

    return queries.withColumn("route", route("embedding")).select(
        "vec_id", "embedding", "route.*"
    )


def _search_tile(
    tile_vectors: pa.Table,
    tile_queries: pa.Table,
    index: _IvfIndex,
    k: int,
    settings: SearchSettings,
) -> pa.Table:
    # Scan order determines which candidates are pruned, so sort to make task retries deterministic.
    tile_vectors = tile_vectors.sort_by("vec_id")
    candidates, queries = (
        ColumnBlocks(
            table["vec_id"].to_numpy(),
            index.matrix(table["embedding"]),
            index.rotation,
            settings.block_columns,
        )
        for table in (tile_vectors, tile_queries)
    )
    scanner = AdaptiveTopKScan(queries, k, settings.significance)
    cells = tile_vectors["cell"].to_numpy()
    for cell in np.unique(cells):
        row_idx = np.flatnonzero(cells == cell)
        query_idx = np.flatnonzero(
            queries.directions @ index.centroids[cell]
            >= tile_queries["reach"].to_numpy() - 1e-9
        )
        for query_batch in np.array_split(
            query_idx, len(query_idx) // _SCANNED_QUERIES + 1
        ):
            for row_batch in np.array_split(row_idx, len(row_idx) // _SCANNED_ROWS + 1):
                scanner.scan(query_batch, candidates, row_batch)
    has_match = scanner.scores > -np.inf
    return pa.table(
        [
            queries.ids[np.nonzero(has_match)[0]],
            scanner.ids[has_match],
            scanner.scores[has_match],
        ],
        list(_RESULT_SCHEMA),
    )
