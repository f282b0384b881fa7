"""Cluster near-duplicate embeddings by cosine similarity using an inverted multi-index.

Identical vectors are indexed once. Each vector is assigned to one cell and probes its nearest cells, where exact
cosine similarities are computed. Vectors are totally ordered by segment, cell and ID, and each is compared only
with later ones, so a link is found once, in a single tile. Tiles emit neighbour counts and one spanning edge per
vector rather than every matching pair.
"""

import logging
import math
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabmill.llm import vectors as V
from tabmill.llm.components import TileComponents, connected_components
from tabmill.llm.multi_index import MultiIndex
from tabmill.llm.segments import Layout, cogroup_tiles
from tabmill.llm.tasks import ship_package
from tabmill.operators.columns import to_ddl, literal_table
from tabmill.operators.lookup import Lookup
from tabmill.workspace import materialize_to_parquet

log = logging.getLogger(__name__)

_LINK_SCHEMA = {"vec_id": "bigint", "root": "bigint", "partners": "bigint"}
_SAMPLE_ROWS_PER_CENTROID = 16
_ROUTING_BATCH_SIZE = 1024
_PAIR_BATCH_SIZE = 1 << 20


@dataclass(frozen=True)
class GridSettings:
    """Index and task sizing settings for embedding deduplication.

    The grid targets ``cell_rows`` vectors per cell, limited by how many centroids a sample of ``sample_rows``
    can train. Each vector probes enough cells to reach ``target_recall`` for pairs exactly at the threshold;
    recall is higher for more similar pairs. A task processes about ``segment_rows`` indexed vectors and
    ``block_rows`` query vectors.
    """

    target_recall: float = 0.995
    cell_rows: int = 64
    sample_rows: int = 16_384
    segment_rows: int = 8192
    block_rows: int = 16_384
    seed: int = 0


def cluster_duplicate_embeddings(
    vectors: DataFrame, threshold: float = 0.95, settings: GridSettings = GridSettings()
) -> DataFrame:
    """Return one row per ``vec_id`` with its ``n_links``, ``component_id`` and ``kept`` flag.

    Two vectors are linked only if their double-precision cosine similarity is at least ``threshold``. The
    component ID is the minimum ID in the connected component, and that vector is kept. Null vectors, zero vectors
    and vectors with null or non-finite elements are never linked. Neither is a null ID, which is kept with a null
    component ID. Rows are deduplicated by ID, and shorter vectors are zero-padded.
    """
    if not 0 < threshold <= 1:
        raise ValueError("The threshold must be above 0 and at most 1.")
    df = V.dedup_by_id(vectors)
    distinct_df = df.filter(V.is_valid_vector()).groupBy("embedding")
    distinct_df = materialize_to_parquet(
        distinct_df.agg(F.min("vec_id").alias("vec_id"), F.count("*").alias("copies")),
        "distinct_vectors",
    )
    links_df = _link_similar_vectors(distinct_df, threshold, settings)

    exact_duplicates = Lookup.of(
        distinct_df.filter("copies > 1").withColumnRenamed("vec_id", "original")
    )
    neighbour_counts = Lookup.of(
        links_df.groupBy("vec_id").agg(F.sum("partners").alias("partners"))
    )
    canonical_id = F.coalesce("original", "vec_id")
    df = exact_duplicates.attach(
        df, {"embedding": F.when(F.col("vec_id").isNotNull(), F.col("embedding"))}
    )
    df = neighbour_counts.attach(df.drop("embedding"), {"vec_id": canonical_id})
    df = connected_components(links_df.select("vec_id", "root")).attach(
        df, {"node": canonical_id}
    )
    n_links = F.coalesce(F.col("copies") - 1, F.lit(0)) + F.coalesce(
        "partners", F.lit(0)
    )
    clusters_df = df.select(
        "vec_id",
        n_links.alias("n_links"),
        F.coalesce("component", canonical_id).alias("component_id"),
    )
    return clusters_df.withColumn(
        "kept", F.col("vec_id").eqNullSafe(F.col("component_id"))
    )


def _link_similar_vectors(
    distinct_df: DataFrame, threshold: float, settings: GridSettings
) -> DataFrame:
    """Find similar vectors and return one row per tile and linked vector.

    ``partners`` is the neighbour count within the tile, including exact duplicates, and ``root`` is the root of
    the vector's component within the tile.
    """
    spark = distinct_df.sparkSession
    ship_package(spark)
    count, dimension = V.count_and_dimension(distinct_df)
    if not count:
        return literal_table(spark, [], _LINK_SCHEMA)

    rng = np.random.RandomState(settings.seed)
    sample = V.as_matrix(
        V.draw_sample(distinct_df, count, settings.sample_rows)["embedding"], dimension
    )
    n_centroids = max(
        min(
            math.isqrt(count // settings.cell_rows),
            len(sample) // _SAMPLE_ROWS_PER_CENTROID,
        ),
        1,
    )
    index = spark.sparkContext.broadcast(MultiIndex.fit(sample, n_centroids, rng))
    n_probes = index.value.visits_needed(sample, threshold, settings.target_recall, rng)
    log.info("Each vector visits %d of %d cells.", n_probes, n_centroids**2)

    @F.arrow_udf("bigint")
    def assign_cells(embeddings: pa.Array) -> pa.Array:
        return pa.array(index.value.cells(V.as_matrix(embeddings, dimension)))

    def find_links(indexed: pa.Table, queries: pa.Table) -> pa.Table:
        return _link_tile(indexed, queries, index.value, threshold)

    assigned_df = distinct_df.withColumn("cell", assign_cells("embedding"))
    layout = spark.sparkContext.broadcast(
        Layout.of(assigned_df, n_centroids**2, settings.segment_rows)
    )
    routed_df = materialize_to_parquet(
        _route_vectors(distinct_df, index, layout, n_probes), "routed_vectors"
    )
    indexed_df = routed_df.select(
        "vec_id", "embedding", "copies", "cell", F.col("home").alias("segment")
    )
    return materialize_to_parquet(
        cogroup_tiles(
            indexed_df, routed_df, settings.block_rows, find_links, to_ddl(_LINK_SCHEMA)
        ),
        "vector_links",
    )


def _route_vectors(
    distinct_df: DataFrame,
    index: Broadcast[MultiIndex],
    layout: Broadcast[Layout],
    n_probes: int,
) -> DataFrame:
    """Add each vector's ``cell``, ``home`` segment, ``segments`` to probe and probe radius (``reach``)."""

    def route_batch(batch: pa.RecordBatch) -> pa.RecordBatch:
        matrix = V.as_matrix(batch["embedding"], len(index.value.rotation))
        cells, distances = map(
            np.column_stack, zip(*islice(index.value.traverse(matrix), n_probes))
        )
        home_segments = layout.value.home(cells[:, 0], batch["vec_id"].to_numpy())
        is_same_or_later = cells >= cells[:, :1]
        segments = layout.value.covering(
            np.nonzero(is_same_or_later)[0], cells[is_same_or_later], home_segments
        )
        routing_columns = {
            "cell": cells[:, 0],
            "home": home_segments,
            "reach": distances[:, -1],
            "segments": segments,
        }
        return pa.record_batch(
            dict(zip(batch.column_names, batch.columns)) | routing_columns
        )

    def route_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from (
                route_batch(batch.slice(offset, _ROUTING_BATCH_SIZE))
                for offset in range(0, len(batch), _ROUTING_BATCH_SIZE)
            )

    routing_schema = "cell bigint, home bigint, reach double, segments array<bigint>"
    return distinct_df.mapInArrow(
        route_partition, f"{distinct_df.schema.toDDL()}, {routing_schema}"
    )


def _link_tile(
    indexed: pa.Table, queries: pa.Table, index: MultiIndex, threshold: float
) -> pa.Table:
    """Link similar vectors within one tile. The combined arrays hold indexed rows first, then query rows."""

    def concat_column(name: str) -> np.ndarray:
        return np.concatenate([indexed[name].to_numpy(), queries[name].to_numpy()])

    ids = concat_column("vec_id")
    copies = concat_column("copies")
    cells = concat_column("cell")
    matrices = [
        V.as_matrix(table["embedding"], len(index.rotation))
        for table in (indexed, queries)
    ]
    matrix = V.rescale_rows(np.vstack(matrices))[0]
    norms = np.linalg.norm(matrix, axis=1)
    query_halves = index.halves(matrices[1])
    n_indexed = len(indexed)
    probe_radii = queries["reach"].to_numpy() + 1e-9
    in_home_segment = np.append(
        np.ones(n_indexed, bool),
        queries["home"].to_numpy() == indexed["segment"][0].as_py(),
    )

    neighbour_counts = np.zeros(len(ids), np.int64)
    components = TileComponents(len(ids))
    for cell in np.unique(cells[:n_indexed]):
        candidate_rows = np.flatnonzero(cells[:n_indexed] == cell)
        probes_cell = (cells[n_indexed:] <= cell) & (
            index.distances(query_halves, cell) <= probe_radii
        )
        n_batches = (
            np.count_nonzero(probes_cell) * len(candidate_rows) // _PAIR_BATCH_SIZE + 1
        )
        for query_rows in np.array_split(
            n_indexed + np.flatnonzero(probes_cell), n_batches
        ):
            is_linked = (
                matrix[query_rows]
                @ matrix[candidate_rows].T
                / np.outer(norms[query_rows], norms[candidate_rows])
                >= threshold
            )
            in_home_cell = in_home_segment[query_rows] & (cells[query_rows] == cell)
            is_linked[in_home_cell] &= (
                ids[query_rows[in_home_cell], None] < ids[candidate_rows]
            )
            for row in np.flatnonzero(is_linked.any(axis=1)):
                query_row = query_rows[row]
                matched_rows = candidate_rows[is_linked[row]]
                neighbour_counts[query_row] += copies[matched_rows].sum()
                neighbour_counts[matched_rows] += copies[query_row]
                components.join(query_row, matched_rows)
    has_links = neighbour_counts > 0
    return pa.table(
        [ids[has_links], ids[components.roots[has_links]], neighbour_counts[has_links]],
        list(_LINK_SCHEMA),
    )
