"""Cogroups inverted index rows with the query vectors that probe their cells, in tiles of bounded size.

Cells are concatenated and split into equal-sized segments. Small cells share a segment, so a query is sent to
it once for all of them, while a large cell spans multiple segments. The queries for each segment are in turn
split into blocks, so a task holds at most one segment and one block regardless of skew.
"""

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F

from tabmill.llm.arrays import to_list_array, mix64, lengths_to_offsets, concat_ranges
from tabmill.operators.lookup import Lookup
from tabmill.settings import shuffle_partitions


@dataclass(frozen=True)
class Layout:
    """Maps cells to segments. ``offsets`` holds each cell's starting row, followed by the total row count."""

    offsets: np.ndarray
    segment_rows: int

    @classmethod
    def of(cls, index_df: DataFrame, num_cells: int, segment_rows: int) -> "Layout":
        """Build a layout from the row count per ``cell``. Cell ids must be less than ``num_cells``."""
        counts = index_df.groupBy("cell").count().toArrow()
        sizes = np.zeros(num_cells, np.int64)
        sizes[counts["cell"].to_numpy()] = counts["count"].to_numpy()
        return cls(lengths_to_offsets(sizes), segment_rows)

    def sizes(self, cells: np.ndarray) -> np.ndarray:
        """Return the row count of each given cell."""
        return self.offsets[cells + 1] - self.offsets[cells]

    def home(self, cells: np.ndarray, ids: np.ndarray) -> np.ndarray:
        """Return each row's segment, hashing its id to a position within its cell."""
        positions = (mix64(ids.view(np.uint64)) >> 1).view(np.int64) % self.sizes(cells)
        return (self.offsets[cells] + positions) // self.segment_rows

    def covering(
        self, query_indices: np.ndarray, cells: np.ndarray, lowest: np.ndarray
    ) -> pa.ListArray:
        """Return the segments that overlap each query's probed cells, skipping those below its ``lowest``."""
        first_segments = np.maximum(
            self.offsets[cells] // self.segment_rows, lowest[query_indices]
        )
        last_segments = (self.offsets[cells + 1] - 1) // self.segment_rows
        counts = np.where(
            self.sizes(cells) > 0, np.maximum(last_segments - first_segments + 1, 0), 0
        )
        stride = self.offsets[-1] // self.segment_rows + 1
        queries, segments = np.divmod(
            np.unique(concat_ranges(query_indices * stride + first_segments, counts)),
            stride,
        )
        return to_list_array(
            segments, np.searchsorted(queries, np.arange(len(lowest) + 1))
        )


def cogroup_tiles(
    index_df: DataFrame,
    queries_df: DataFrame,
    block_rows: int,
    compare: Callable[[pa.Table, pa.Table], pa.Table],
    schema: str,
) -> DataFrame:
    """Apply ``compare`` to the index rows of each ``segment`` and each block of queries listing it in ``segments``."""
    queries_df = queries_df.withColumn("segment", F.explode("segments")).drop(
        "segments"
    )
    block_counts = Lookup.of(
        queries_df.groupBy("segment").agg(
            F.ceil(F.count("*") / block_rows).alias("blocks")
        )
    )

    def group_by_tile(df: DataFrame, block: Column) -> GroupedData:
        df = block_counts.attach(df, {"segment": F.col("segment")}, "inner").withColumn(
            "block", block
        )
        # An explicit partition count stops AQE from coalescing these compute-heavy rows into a few tasks.
        df = df.drop("blocks").repartition(
            shuffle_partitions(df.sparkSession), "segment", "block"
        )
        # Re-alias the columns to avoid ambiguous references when both sides derive from the same DataFrame.
        return df.toDF(*df.columns).groupBy("segment", "block")

    index_tiles = group_by_tile(
        index_df, F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))
    )
    query_tiles = group_by_tile(queries_df, F.pmod(F.xxhash64("vec_id"), "blocks"))
    return index_tiles.cogroup(query_tiles).applyInArrow(compare, schema)
