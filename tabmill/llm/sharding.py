"""Partitions documents into size-balanced shards with similar metadata, using a k-d tree (Bentley, 1975).

The tree is built level by level from a narrow table of points, and each leaf is a shard. Exact weighted medians
are found without sorting: histograms over all points narrow down each split, and only one row per node is
collected to the driver. The documents are shuffled once, to assign slots. Only the DataFrame API is used.
"""

import math
from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from itertools import accumulate, batched

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, NumericType, TimestampNTZType, TimestampType

from tabmill.functions.expressions import Names, as_list, col
from tabmill.functions.numbers import is_finite
from tabmill.operators.lookup import Lookup
from tabmill.settings import shuffle_partitions
from tabmill.workspace import materialize_to_parquet

# A point's key for a dimension has its scaled coordinate in the high bits and a tie-breaker hash in the low bits.
_COORDINATE_BITS = 22
_TIE_BITS = 40
_COPY_BITS = 20
_MAX_KEY = (1 << _COORDINATE_BITS + _TIE_BITS) - 1
_BINS = 4096
_SLICES_PER_PARTITION = 4


def document_size(text: Column | str = "text") -> Column:
    """Return the text's UTF-8 byte length plus one for a separator, so empty documents have non-zero weight."""
    return F.coalesce(F.octet_length(text), F.lit(0)).cast("bigint") + 1


def shard_documents(
    docs: DataFrame,
    dimensions: Names,
    target_bytes: int = 1 << 30,
    shards: int | None = None,
    max_group_fraction: float = 0.05,
) -> DataFrame:
    """Add zero-based ``shard`` and ``slot`` (position within the shard) columns, replacing any existing ones.

    The shard count is ``shards`` if given, and is otherwise derived from ``target_bytes``. Each node is split on
    whichever of ``dimensions`` has the widest range relative to the whole table, the first on ties. Numeric and
    temporal values keep their order, with missing and infinite values lowest; values of other types, including
    their nulls, are ordered by hash.

    Documents with identical text are co-located using their minimum metadata. Such a group can be split only if
    it is larger than both the largest document and ``max_group_fraction`` of a shard, so every split is within
    half that threshold of its ideal position. Slots are contiguous and ordered by hash, which randomises each
    shard for training. Duplicate rows get adjacent slots in the same shard. Very small inputs leave some shards
    empty.
    """
    if (
        not as_list(dimensions)
        or target_bytes < 1
        or (shards is not None and shards < 1)
    ):
        raise ValueError(
            "Sharding needs a dimension, and a positive target size or number of shards."
        )
    rows_df = docs.select(
        F.struct("*").alias("row"),
        document_size().alias("size"),
        F.xxhash64("text").alias("text_hash"),
        F.xxhash64("text", "doc_id").alias("row_hash"),
        F.array(*[_dimension_value(docs, name) for name in as_list(dimensions)]).alias(
            "measures"
        ),
    )
    measures_df = materialize_to_parquet(rows_df.drop("row"), "shard_measures")
    stats = measures_df.agg(
        F.max("size").alias("largest"),
        *_extent_aggregates("measures", len(as_list(dimensions))),
    ).first()
    total_bytes = stats.bytes or 0
    shards = shards or max(math.ceil(total_bytes / target_bytes), 1)

    groups = _find_mixed_or_oversized_groups(
        measures_df, max(stats.largest or 0, max_group_fraction * total_bytes / shards)
    )
    points_df = materialize_to_parquet(
        _add_scaled_points(measures_df, groups, stats).select(
            "point", "tie", "size", "row_hash"
        ),
        "shard_points",
    )
    tree = _Tree.grow(points_df, len(as_list(dimensions)), shards)

    slices_per_shard = math.ceil(
        _SLICES_PER_PARTITION * shuffle_partitions(docs.sparkSession) / shards
    )
    slice_index = F.shiftright(
        F.shiftrightunsigned("row_hash", 33) * slices_per_shard, 31
    )

    def assign_shard_and_slice(df: DataFrame) -> DataFrame:
        return df.withColumn("shard", tree.shard()).withColumn(
            "slice", F.col("shard") * slices_per_shard + slice_index
        )

    slice_counts = dict(
        assign_shard_and_slice(points_df).groupBy("slice").count().collect()
    )
    counts_by_shard = batched(
        (slice_counts.get(i, 0) for i in range(shards * slices_per_shard)),
        slices_per_shard,
    )
    slice_offsets = [
        start
        for counts in counts_by_shard
        for start in accumulate(counts[:-1], initial=0)
    ]
    row_index = (
        F.row_number().over(
            Window.partitionBy("slice").orderBy("row_hash", "text_hash")
        )
        - 1
    )
    sharded_df = assign_shard_and_slice(
        _add_scaled_points(rows_df, groups, stats)
    ).withColumn(
        "slot", _literal_array_element(slice_offsets, F.col("slice")) + row_index
    )
    original_columns = [
        F.col("row")[name].alias(name) for name in docs.drop("shard", "slot").columns
    ]
    return sharded_df.select(*original_columns, F.col("shard").cast("int"), "slot")


def write_shards(sharded_df: DataFrame, output_dir: str) -> DataFrame:
    """Write the shards in parallel as ``shard=n`` Parquet partitions, then read them back and return their sizes."""
    sharded_df.sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(
        output_dir
    )
    written_df = sharded_df.sparkSession.read.schema(sharded_df.schema).parquet(
        output_dir
    )
    return written_df.groupBy("shard").agg(
        F.count("*").alias("documents"), F.sum(document_size()).alias("bytes")
    )


def _dimension_value(docs: DataFrame, name: str) -> Column:
    data_type = docs.schema[name].dataType
    value = col(name)
    if isinstance(data_type, DateType | TimestampType | TimestampNTZType):
        value = F.unix_seconds(value.cast("timestamp"))
    elif not isinstance(data_type, NumericType):
        value = F.xxhash64(value)
    return F.when(is_finite(value.cast("double")), value.cast("double"))


def _extent_aggregates(point_column: str, num_dimensions: int) -> list[Column]:
    """Return aggregate expressions for the total ``bytes`` and the bounding box of a set of points."""
    coordinates = [
        F.col(point_column)[dimension] for dimension in range(num_dimensions)
    ]
    return [
        F.sum("size").alias("bytes"),
        F.array(*map(F.min, coordinates)).alias("lows"),
        F.array(*map(F.max, coordinates)).alias("highs"),
    ]


def _find_mixed_or_oversized_groups(df: DataFrame, max_group_bytes: float) -> Lookup:
    """Return the groups of identical texts that have differing metadata or exceed ``max_group_bytes``."""
    groups_df = df.groupBy("text_hash").agg(
        F.min("measures").alias("shared_measures"),
        (F.min("measures") != F.max("measures")).alias("differs"),
        (F.sum("size") > max_group_bytes).alias("heavy"),
    )
    return Lookup.of(groups_df.filter("differs OR heavy").drop("differs"))


def _add_scaled_points(df: DataFrame, groups: Lookup, stats: Row) -> DataFrame:
    """Add the min-max scaled ``point`` and the tie-breaker ``tie``, whose low bits are salted in oversized groups."""
    measures = F.coalesce("shared_measures", "measures")

    def scale_coordinate(dimension: int) -> Column:
        low = stats.lows[dimension]
        high = stats.highs[dimension]
        fraction = (
            F.lit(0)
            if low == high
            else (measures[dimension] / 2 - low / 2) / (high / 2 - low / 2)
        )
        return (F.coalesce(fraction, F.lit(0)) * ((1 << _COORDINATE_BITS) - 1)).cast(
            "bigint"
        )

    salt = F.when(F.col("heavy"), F.pmod("row_hash", 1 << _COPY_BITS)).otherwise(0)
    return groups.attach(df, {"text_hash": F.col("text_hash")}).withColumns(
        {
            "point": F.array(*map(scale_coordinate, range(len(stats.lows)))),
            "tie": F.pmod("text_hash", 1 << _TIE_BITS).bitwiseXOR(salt),
        }
    )


def _literal_array_element(values: Iterable[int], index: Column) -> Column:
    """Index into a literal array. The values are passed as a single string, which stays fast for long arrays."""
    return F.split(F.lit(",".join(map(str, values))), ",").cast("array<bigint>")[
        index.cast("int")
    ]


@dataclass
class _SplitNode:
    """A node covering a range of shards. Keys <= ``cut`` go to node ``left`` and the rest to ``left + 1``.

    A leaf routes every key back to itself.
    """

    shards: range
    left: int
    dimension: int = 0
    cut: int = _MAX_KEY


@dataclass(frozen=True)
class _SplitSearch:
    """Search state for a split that lies ``wanted`` bytes into the key range from ``low`` to ``high``."""

    wanted: int
    low: int = 0
    high: int = _MAX_KEY


@dataclass
class _Tree:
    nodes: list[_SplitNode]
    depth: int = 0

    @classmethod
    def grow(cls, points_df: DataFrame, num_dimensions: int, shards: int) -> "_Tree":
        """Build the tree. Nodes with an odd shard count split proportionally, not at the median, to balance shards."""
        tree = cls([_SplitNode(range(shards), left=0)])
        for _ in range((shards - 1).bit_length()):
            searches = {}
            for extent in (
                points_df.groupBy(tree._node().alias("node"))
                .agg(*_extent_aggregates("point", num_dimensions))
                .collect()
            ):
                node = tree.nodes[extent.node]
                if (shard_count := len(node.shards)) > 1:
                    node.dimension = max(
                        range(num_dimensions),
                        key=lambda dim: extent.highs[dim] - extent.lows[dim],
                    )
                    searches[extent.node] = _SplitSearch(
                        extent.bytes * (shard_count // 2) // shard_count
                    )
            for node_id, split_key in sorted(
                tree._find_cuts(points_df, searches).items()
            ):
                node, left = tree.nodes[node_id], len(tree.nodes)
                mid = len(node.shards) // 2
                node.cut, node.left = split_key, left
                tree.nodes += [
                    _SplitNode(node.shards[:mid], left),
                    _SplitNode(node.shards[mid:], left + 1),
                ]
            tree.depth += 1
        return tree

    def shard(self) -> Column:
        """Return an expression for each point's shard id."""
        return _literal_array_element(
            (node.shards[0] for node in self.nodes), self._node()
        )

    def _key(self, node_id: Column) -> Column:
        dimension = _literal_array_element(
            (node.dimension for node in self.nodes), node_id
        )
        return F.shiftleft(F.col("point")[dimension.cast("int")], _TIE_BITS) + F.col(
            "tie"
        )

    def _node(self) -> Column:
        def descend(node_id: Column, _level: Column) -> Column:
            goes_right = self._key(node_id) > _literal_array_element(
                (node.cut for node in self.nodes), node_id
            )
            return _literal_array_element(
                (node.left for node in self.nodes), node_id
            ) + goes_right.cast("bigint")

        return F.aggregate(
            F.array_repeat(F.lit(0), self.depth), F.lit(0).cast("bigint"), descend
        )

    def _find_cuts(
        self, points_df: DataFrame, searches: dict[int, _SplitSearch]
    ) -> dict[int, int]:
        """Find the split keys for a whole tree level at once, narrowing each search range to a single key.

        That key is assigned to whichever side gives the better balance.
        """
        keyed_df = points_df.withColumn("node", self._node()).withColumn(
            "key", self._key(F.col("node"))
        )
        split_keys = {}
        while searches:
            node_searches = [
                searches.get(node_id, _SplitSearch(0, high=-1))
                for node_id in range(len(self.nodes))
            ]
            searches = {}
            for split_bin in _find_split_bins(keyed_df, node_searches).collect():
                if split_bin.low == split_bin.high:
                    split_keys[split_bin.node] = split_bin.low - (
                        2 * split_bin.wanted < split_bin.bytes
                    )
                else:
                    searches[split_bin.node] = _SplitSearch(
                        split_bin.wanted, split_bin.low, split_bin.high
                    )
        return split_keys


def _find_split_bins(
    keyed_df: DataFrame, searches: Sequence[_SplitSearch]
) -> DataFrame:
    """Return the histogram bin in each node's search range where cumulative bytes first exceed ``wanted``."""
    node, key = F.col("node"), F.col("key")
    low = _literal_array_element((s.low for s in searches), node)
    high = _literal_array_element((s.high for s in searches), node)
    bin_width = _literal_array_element(
        ((s.high - s.low + 1) // _BINS + 1 for s in searches), node
    )
    preceding_bytes = F.sum("bytes").over(
        Window.partitionBy("node").orderBy("bin")
    ) - F.col("bytes")
    return (
        keyed_df.groupBy(
            "node",
            F.when(
                key.between(low, high), F.call_function("div", key - low, bin_width)
            ).alias("bin"),
        )
        .agg(
            F.sum("size").alias("bytes"),
            F.min(key).alias("low"),
            F.max(key).alias("high"),
        )
        .filter(F.col("low").between(low, high))
        .withColumn(
            "wanted",
            _literal_array_element((s.wanted for s in searches), node)
            - preceding_bytes,
        )
        .filter((F.col("wanted") >= 0) & (F.col("wanted") < F.col("bytes")))
    )
