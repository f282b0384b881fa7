"""Joins between a large DataFrame and a lookup table of any size with one row per key."""

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, MapType, StringType, StructType

from tabmill.functions.expressions import Names, as_list, col, lookup_literal
from tabmill.operators.columns import rename_columns
from tabmill.settings import broadcast_bytes, shuffle_partitions
from tabmill.workspace import materialize

_VARIABLE_WIDTH = StringType | BinaryType | ArrayType | MapType | StructType
_BUCKETS_PER_PARTITION = 16


def row_bytes(df: DataFrame) -> Column:
    """Estimate the size in bytes of a row of ``df`` in a hash table."""
    size = F.lit(16 + 8 * len(df.columns)).cast("bigint")
    for field in df.schema:
        if isinstance(field.dataType, _VARIABLE_WIDTH):
            size += F.coalesce(F.octet_length(col(field.name).cast("string")), F.lit(0))
    return size


@dataclass(frozen=True)
class Lookup:
    """A lookup table and its estimated size.

    Uses a broadcast join if the table is small enough, otherwise a sort-merge join with hot keys salted.
    """

    table: DataFrame
    size_bytes: int

    @classmethod
    def of(cls, df: DataFrame) -> "Lookup":
        """Materialize ``df`` and estimate its size."""
        table = materialize(df)
        return cls(table, table.agg(F.sum(row_bytes(table))).first()[0] or 0)

    def attach(
        self, df: DataFrame, on: Mapping[str, Column], how: str = "left"
    ) -> DataFrame:
        """Add the lookup's non-key columns to ``df`` with a left or inner join.

        ``on`` maps each join key of the lookup to the matching expression over ``df``.
        """
        return self._join(df, on, how, match_nulls=False)

    def attach_to_groups(self, df: DataFrame, by: Names) -> DataFrame:
        """Join per-group statistics back to the rows of ``df``, using null-safe equality on the group keys."""
        if as_list(by):
            return self._join(
                df, {name: col(name) for name in as_list(by)}, "inner", match_nulls=True
            )
        global_stats = self.table.select(F.struct("*")).scalar()
        return (
            df.withColumn("_overall", global_stats)
            .select("*", "_overall.*")
            .drop("_overall")
        )

    def _join(
        self, df: DataFrame, on: Mapping[str, Column], how: str, match_nulls: bool
    ) -> DataFrame:
        key_aliases = {name: f"_lookup_key_{i}" for i, name in enumerate(on)}
        table = rename_columns(self.table, key_aliases)
        condition = [
            (
                expr.eqNullSafe(F.col(key_aliases[name]))
                if match_nulls
                else expr == F.col(key_aliases[name])
            )
            for name, expr in on.items()
        ]
        if self.size_bytes <= broadcast_bytes(df.sparkSession):
            return df.join(F.broadcast(table), condition, how).drop(
                *key_aliases.values()
            )

        probe_keys = [
            expr.try_cast(self.table.schema[name].dataType) for name, expr in on.items()
        ]
        df, table = _salt_hot_keys(
            df, probe_keys, table, [F.col(name) for name in key_aliases.values()]
        )
        condition.append(F.col("_salt") == F.col("_lookup_salt"))
        return df.join(table.hint("merge"), condition, how).drop(
            *key_aliases.values(), "_salt", "_lookup_salt"
        )


def _salt_hot_keys(
    df: DataFrame,
    probe_keys: Sequence[Column],
    table: DataFrame,
    lookup_keys: Sequence[Column],
) -> tuple[DataFrame, DataFrame]:
    """Salt each hot key of ``df`` in proportion to its row count, and replicate its lookup row per salt.

    Keys are counted in a fixed number of hash buckets, so detecting skew needs only a tiny shuffle. The salt
    is derived from the input partition ID, so it is stable across task retries regardless of row order.
    """
    num_partitions = shuffle_partitions(df.sparkSession)

    def get_bucket(key: Sequence[Column]) -> Column:
        return F.pmod(F.xxhash64(*key), num_partitions * _BUCKETS_PER_PARTITION).cast(
            "int"
        )

    bucket_sizes = dict(df.groupBy(get_bucket(probe_keys)).count().collect())
    threshold = sum(bucket_sizes.values()) / num_partitions / 2
    salt_counts = {
        bucket: math.ceil(size / threshold)
        for bucket, size in bucket_sizes.items()
        if size > threshold
    }

    def get_salt_count(key: Sequence[Column]) -> Column:
        return F.coalesce(lookup_literal(get_bucket(key), salt_counts), F.lit(1))

    return (
        df.withColumn("_salt", F.spark_partition_id() % get_salt_count(probe_keys)),
        table.withColumn(
            "_lookup_salt",
            F.explode(F.sequence(F.lit(0), get_salt_count(lookup_keys) - 1)),
        ),
    )
