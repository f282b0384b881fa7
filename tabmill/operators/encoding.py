"""Categorical encoding.

``StringIndexer`` collects each vocabulary on one machine. Here a vocabulary is a DataFrame, indexed with a
distributed sort and applied with a join, so it can be as large as the data.
"""

from collections.abc import Mapping, Sequence
from functools import cached_property

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from tabmill.functions.expressions import (
    Names,
    as_list,
    col,
    lookup_literal,
    literal_at,
)
from tabmill.operators.columns import nan_to_null
from tabmill.operators.distribution import Distribution
from tabmill.operators.lookup import Lookup, row_bytes
from tabmill.operators.ranking import add_row_id

MAX_ONE_HOT_COLUMNS = 10_000
"""Default limit on the number of columns that one-hot encoding can add."""


class Vocabulary:
    """Maps each ``value`` of a set of string columns to a 0-based ``code``, stored in ``entries``."""

    def __init__(self, entries: DataFrame):
        self.entries = entries

    @classmethod
    def fit(
        cls, df: DataFrame, columns: Names, by_frequency: bool = False
    ) -> "Vocabulary":
        """Index each column's non-null values in code-point order, optionally by descending frequency first."""
        columns = as_list(columns)
        string_values = F.array(*[col(name).cast("string") for name in columns]).cast(
            "array<string>"
        )
        unpivoted = df.select(
            F.posexplode(string_values).alias("place", "value")
        ).dropna()
        order = [F.desc("count"), "value"] if by_frequency else ["value"]
        indexed = add_row_id(
            unpivoted.groupBy("place", "value").count(), ["place", *order]
        )
        column_offsets = dict(indexed.groupBy("place").agg(F.min("row_id")).collect())
        return cls(
            indexed.select(
                literal_at(columns, "place").cast("string").alias("column_name"),
                "value",
                (
                    F.col("row_id") - lookup_literal(F.col("place"), column_offsets)
                ).alias("code"),
            )
        )

    def size(self, column: str) -> int:
        """Return the vocabulary size for a column."""
        return self._about(column).size

    def first(self, column: str) -> str | None:
        """Return the value with code 0, or None if the column's vocabulary is empty."""
        return self._about(column).first

    def encode(self, df: DataFrame, output_names: Mapping[str, str]) -> DataFrame:
        """Add each column's code under its output name. Null and unseen values are encoded as null."""
        for column, output_name in output_names.items():
            entries = self.entries.filter(F.col("column_name") == column)
            lookup = Lookup(
                entries.select("value", F.col("code").alias(output_name)),
                self._about(column).bytes,
            )
            df = lookup.attach(df, {"value": col(column).cast("string")})
        return df

    def _about(self, column: str) -> Row:
        return self._outline.get(column, Row(size=0, bytes=0, first=None))

    @cached_property
    def _outline(self) -> dict[str, Row]:
        stats = self.entries.groupBy("column_name").agg(
            F.count("*").alias("size"),
            F.sum(row_bytes(self.entries.drop("column_name"))).alias("bytes"),
            F.max(F.when(F.col("code") == 0, F.col("value"))).alias("first"),
        )
        return {row.column_name: row for row in stats.collect()}


def label_encode(df: DataFrame, columns: Names) -> DataFrame:
    """Add ``<name>_encoded``, each string's index in its column's sorted distinct values. Nulls are preserved."""
    return Vocabulary.fit(df, columns).encode(
        df, {name: f"{name}_encoded" for name in as_list(columns)}
    )


def frequency_index(train: DataFrame, df: DataFrame, columns: Names) -> DataFrame:
    """Add ``<name>_index``, each string's index by descending frequency in ``train``.

    Null and unseen values share one extra index, equal to the vocabulary size.
    """
    vocabulary = Vocabulary.fit(train, columns, by_frequency=True)
    output_names = {name: f"{name}_index" for name in as_list(columns)}
    return vocabulary.encode(df, output_names).withColumns(
        {
            output: F.coalesce(col(output), F.lit(vocabulary.size(name)))
            for name, output in output_names.items()
        }
    )


def impute_category(
    train: DataFrame, df: DataFrame, columns: Names, prefix: str = "imputed_"
) -> DataFrame:
    """Add a prefixed copy of each column, replacing null and unseen values with its mode in ``train``."""
    vocabulary = Vocabulary.fit(train, columns, by_frequency=True)
    output_names = {name: prefix + name for name in as_list(columns)}
    return vocabulary.encode(df, output_names).withColumns(
        {
            output: F.when(col(output).isNotNull(), col(name)).otherwise(
                F.lit(vocabulary.first(name))
            )
            for name, output in output_names.items()
        }
    )


def get_category_levels(
    source: DataFrame | Distribution,
    columns: Names,
    max_levels: int = MAX_ONE_HOT_COLUMNS,
) -> dict[str, list]:
    """Return the sorted distinct values of a few categorical columns, from one scan or precomputed counts."""
    columns = as_list(columns)
    if isinstance(source, Distribution):
        long_df, values = source.counts, dict.fromkeys(columns, F.col("value"))
    else:
        long_df = nan_to_null(source).withColumn(
            "column_name", F.explode(F.lit(columns))
        )
        values = {name: col(name) for name in columns}
    # Each row populates only one column. Keeping the columns separate allows their data types to differ.
    sparse_cols = [
        F.when(F.col("column_name") == name, value).alias(name)
        for name, value in values.items()
    ]
    rows = (
        long_df.select(*sparse_cols)
        .dropna("all")
        .distinct()
        .limit(max_levels + 1)
        .collect()
    )
    if len(rows) > max_levels:
        raise ValueError(
            f"{columns} have more than {max_levels} values; give them codes instead of flags."
        )
    return {
        name: sorted(row[name] for row in rows if row[name] is not None)
        for name in columns
    }


def one_hot_column_name(column: str, level: object) -> str:
    """Return an indicator column name such as ``cp_4``. Whole numbers are formatted without decimals."""
    return f"{column}_{int(level) if isinstance(level, float) and level.is_integer() else level}"


def one_hot(df: DataFrame, levels: Mapping[str, Sequence[object]]) -> DataFrame:
    """Replace each column in ``levels`` with one 0/1 indicator column per level.

    ``levels`` comes from :func:`get_category_levels`. Missing values are encoded as all zeros.
    """
    indicators = {
        one_hot_column_name(name, level): col(name).eqNullSafe(level).cast("int")
        for name, values in levels.items()
        for level in values
    }
    return df.withColumns(indicators).drop(*levels)
