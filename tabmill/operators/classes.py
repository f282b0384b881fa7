"""Label encoding for classification targets."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tabmill.functions.expressions import col
from tabmill.settings import MAX_CLASSES, max_classes


@dataclass(frozen=True)
class Classes:
    """Class labels of any type, sorted in ascending order and indexed from 0."""

    labels: Sequence[object]
    data_type: str

    @classmethod
    def count(cls, df: DataFrame, label: str) -> tuple["Classes", list[int]]:
        """Return the distinct non-null classes and their row counts."""
        counts_df = df.filter(col(label).isNotNull()).groupBy(col(label)).count()
        class_limit = max_classes(df.sparkSession)
        rows = counts_df.orderBy(col(label)).limit(class_limit + 1).collect()
        if len(rows) > class_limit:
            raise ValueError(
                f"{label!r} has over {class_limit} values. If they are classes, raise {MAX_CLASSES}."
            )
        return cls([value for value, _ in rows], dict(df.dtypes)[label]), [
            row_count for _, row_count in rows
        ]

    def number_of(self, label: Column) -> Column:
        """Map a label to its class index."""
        return (F.array_position(self._array(), label) - 1).cast("int")

    def label_of(self, index: Column) -> Column:
        """Map a class index to its label."""
        return F.get(self._array(), index)

    def _array(self) -> Column:
        return F.lit(list(self.labels)).cast(f"array<{self.data_type}>")
