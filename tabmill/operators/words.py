"""Word counts."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabmill.functions.expressions import col

MIN_COUNT = 3


def word_count(df: DataFrame, text_col: str, min_count: int = MIN_COUNT) -> DataFrame:
    """Return each ``word`` seen at least ``min_count`` times in a batch or stream, with its count ``n``.

    Text is split on single spaces only, so empty tokens are counted and case and punctuation are preserved.
    """
    words = df.select(F.explode(F.split(col(text_col), " ")).alias("word"))
    return (
        words.groupBy("word")
        .agg(F.count("*").alias("n"))
        .filter(F.col("n") >= min_count)
    )
