"""Deterministic sampling. Results depend only on the seed and row keys, not on row order or partitioning."""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabmill.functions.draws import random_choice, uniform
from tabmill.functions.expressions import Names, col, cols
from tabmill.operators.lookup import Lookup
from tabmill.operators.ranking import running_totals
from tabmill.settings import shuffle_partitions

_RUN_COPIES = 10_000


def sample_fraction(
    df: DataFrame, key: Names, fraction: float = 0.01, seed: int = 42
) -> DataFrame:
    """Keep each row with probability ``fraction``. Duplicate rows are also sampled independently."""
    unique, duplicates = _split_duplicates(df, key)
    start = F.col("_first")
    num_copies = F.col("_copies")
    # Number the copies of a heavily duplicated row in chunks, distributed across the cluster to avoid skew.
    chunks = duplicates.withColumn(
        "_first", F.explode(F.sequence(F.lit(0), num_copies - 1, F.lit(_RUN_COPIES)))
    )
    chunks = chunks.repartition(
        shuffle_partitions(df.sparkSession), *cols(key), "_first"
    )
    exploded = chunks.withColumn(
        "_copy",
        F.explode(F.sequence(start, F.least(start + _RUN_COPIES, num_copies) - 1)),
    )
    sampled = exploded.filter(
        uniform([*cols(df.columns), "_copy"], seed, "sample") < fraction
    )
    return unique.filter(uniform(cols(key), seed, "sample") < fraction).union(
        sampled.select(*cols(df.columns))
    )


def sample_n(
    df: DataFrame,
    key: Names,
    n: int = 100_000,
    by: Names = (),
    seed: int = 1,
    has_copies: bool = True,
) -> DataFrame:
    """Sample exactly ``n`` rows per group, or all rows of a smaller group, with a 1-based ``draw_no``.

    The rows up to any smaller ``draw_no`` also form a valid sample. Rows with equal keys must be exact
    duplicates. They are sampled individually, so a row that makes up a third of the table makes up a third
    of the sample. Counting duplicates shuffles the keys; pass ``has_copies=False`` to skip this when the
    keys are unique.
    """
    unique, duplicates = _split_duplicates(df, key) if has_copies else (df, None)
    scored = unique.withColumn(
        "_draw", uniform([*cols(key), F.lit(0).cast("bigint")], seed, "draw")
    )
    if has_copies:
        scored = scored.unionByName(_sample_duplicates(duplicates, key, n, seed))

    # Only the lowest random scores need ranking. The probability that fewer than n pass the filter is 1e-21.
    oversample_size = math.ceil(n + 10 * math.sqrt(n) + 100)
    group_sizes = Lookup.of(df.groupBy(*cols(by)).agg(F.count("*").alias("_rows")))
    candidates = group_sizes.attach_to_groups(scored, by).filter(
        F.col("_draw") * F.col("_rows") < oversample_size
    )
    ranked = running_totals(
        candidates,
        by,
        ["_draw", *cols(key)],
        {"_drawn": F.lit(1)},
        group_rows=oversample_size,
    )
    draw_no = F.col("_drawn_before") + 1
    return ranked.filter(draw_no <= n).select(
        *cols(df.columns), draw_no.cast("int").alias("draw_no")
    )


def _split_duplicates(df: DataFrame, key: Names) -> tuple[DataFrame, DataFrame]:
    """Split ``df`` into rows with a unique key (not shuffled) and the rest, deduplicated with a ``_copies`` count."""
    key_hash = F.xxhash64(*cols(key))
    key_counts = df.groupBy(key_hash.alias("_key")).agg(F.count("*").alias("_repeats"))
    flagged = Lookup.of(key_counts.filter("_repeats > 1")).attach(
        df, {"_key": key_hash}
    )
    duplicates = (
        flagged.filter("_repeats > 1")
        .groupBy(*cols(df.columns))
        .agg(F.count("*").alias("_copies"))
    )
    return flagged.filter("_repeats IS NULL").drop("_repeats"), duplicates


def _sample_duplicates(
    duplicates: DataFrame, key: Names, n: int, seed: int
) -> DataFrame:
    """Expand each duplicated row into at most ``n`` copies, each with a random score in ``_draw``.

    Copy i of c gets a score in the i-th of c equal intervals, so only the first ``n`` can be selected.
    """
    copy_index = F.col("_copy")
    num_copies = F.col("_copies")
    return (
        duplicates.withColumn(
            "_copy", F.explode(F.sequence(F.lit(0), F.least(num_copies, F.lit(n)) - 1))
        )
        .withColumn(
            "_draw",
            (copy_index + uniform([*cols(key), copy_index], seed, "draw")) / num_copies,
        )
        .drop("_copy", "_copies")
    )


def rebalance(
    df: DataFrame, key: Names, num_partitions: int = 8, output_col: str = "output_no"
) -> DataFrame:
    """Randomly repartition rows into exactly ``num_partitions`` partitions and add each row's partition ID."""
    partition_id = random_choice(cols(key), 0, "rebalance", num_partitions)
    return df.withColumn(output_col, partition_id).repartitionById(
        num_partitions, col(output_col)
    )
