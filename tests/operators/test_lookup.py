from pyspark.sql import functions as F

from tabmill.operators.lookup import Lookup
from tabmill.settings import BROADCAST_BYTES
from tests.support import assert_rows, get_physical_plan, session_settings, table


def test_lookup_follows_sql_join_semantics(spark, both_plans):
    df = table(spark, "k bigint", [(1,), (1,), (2,), (None,)])
    lookup = Lookup.of(
        table(spark, "k int, v string", [(1, "one"), (3, "three"), (None, "none")])
    )
    left_joined = lookup.attach(df, {"k": df.k})
    assert_rows(left_joined, [(1, "one"), (1, "one"), (2, None), (None, None)])
    assert_rows(lookup.attach(df, {"k": df.k + 1}, "inner"), [(2, "three")])
    assert_rows(
        lookup.attach_to_groups(df, "k"), [(1, "one"), (1, "one"), (None, "none")]
    )
    assert ("BroadcastHashJoin" in get_physical_plan(left_joined)) == (
        both_plans == "direct"
    )


def test_size_estimate_includes_string_length(spark):
    assert (
        Lookup.of(table(spark, "k int, v string", [(1, "x" * 10_000)])).size_bytes
        > 10_000
    )


def test_skewed_key_is_split_across_partitions_when_lookup_is_too_large_to_broadcast(
    spark,
):
    skewed_key = F.when(F.col("id") % 10 < 8, 7).otherwise(F.col("id"))
    df = spark.range(40_000, numPartitions=16).select(skewed_key.alias("k"))
    settings = {BROADCAST_BYTES: "1000", "spark.sql.adaptive.enabled": "false"}
    with session_settings(spark, settings):
        lookup = Lookup.of(
            spark.range(40_000).select(
                F.col("id").alias("k"), (-F.col("id")).alias("v")
            )
        )
        joined = lookup.attach(df, {"k": df.k}).filter(F.col("v") == -F.col("k"))
        partition_sizes = [
            row["count"]
            for row in joined.groupBy(F.spark_partition_id()).count().collect()
        ]
    assert sum(partition_sizes) == 40_000
    assert max(partition_sizes) < 0.6 * 40_000
