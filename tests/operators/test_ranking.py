import random

from pyspark.sql import functions as F

from tabmill.operators.ranking import add_row_id, running_totals
from tests.support import assert_rows, get_physical_plan, table


def test_row_ids_are_consecutive_and_follow_sort_order(spark):
    values = random.Random(1).choices(range(300), k=1000)
    numbered = add_row_id(table(spark, "x int", [(x,) for x in values]), [F.desc("x")])
    assert_rows(numbered, [(x, i) for i, x in enumerate(sorted(values, reverse=True))])
    assert "Window" not in get_physical_plan(numbered)


def test_add_row_id_handles_empty_input(spark):
    assert add_row_id(table(spark, "x int", []), ["x"]).collect() == []


def test_add_row_id_distributes_duplicate_rows_across_partitions(spark):
    numbered = add_row_id(
        spark.range(8000, numPartitions=8).select(F.lit(1).alias("x")), ["x"]
    )
    partition_sizes = [
        row["count"]
        for row in numbered.groupBy(F.spark_partition_id()).count().collect()
    ]
    assert max(partition_sizes) <= 4000
    assert tuple(numbered.agg(F.count_distinct("row_id"), F.max("row_id")).first()) == (
        8000,
        7999,
    )


def test_running_totals_match_brute_force(spark, both_plans):
    rng = random.Random(2)
    rows = [
        (rng.choice(["hot", "hot", "a", None]), position, rng.randrange(9))
        for position in range(200)
    ]
    expected = [
        (
            *(group, position, weight),
            sum(w for g, p, w in rows if g == group and p < position),
            sum(w for g, _, w in rows if g == group),
        )
        for group, position, weight in rows
    ]
    df = table(spark, "g string, place int, w bigint", rows)
    totals = running_totals(df, "g", ["place"], {"w": F.col("w")})
    assert_rows(totals.select(*df.columns, "w_before", "w_total"), expected)
