from tabmill.operators import joins
from tests.support import assert_rows, assert_tables_equal, get_physical_plan, table


def test_union_all_matches_columns_by_name(spark):
    first = table(spark, "a int, b int", [(1, 2)])
    second = table(spark, "c int, a int", [(3, 1)])
    assert_rows(
        joins.union_all([first, second, first]),
        [(1, 2, None), (1, None, 3), (1, 2, None)],
    )


def test_join_many_suffixes_overlapping_columns_and_matches_null_keys(spark):
    dfs = [
        table(spark, "id int, v int", [(1, n), (None, -n), (10 * n, 0)])
        for n in (1, 2, 3)
    ]
    joined = joins.join_many(dfs, "id")
    assert joined.columns == ["id", "v_x", "v_y", "v"]
    assert_rows(joined, [(1, 1, 2, 3), (None, -1, -2, -3)])


def test_join_outer_dimension_matches_full_outer_join(spark, both_plans):
    facts = table(
        spark, "id int, status string", [(1, "a"), (2, "a"), (3, "A"), (4, None)]
    )
    dimension = table(
        spark, "name string, share double", [("a", 0.5), ("unused", 0.1), (None, 0.0)]
    )
    joined = joins.join_outer_dimension(facts, dimension, "status", "name")
    assert_tables_equal(
        joined, facts.join(dimension, facts.status == dimension.name, "full_outer")
    )
    assert "FullOuter" not in get_physical_plan(joined)


def test_positional_join_pads_shorter_side_with_nulls(spark):
    left = table(spark, "id int", [(30,), (10,), (20,)])
    right = table(spark, "v int", [(7,), (7,)])
    assert_rows(
        joins.join_positional(left, right, ["id"], ["v"]),
        [(0, 10, 7), (1, 20, 7), (2, 30, None)],
    )
    assert_rows(
        joins.join_positional(left.limit(0), right, ["id"], ["v"]),
        [(0, None, 7), (1, None, 7)],
    )
