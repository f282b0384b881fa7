import numpy as np

from tabmill.operators.charts import box_stats, histogram, scatter_grid
from tabmill.operators.distribution import Distribution
from tests.support import NAN, assert_rows, table


def test_histogram_matches_numpy(spark, both_plans):
    groups = {"wide": [0.0, 1.0, 2.0, 2.0, 8.0], None: [3.0, 3.0]}
    invalid_rows = [("wide", NAN), ("wide", float("inf")), ("empty", None)]
    df = table(
        spark,
        "g string, x double",
        [*((g, x) for g, xs in groups.items() for x in xs), *invalid_rows],
    )
    expected = []
    for group, values in groups.items():
        counts, edges = np.histogram(values, bins=4)
        expected += [
            (group, "x", i, edges[i], edges[i + 1], counts[i]) for i in range(4)
        ]
    assert_rows(histogram(df, "x", by="g", bins=4), expected)


def test_whiskers_end_at_most_extreme_values_within_iqr_fences(spark, both_plans):
    spread = [-20, 0, 2, 3, 4, 5, 6, 12, 13]
    flat = [0, 0, 0, 0, 0, 0, 0, 0, 1]
    rows = [(*pair, None) for pair in zip(spread, flat, strict=True)]
    df = table(spark, "spread int, flat int, none int", rows)
    expected = [("spread", 9, 2, 4, 6, 0, 12, 2), ("flat", 9, 0, 0, 0, 0, 0, 1)]
    assert_rows(box_stats(Distribution.of(df, df.columns)), expected)


def test_scatter_grid_shares_axes_across_classes(spark):
    rows = [
        (0.0, 5, "a"),
        (1.0, 5, "a"),
        (10.0, 5, None),
        (NAN, 99, "a"),
        (99.0, None, "a"),
    ]
    cells = scatter_grid(
        table(spark, "x double, y int, c string", rows),
        [("x", "y")],
        classes="c",
        bins=5,
    )
    assert_rows(cells, [("x", "y", 0, 0, "a", 2, 2), ("x", "y", 4, 0, None, 1, 0)])
