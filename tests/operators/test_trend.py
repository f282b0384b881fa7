import numpy as np
import pytest

from tabmill.operators import trend
from tabmill.operators.trend import lowess_trend
from tests.brute_force import lowess
from tests.support import NAN, assert_rows, table


def make_point_groups():
    rng = np.random.default_rng(5)
    x = rng.integers(0, 40, 150)
    skewed_x = np.concatenate([np.full(60, 7), rng.integers(0, 20, 25)])
    return {
        "curve with outliers": (x, np.sin(x / 8) + rng.standard_cauchy(150) / 10),
        "mostly zero": (x, np.maximum(rng.normal(x / 10 - 3, 3).round(), 0)),
        "one crowded x": (skewed_x, rng.normal(skewed_x)),
        "constant": (x[:20], np.zeros(20)),
        "two rows": (np.array([1, 2]), np.array([5.0, 7.0])),
        None: (np.array([3]), np.array([4.0])),
    }


@pytest.mark.parametrize("robust_iters", [0, 3])
def test_lowess_trend_matches_brute_force(spark, robust_iters):
    groups = make_point_groups()
    rows = [
        (g, int(x), float(y))
        for g, points in groups.items()
        for x, y in zip(*points, strict=True)
    ]
    df = table(
        spark,
        "g string, x int, y double",
        [*rows, ("constant", None, 1.0), ("constant", 1, NAN)],
    )
    expected = [
        (g, *point)
        for g, (x, y) in groups.items()
        for point in lowess(x, y, robust_iters).items()
    ]
    assert_rows(lowess_trend(df, "x", "y", "g", robust_iters=robust_iters), expected)


def test_recovers_linear_trend_despite_outlier(spark, both_plans):
    rows = [(x, 2.0 * x + (500 if x == 10 else (-1) ** x / 100)) for x in range(40)]
    fitted = lowess_trend(table(spark, "x int, y double", rows), "x", "y").collect()
    assert max(abs(row.trend - 2 * row.x) for row in fitted) < 0.02


def test_blockwise_fit_matches_brute_force(spark, monkeypatch):
    monkeypatch.setattr(trend, "_BLOCK_POINTS", 7)
    x, y = make_point_groups()["curve with outliers"]
    rows = [("many", int(a), float(b)) for a, b in zip(x, y, strict=True)] + [
        ("one", 3, 4.0)
    ]
    expected = [("many", *point) for point in lowess(x, y, 1).items()] + [
        ("one", 3, 4.0)
    ]
    df = table(spark, "g string, x int, y double", rows)
    assert_rows(lowess_trend(df, "x", "y", "g", robust_iters=1), expected)
