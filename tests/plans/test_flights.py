import math
import re
from collections import Counter

import numpy as np
import pandas as pd
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from tabmill.plans.flights import carriers, jobs, queries, sql
from tabmill.plans.samples import export_sample
from tabmill.sources.files import scan_csv
from tabmill.sources.inputs import read_table
from tabmill.sources.sinks import write_csv, write_parquet
from tabmill.streaming.tables import UpsertTable
from tests.brute_force import lowess
from tests.support import (
    assert_rows,
    assert_tables_equal,
    get_physical_plan,
    collect_sorted_rows,
    run_sql,
)


def test_delay_trend_matches_brute_force(spark, rough_dir):
    flights = pd.read_parquet(f"{rough_dir}/flights.parquet").dropna(
        subset=["crs_dep_time", "arr_delay"]
    )
    expected = []
    for month, rows in flights.groupby(["flight_year", "flight_month"]):
        dep_times = rows.crs_dep_time.to_numpy(int)
        delays = rows.arr_delay.clip(lower=0).to_numpy()
        minutes = dep_times // 100 * 60 + dep_times % 100
        distinct_times = set(zip(dep_times, minutes, strict=True))
        for name, y in {"arr_delay": delays, "log_arr_delay": np.log1p(delays)}.items():
            trend = lowess(minutes, y)
            expected += [
                (*month, name, dep_time, trend[x]) for dep_time, x in distinct_times
            ]
    assert_rows(queries.flights_delay_trend(spark, rough_dir), expected)


def test_approximate_profile_is_close_to_exact_profile(spark, medium_dir):
    flights = pd.read_parquet(f"{medium_dir}/flights.parquet").select_dtypes("number")
    profile = queries.flights_profile_approx(spark, medium_dir).collect()
    assert sorted(row.column_name for row in profile) == sorted(flights.columns)
    for row in profile:
        values = flights[row.column_name].dropna()
        assert (row.n, row.min_value, row.max_value) == (
            len(values),
            values.min(),
            values.max(),
        )
        assert row.distinct_estimate == pytest.approx(values.nunique(), rel=0.05)
        for probability, quartile in {
            0.25: row.q1,
            0.5: row.median,
            0.75: row.q3,
        }.items():
            assert (values == quartile).any()
            assert (
                (values < quartile).mean() - 0.001
                <= probability
                <= (values <= quartile).mean() + 0.001
            )


def test_monthly_samples_have_exact_sizes_and_are_representative(spark, medium_dir):
    flights = pd.read_parquet(f"{medium_dir}/flights.parquet")
    samples = queries.flights_sample_exact(spark, medium_dir).toPandas()
    assert samples.groupby(["flight_month", "sample_size"]).ngroups == 24
    for (month, size), sample in samples.groupby(["flight_month", "sample_size"]):
        population = flights[flights.flight_month == month]
        assert sorted(sample.draw_no) == list(range(1, min(size, len(population)) + 1))
        assert Counter(sample.report_id) <= Counter(population.report_id)
        proportions = [
            rows.origin.value_counts(normalize=True) for rows in (sample, population)
        ]
        assert proportions[0].sub(
            proportions[1], fill_value=0
        ).abs().max() < 2.5 / math.sqrt(len(sample))


def test_both_csv_outputs_match_sample(spark, medium_dir, tmp_path):
    flights = read_table(spark, medium_dir, "flights")
    outputs = str(tmp_path / "folder"), str(tmp_path / "sample.csv")
    sample = export_sample(spark, flights, *outputs, ["report_id"])
    assert sample.count() == pytest.approx(
        flights.count() / 100, abs=math.sqrt(flights.count()) / 2
    )
    assert sample.exceptAll(flights).isEmpty()
    for output in outputs:
        assert_tables_equal(
            scan_csv(spark, output, infer=False, types=dict(flights.dtypes)), sample
        )
    with pytest.raises(FileExistsError):
        export_sample(spark, flights, outputs[0], str(tmp_path / "other.csv"))


def test_reloading_month_from_csv_overwrites_only_its_partition(
    spark, small_dir, tmp_path
):
    flights = read_table(spark, small_dir, "flights")
    output = str(tmp_path / "output")
    before = collect_sorted_rows(
        jobs.write_monthly_partitions(spark, flights, output).drop("taxi_in")
    )
    write_csv(flights.withColumn("taxi_in", F.lit(-1.0)), str(tmp_path / "corrected"))
    after = jobs.write_monthly_partitions(
        spark, str(tmp_path / "corrected"), output, month=7
    )
    assert_rows(after.drop("taxi_in"), before)
    assert_rows(after.where("taxi_in = -1").select("flight_month").distinct(), [(7,)])
    assert "PartitionFilters: [isnotnull(flight_month" in get_physical_plan(
        after.where("flight_month = 7")
    )
    with pytest.raises(ValueError, match="tail_number"):
        jobs.write_monthly_partitions(spark, flights.drop("tail_number"), output)


def test_sampled_monthly_study_writes_all_tables(spark, small_dir, tmp_path):
    summary = jobs.write_monthly_study(
        spark, f"{small_dir}/flights.parquet", str(tmp_path), sample_size=50
    )
    assert_rows(summary.select("n_rows"), [(50,)] * 12)
    assert len(list(tmp_path.glob("*/_SUCCESS"))) == 12
    derived = spark.read.parquet(str(tmp_path / "derived_flights"))
    assert {
        "unique_carrier",
        "weekday",
        "log_arr_delay",
        "decimal_dep_time",
        "speed",
    } <= set(derived.columns)


def test_delay_report_filters_by_origin_airport(spark, small_dir, tmp_path):
    flights = read_table(spark, small_dir, "flights")
    airlines = jobs.write_delay_report(spark, flights, str(tmp_path), origin="ORD")
    assert_tables_equal(
        airlines, carriers.airline_delays(flights.where("origin = 'ORD'"))
    )
    assert len(list(tmp_path.glob("*/_SUCCESS"))) == 4


def test_long_airtime_filter_is_pushed_down_to_scan(spark, small_dir):
    plan = get_physical_plan(queries.flights_long_airtime(spark, small_dir))
    assert "GreaterThan(air_time,500.0)" in plan
    assert "taxi_in" not in plan


def test_redelivered_reports_are_deduplicated_after_restart(
    spark, small_dir, tmp_path, fail_after
):
    flights = read_table(spark, small_dir, "flights")
    landing = str(tmp_path / "in")
    output = str(tmp_path / "out")
    write_parquet(flights.where("day_of_month > 10"), landing)
    fail_after(UpsertTable, "upsert", 1)
    with pytest.raises(StreamingQueryException):
        jobs.stream_daily_delays(spark, landing, output)
    write_parquet(flights.where("day_of_month < 20"), landing, "append")
    assert_tables_equal(
        jobs.stream_daily_delays(spark, landing, output),
        run_sql(sql.DAILY_DELAYS, small_dir),
    )


def test_monthly_study_scans_reports_six_times(
    spark, small_dir, tmp_path, stored_plans
):
    jobs.write_monthly_study(spark, f"{small_dir}/flights.parquet", str(tmp_path))
    assert len(re.findall(r"Location: .*flights\.parquet", "".join(stored_plans))) == 6
    for name, statement in (
        ("histograms", sql.MONTHLY_HISTOGRAMS),
        ("scatter_grids", sql.MONTHLY_SCATTER),
    ):
        assert_tables_equal(
            spark.read.parquet(f"{tmp_path}/{name}"), run_sql(statement, small_dir)
        )
