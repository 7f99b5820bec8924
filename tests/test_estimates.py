"""Tests that sketch-based reports match exact results within their documented error bounds."""

from bisect import bisect_left, bisect_right

import pytest
from pyspark.sql import functions as F

from faultline.reports import estimates, queries
from faultline.reports.expected_sql import STAR
from tests.support import collect_sorted_rows, run_duckdb


@pytest.fixture(params=["sample_data", "awkward_data", "empty_data"])
def data(request):
    return request.getfixturevalue(request.param)


def test_failing_sensor_estimates_are_within_five_percent(spark, data):
    exact_sql = """
        WITH failed AS (SELECT sensor_code, log_datetime::DATE AS d FROM sensor_logs
                        WHERE log_type = 'ERROR' AND sensor_code IS NOT NULL AND log_datetime IS NOT NULL)
        SELECT kind, period, count(*), count(DISTINCT sensor_code)
        FROM (SELECT sensor_code, unnest(['day', 'week', 'all']) AS kind,
                     unnest([d, date_trunc('week', d)::DATE, (SELECT min(d) FROM failed)]) AS period FROM failed)
        GROUP BY ALL"""
    estimated_rows = collect_sorted_rows(queries.approx_failing_sensors(spark, data))
    exact_rows = collect_sorted_rows(run_duckdb(data, exact_sql))
    for (*period, estimated_count), (*expected_period, exact_count) in zip(
        estimated_rows, exact_rows, strict=True
    ):
        assert period == expected_period
        assert abs(estimated_count - exact_count) <= max(2, 0.05 * exact_count)


def test_daily_sketch_size_is_bounded_at_high_cardinality(spark):
    logs_df = spark.range(500_000).selectExpr(
        "id AS sensor_code",
        "'ERROR' AS log_type",
        "TIMESTAMP_NTZ '2024-03-04 00:00:00' AS log_datetime",
    )
    sketches_df = estimates.sketch_failing_sensors(logs_df)
    assert len(sketches_df.first().sensors) < 20_000
    assert estimates.estimate_failing_sensors_per_period(
        sketches_df
    ).first().failing_sensors == pytest.approx(500_000, rel=0.05)


def test_quantiles_are_within_rank_error_bound(spark, data):
    exact_sql = f"""
        SELECT group_name, measure_name, list(v::DOUBLE ORDER BY v)
        FROM (UNPIVOT {STAR} ON temperature, vibration INTO NAME measure_name VALUE v) GROUP BY ALL"""
    values_by_key = {
        (group, measure): sorted_values
        for group, measure, sorted_values in collect_sorted_rows(
            run_duckdb(data, exact_sql)
        )
    }
    estimated_rows = collect_sorted_rows(
        queries.approx_measurement_quantiles(spark, data)
    )

    assert [row[:3] for row in estimated_rows] == collect_sorted_rows(
        (*key, percentile) for key in values_by_key for percentile in (1, 50, 95, 99)
    )
    for group, measure, percentile, reading_count, estimate in estimated_rows:
        sorted_values = values_by_key[group, measure]
        assert (
            reading_count == len(sorted_values)
            and sorted_values[0] <= estimate <= sorted_values[-1]
        )
        assert (
            bisect_left(sorted_values, estimate)
            <= (percentile / 100 + 0.002) * reading_count + 1
        )
        assert (
            bisect_right(sorted_values, estimate)
            >= (percentile / 100 - 0.002) * reading_count - 1
        )


def assert_heavy_hitters_found(heavy_hitters, exact_counts):
    total = sum(exact_counts.values())
    assert {sensor for sensor, n in exact_counts.items() if n >= 0.002 * total} <= {
        row[0] for row in heavy_hitters
    }
    for sensor, estimate, reported_total in heavy_hitters:
        assert reported_total == total
        assert exact_counts[sensor] >= 0.001 * total
        assert abs(estimate - exact_counts[sensor]) <= 0.001 * total


def test_frequent_failing_sensors(spark, data):
    exact_sql = "SELECT sensor_code, count(*) FROM sensor_logs WHERE log_type = 'ERROR' AND sensor_code NOTNULL GROUP BY 1"
    heavy_hitters = collect_sorted_rows(
        queries.approx_frequent_failing_sensors(spark, data)
    )
    assert_heavy_hitters_found(
        heavy_hitters, dict(collect_sorted_rows(run_duckdb(data, exact_sql)))
    )


def test_finds_heavy_hitters_when_cardinality_far_exceeds_sketch_capacity(spark):
    sensor_col = F.when(
        F.col("id") % 4 == 0, -F.floor(F.sqrt(F.col("id") % 40_000))
    ).otherwise(F.col("id"))
    logs_df = spark.range(400_000, numPartitions=7).select(
        sensor_col.alias("sensor_code"), F.lit("ERROR").alias("log_type")
    )
    heavy_hitters = collect_sorted_rows(
        estimates.find_frequent_failing_sensors(logs_df)
    )
    assert len(heavy_hitters) > 30
    assert_heavy_hitters_found(
        heavy_hitters, dict(collect_sorted_rows(logs_df.groupBy("sensor_code").count()))
    )
