"""Test iterative reliability analyses against brute-force references, and skew handling for crowded time slots."""

import math
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from faultline.operators import joins
from faultline.reliability import (
    cofailure,
    expected_sql,
    incidents,
    origins,
    queries,
    track_record,
)
from faultline.sources.dataset import Dataset
from tests.support import (
    CLOCK_RESET,
    assert_matches_sql,
    assert_rows,
    at,
    make_failure_row,
    get_physical_plan,
    make_relation_df,
    collect_sorted_rows,
    run_duckdb,
    make_silver_logs_df,
    write_dataset,
)


def brute_force_scores(folder):
    sql = f"SELECT asset_id, floor(epoch(log_datetime) / 60)::BIGINT, sensor_id FROM {expected_sql.DATED_FAILURES}"
    sensors_by_minute = defaultdict(set)
    weights = defaultdict(Counter)
    for asset, minute, sensor in collect_sorted_rows(run_duckdb(folder, sql)):
        sensors_by_minute[asset, minute].add(sensor)
    for (asset, minute), leaders in sensors_by_minute.items():
        for follower in sensors_by_minute.get((asset, minute + 1), ()):
            weights[follower].update(leaders - {follower})

    sensors = set().union(*sensors_by_minute.values())
    scores = {sensor: 1 / len(sensors) for sensor in sensors}
    for _ in range(20):
        dangling_mass = sum(scores[sensor] for sensor in sensors if not weights[sensor])
        contributions = {sensor: dangling_mass / len(sensors) for sensor in sensors}
        for follower, leaders in weights.items():
            for leader, weight in leaders.items():
                contributions[leader] += scores[follower] * weight / leaders.total()
        scores = {
            sensor: 0.15 / len(sensors) + 0.85 * contributions[sensor]
            for sensor in sensors
        }
    return scores.items()


@pytest.mark.parametrize(
    ("fixture", "pool_above"),
    [
        ("sample_data", origins.POOLING_THRESHOLD),
        ("awkward_data", 1),
        ("empty_data", 1),
    ],
)
def test_origin_scores_match_brute_force(spark, request, fixture, pool_above):
    data = Dataset(spark, request.getfixturevalue(fixture))
    assert_rows(
        origins.compute_origin_scores(data.logs, data.relation, pool_above),
        brute_force_scores(data.folder),
        1e-12,
    )


@pytest.mark.parametrize("fixture", ["sample_data", "awkward_data", "empty_data"])
def test_weibull_fit_is_local_likelihood_maximum(spark, request, fixture):
    folder = request.getfixturevalue(fixture)
    uptime_sql = f"""
        SELECT group_name, list(hours) FILTER (is_completed) AS completed, list(hours)
        FROM {expected_sql.UPTIME_INTERVALS} WHERE hours > 0
        GROUP BY group_name HAVING len(completed) >= 10 AND list_min(completed) < list_max(completed)"""

    def log_likelihood(completed, durations, shape, scale):
        log_hazards = math.log(shape / scale) + (shape - 1) * np.log(
            np.divide(completed, scale)
        )
        return math.fsum(log_hazards) - math.fsum(np.divide(durations, scale) ** shape)

    fits = collect_sorted_rows(queries.group_weibull_fit(spark, folder))
    groups = collect_sorted_rows(run_duckdb(folder, uptime_sql))
    for (*counts, shape, scale), (group, completed, durations) in zip(
        fits, groups, strict=True
    ):
        assert counts == [group, len(completed), len(durations) - len(completed)]
        factors = (1 - 1e-5, 1, 1 + 1e-5)
        best = max(
            log_likelihood(completed, durations, shape * a, scale * b)
            for a in factors
            for b in factors
        )
        assert best == log_likelihood(completed, durations, shape, scale)


def test_pairs_and_clusters_match_sql_with_minimum_tile_size(spark, sample_data):
    data = Dataset(spark, sample_data)
    slots = cofailure.get_failure_slots(data.logs, data.relation)
    assert_matches_sql(
        cofailure.find_cofailure_pairs(slots, 1),
        sample_data,
        expected_sql.SENSOR_COFAILURE_PAIRS,
    )
    assert_matches_sql(
        cofailure.find_cofailure_clusters(slots, 1),
        sample_data,
        expected_sql.COFAILURE_CLUSTERS,
    )


def make_asset_outages(spark, num_sensors, *slots):
    """Build one asset's failures, with a row per sensor and slot. Slots are SQL expressions over the sensor ``id``."""
    return spark.range(num_sensors).selectExpr(
        "1L asset_id", "id sensor_id", f"explode(array({', '.join(slots)})) slot"
    )


def test_single_asset_outage_avoids_all_pairs_comparison(spark):
    pairs = cofailure.find_cofailure_pairs(
        make_asset_outages(spark, 100_000, "-1L", "id DIV 2")
    )
    assert_rows(
        pairs, [(1, sensor, sensor + 1, 2, 1.0) for sensor in range(0, 100_000, 2)]
    )


def test_sensors_with_identical_slots_are_paired_across_tiles(spark):
    num_sensors = 2 * cofailure.SENSORS_PER_TILE + 1
    pairs = cofailure.find_cofailure_pairs(
        make_asset_outages(spark, num_sensors, "1L", "2L", "3L")
    )
    assert_rows(
        pairs, [(1, a, b, 3, 1.0) for b in range(num_sensors) for a in range(b)]
    )


@pytest.mark.parametrize("missed", ["false", "xxhash64(sensor_id, slot) % 10 = 0"])
def test_recurring_hot_slots_are_tiled_and_join_fewer_rows_than_naive_self_join(
    spark, monkeypatch, missed
):
    slots = make_asset_outages(spark, 300, *(f"{slot}L" for slot in range(40))).filter(
        f"not ({missed})"
    )
    original_join, join_results = cofailure._meet, []

    def join_spy(*args):
        join_results.append(original_join(*args))
        return join_results[-1]

    monkeypatch.setattr(cofailure, "_meet", join_spy)
    naive_join = slots.join(
        slots.withColumnRenamed("sensor_id", "other"), ["asset_id", "slot"]
    )
    expected = (
        naive_join.filter("sensor_id < other")
        .groupBy("asset_id", "sensor_id", "other")
        .count()
    )
    assert_rows(cofailure.find_cofailure_pairs(slots).drop("jaccard"), expected)
    rows_per_tile = [
        row["count"]
        for row in join_results[0].groupBy("slot", "tile").count().collect()
    ]
    assert (
        sum(rows_per_tile) < naive_join.count()
        and max(rows_per_tile, default=0) < 300 * 300 / 2
    )


def test_two_outages_among_other_failures_form_one_cluster_without_enumerating_pairs(
    spark,
):
    clusters = cofailure.find_cofailure_clusters(
        make_asset_outages(spark, 50_000, "-1L", "-2L", "id DIV 2")
    )
    assert_rows(
        clusters.groupBy("cluster_id", "cluster_size").count(), [(0, 50_000, 50_000)]
    )


def test_join_with_cached_links_shuffles_only_scores(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    contributions = session.range(9).selectExpr("id % 7 sensor_id", "0.1D received")
    with origins._cache_links_by_sensor(
        session.range(99).selectExpr("id % 9 sensor_id")
    ) as links:
        assert (
            get_physical_plan(origins._with_score(links, contributions, 0.0)).count(
                "ENSURE_REQUIREMENTS"
            )
            == 1
        )


def test_two_outages_form_one_cluster_without_enumerating_pairs(spark):
    clusters = cofailure.find_cofailure_clusters(
        make_asset_outages(spark, 100_000, "1L", "2L")
    )
    assert_rows(
        clusters.groupBy("cluster_id", "cluster_size").count(), [(0, 100_000, 100_000)]
    )


def test_incident_downtime_is_split_at_week_boundary(spark):
    times = [at(days=7, minutes=-10), at(days=7, minutes=15)]
    logs = make_silver_logs_df(
        spark,
        [
            (1, "INFO", 1.0, 1.0, at(days=6)),
            *(make_failure_row(1, time) for time in times),
        ],
    )
    weeks = track_record.compute_weekly_availability(
        logs, make_relation_df(spark, [(10, 1)])
    ).drop("asset_id", "unobserved_seconds")
    assert_rows(
        weeks,
        [
            (at().date(), 1, 86400.0, 600.0, 1 - 600 / 86400),
            (at(days=7).date(), 0, 900.0, 900.0, 0.0),
        ],
    )


def test_incident_trend_classifies_worsening_steady_and_improving_assets(spark):
    exponents = {1: 3.0, 2: 1.0, 3: 0.4}
    logs = [
        make_failure_row(sensor, at(days=90 * (i / 40) ** (1 / beta)))
        for sensor, beta in exponents.items()
        for i in range(41)
    ]
    trends = track_record.compute_incident_trend(
        make_silver_logs_df(spark, logs),
        make_relation_df(spark, [(i, i) for i in exponents]),
    )
    actual = trends.select("asset_id", "trend", F.col("growth_exponent"))
    assert_rows(
        actual,
        [(1, "worsening", 3.0), (2, "steady", 1.0), (3, "improving", 0.4)],
        tolerance=0.1,
    )


def test_clock_reset_gap_is_unobserved_and_does_not_affect_trend_or_availability(spark):
    steady_rows = [make_failure_row(1, at(days=day)) for day in range(0, 61, 3)]
    relation = make_relation_df(spark, [(10, 1)])
    clean_logs, reset_logs = (
        make_silver_logs_df(spark, steady_rows + extra)
        for extra in ([], [(1, "INFO", 1.0, 1.0, CLOCK_RESET)])
    )
    assert_rows(
        track_record.compute_weekly_availability(reset_logs, relation),
        track_record.compute_weekly_availability(clean_logs, relation),
    )
    [before], [after] = (
        track_record.compute_incident_trend(logs, relation).collect()
        for logs in (clean_logs, reset_logs)
    )
    assert (before.trend, before.observed_days, before.unobserved_days) == (
        "steady",
        60,
        0,
    )
    assert after.asDict() == before.asDict() | {
        "unobserved_days": (at() - CLOCK_RESET).days
    }


def write_pre_failure_dataset(folder, copies, listings):
    """Write a dataset with overlapping and empty pre-incident windows, logs on window boundaries, and nulls.

    One sensor's warning appears ``copies`` times, and its asset mapping appears ``listings`` times.
    """
    before_1970 = at(days=-20_000)
    logs = [
        *(make_failure_row(1, at(minutes=minute)) for minute in (60, 60, 91, 300)),
        *(
            (2, "INFO", float(minute), -2.0 * minute, at(minutes=minute))
            for minute in range(-5, 100)
        ),
        *[(3, "WARNING", 2.5, 1.0, at(minutes=45))] * copies,
        (1, None, None, None, at(minutes=45)),
        (1, "WARNING", math.nan, math.inf, at(seconds=1)),
        (None, "WARNING", 1.0, 1.0, at(minutes=45)),
        (4, "INFO", None, 3.0, before_1970),
        make_failure_row(4, before_1970.replace(hour=1)),
        make_failure_row(2, None),
        make_failure_row(5),
    ]
    relation = [
        (10, 1),
        (10, 2),
        (10, 2),
        *[(10, 3)] * listings,
        (20, 1),
        (30, 4),
        (None, 5),
        (40, None),
    ]
    return write_dataset(folder, sensor_logs=logs, equipment_sensors=relation)


@pytest.mark.parametrize(("copies", "listings"), [(2, 3), (500, 3), (2, 500)])
def test_pre_incident_facts_are_merged_without_reshuffling_sensor_join(
    spark, tmp_path, monkeypatch, copies, listings
):
    monkeypatch.setattr(joins, "MIN_HEAVY_ROWS", 100)
    session = spark.newSession()
    folder = write_pre_failure_dataset(tmp_path, copies, listings)
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    conditions = queries.pre_incident_conditions(session, folder)
    assert not re.search(
        r"hashpartitioning\(.*asset_id#\w+, sensor_id#", get_physical_plan(conditions)
    )
    assert (
        assert_matches_sql(conditions, folder, expected_sql.PRE_INCIDENT_CONDITIONS)
        == 7
    )


def test_pre_incident_conditions_do_not_recompute_incidents(spark, tmp_path):
    folder = write_pre_failure_dataset(tmp_path, copies=2, listings=3)
    conditions = queries.pre_incident_conditions(spark, folder)
    assert "Window" not in get_physical_plan(conditions)
    assert (
        assert_matches_sql(conditions, folder, expected_sql.PRE_INCIDENT_CONDITIONS)
        == 7
    )


def test_sensor_join_filters_out_facts_far_from_pre_incident_windows(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    readings = [
        (sensor, None, 1.0, 1.0, at(minutes=minute))
        for sensor in (1, 2)
        for minute in (0, 75, 100, 125, 150)
    ]
    logs = make_silver_logs_df(
        session,
        [
            *readings,
            make_failure_row(1, at(minutes=130)),
            make_failure_row(1, at(minutes=131)),
        ],
    )
    relation = make_relation_df(session, [(10, 1), (20, 2), (None, 1)])
    candidates = incidents._find_pre_incident_candidates(
        logs, relation, incidents.build_incident_timeline(logs, relation)
    )
    assert_rows(
        candidates.select("asset_id", "log_datetime"),
        [(10, at(minutes=minute)) for minute in (75, 100, 125)],
    )


@pytest.mark.parametrize("most", [0, 2])
def test_assets_exceeding_max_listed_starts_keep_pre_incident_windows(
    spark, tmp_path, monkeypatch, most
):
    monkeypatch.setattr(incidents, "MAX_LISTED_STARTS", most)
    session = spark.newSession()
    folder = write_pre_failure_dataset(tmp_path, copies=2, listings=3)
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    conditions = queries.pre_incident_conditions(session, folder)
    assert (
        assert_matches_sql(conditions, folder, expected_sql.PRE_INCIDENT_CONDITIONS)
        == 7
    )
