"""Tests for the analyses against hand-computed results on small inputs, mostly boundary cases."""

import json
from decimal import Decimal

from faultline.measurements import anomalies
from faultline.models import readings
from faultline.operators.log_span import LogSpan
from faultline.plans import registers
from faultline.quality import log_lines, master_data, volumes
from faultline.reliability import incidents, lifetimes, track_record
from faultline.sources.dataset import INPUT_SCHEMAS
from faultline.tables import SILVER_EQUIPMENTS
from tests.support import (
    CLOCK_RESET,
    make_archive_rows,
    assert_rows,
    make_assets_df,
    at,
    make_failure_row,
    make_df,
    make_relation_df,
    make_silver_logs_df,
)


def make_reading_row(temperature, timestamp, log_type="INFO", sensor=1):
    return (sensor, log_type, temperature, 1.0, timestamp)


def test_failures_exactly_thirty_minutes_apart_belong_to_same_incident(spark):
    logs_df = make_silver_logs_df(
        spark,
        [
            make_failure_row(2, at()),
            make_failure_row(1, at(seconds=1800)),
            make_failure_row(1, at(seconds=3601)),
        ],
    )
    incidents_df = incidents.summarise_incidents(
        logs_df, make_relation_df(spark, [(10, 1), (10, 2)])
    ).drop("peak_temperature")
    assert_rows(
        incidents_df,
        [
            (10, at(), at(seconds=1800), 2, 2, 2),
            (10, at(seconds=3601), at(seconds=3601), 1, 1, 1),
        ],
    )


def test_spike_must_exceed_inclusive_one_day_baseline_by_more_than_forty_degrees(spark):
    baseline_rows = [
        make_reading_row(10.0 * hour, at(hours=hour), sensor=sensor)
        for sensor in (1, 2, 3)
        for hour in range(3)
    ]
    candidates = [
        (1, 50.0, at(days=1)),
        (2, 50.001, at(days=1)),
        (3, 99.0, at(days=1, seconds=1)),
    ]
    logs_df = make_silver_logs_df(
        spark,
        baseline_rows
        + [
            make_reading_row(temperature, timestamp, sensor=sensor)
            for sensor, temperature, timestamp in candidates
        ],
    )
    assert_rows(
        anomalies.detect_temperature_spikes(logs_df),
        [(2, at(days=1), Decimal("50.001"), 3, 10.0)],
    )


def test_censored_interval_is_at_risk_for_its_duration_but_is_not_an_event(spark):
    # Completed uptime intervals of 2, 4 and 7 hours, and censored intervals of 4 and 3 hours.
    failure_rows = [
        make_failure_row(sensor, at(hours=hour))
        for sensor, hour in [(1, 0), (1, 2), (1, 6), (2, 0), (2, 7)]
    ]
    logs_df = make_silver_logs_df(
        spark, [*failure_rows, make_reading_row(1.0, at(hours=10))]
    )
    assets_df = make_assets_df(spark, [(1, "a", "g"), (2, "b", "g")])
    survival_df = lifetimes.compute_survival_curves(
        lifetimes.compute_uptime_intervals(
            logs_df, make_relation_df(spark, [(1, 1), (2, 2)]), assets_df
        )
    )
    assert_rows(
        survival_df,
        [("g", 2, 5, 1, 4 / 5), ("g", 4, 3, 1, 4 / 5 * 2 / 3), ("g", 7, 1, 1, 0.0)],
    )


def test_warning_is_true_positive_if_incident_follows_within_sixty_minutes(spark):
    incident_time = at(hours=10, minutes=59)
    hits_by_lead_time = {0: 0, 15: 1, 60: 1, 61: 0, 119: 0}
    log_rows = [
        make_reading_row(1.0, timestamp, sensor=lead_time)
        for lead_time in hits_by_lead_time
        for timestamp in (at(), at(hours=20))
    ]
    log_rows += [
        make_reading_row(
            1.0, at(hours=10, minutes=59 - lead_time), "WARNING", lead_time
        )
        for lead_time in hits_by_lead_time
    ] * 2
    log_rows += [
        make_failure_row(lead_time, incident_time) for lead_time in hits_by_lead_time
    ]
    relation_df = make_relation_df(
        spark, [(lead_time, lead_time) for lead_time in hits_by_lead_time]
    )
    assets_df = make_assets_df(
        spark, [(lead_time, "a", str(lead_time)) for lead_time in hits_by_lead_time]
    )
    effectiveness_df = track_record.compute_warning_effectiveness(
        make_silver_logs_df(spark, log_rows), relation_df, assets_df
    )
    assert_rows(
        effectiveness_df,
        [
            (str(lead_time), 20, 1, 1, 1, hit, hit, hit, hit, 20 * hit)
            for lead_time, hit in hits_by_lead_time.items()
        ],
    )


def test_detects_daily_volume_below_quarter_of_baseline_despite_clock_reset(spark):
    daily_counts = dict.fromkeys(range(25), 12) | {15: 0, 21: 3, 22: 2, 23: 0}
    rows = [
        make_reading_row(1.0, at(days=day))
        for day, count in daily_counts.items()
        for _ in range(count)
    ]
    logs_df = make_silver_logs_df(spark, [*rows, make_reading_row(1.0, CLOCK_RESET)])
    drops_df = volumes.detect_volume_drops(
        logs_df, make_relation_df(spark, [(10, 1)]), LogSpan.of(logs_df)
    )
    assert_rows(
        drops_df, [(10, at(days=22).date(), 2, 12), (10, at(days=23).date(), 0, 12)]
    )


def test_count_inflation_breakdown_sums_to_total(spark):
    logs_df = make_silver_logs_df(
        spark,
        [make_failure_row(1), make_failure_row(1), make_failure_row(1, at(hours=1))],
    )
    register_df = make_df(spark, SILVER_EQUIPMENTS.ddl, [(10, "a", "g")] * 3)
    assert_rows(
        master_data.compute_count_inflation(
            logs_df, make_relation_df(spark, [(10, 1)] * 2), register_df
        ),
        [(10, 18, 2, 1, 3, 12)],
    )


def test_lines_differing_only_in_digits_share_a_pattern(spark):
    rows = make_archive_rows(
        "a.log", ["[2024] 1", "[7] 22", " "], at()
    ) + make_archive_rows("b.log", ["[1] 1", "[1/2] 1"], at(days=1))
    patterns_df = log_lines.profile_line_patterns(
        make_df(spark, INPUT_SCHEMAS["log_lines"], rows)
    )
    assert_rows(
        patterns_df,
        [("[9] 9", 3, 2, at(), at(days=1)), ("[9/9] 9", 1, 1, at(days=1), at(days=1))],
    )


def test_consolidation_counts_one_vote_per_site_register(spark):
    def make_register_json(*entries):
        return json.dumps(
            [
                {"equipment_id": equipment_id, "name": name, "group_name": "g"}
                for equipment_id, name in entries
            ]
        )

    files = [
        ("a", make_register_json(*[(1, "x")] * 3, (2, "q"))),
        ("b", make_register_json((1, "y"), (2, "p"))),
        ("c", make_register_json((1, "y"))),
    ]
    documents_df = make_df(
        spark,
        INPUT_SCHEMAS["equipment_json_arrays"],
        [*files, ("d", make_register_json((3, "z")))],
    )
    existing_df = make_df(spark, SILVER_EQUIPMENTS.ddl, [(1, "y", "g"), (2, "q", "g")])
    expected = [
        (1, "y", "g", 2, 2, "confirmed"),
        (2, "p", "g", 2, 1, "differs"),
        (3, "z", "g", 1, 1, "new"),
    ]
    assert_rows(registers.consolidate_registers(documents_df, existing_df), expected)


def test_higher_alarm_limits_trade_recall_for_precision(spark):
    # Baseline temperatures have a mean of 50 degrees and a standard deviation just over 1.
    training_rows = [
        make_reading_row(50.0 + (-1) ** hour, at(hours=hour)) for hour in range(10)
    ]
    holdout_readings = [
        (50.0, "INFO"),
        (52.0, "INFO"),
        (53.0, "ERROR"),
        (60.0, "ERROR"),
    ]
    logs_df = make_silver_logs_df(
        spark,
        training_rows
        + [
            make_reading_row(temperature, at(days=1), log_type)
            for temperature, log_type in holdout_readings
        ],
    )
    backtest_df = readings.backtest_alarm_limits(
        readings.deduplicate_readings(logs_df), at(days=1).date()
    )
    expected = [
        (1, 3, 2 / 3, 1.0),
        (2, 2, 1.0, 1.0),
        *((limit, 1, 1.0, 0.5) for limit in range(3, 7)),
    ]
    assert_rows(
        backtest_df.select("deviations", "alarms", "precision", "recall"), expected
    )
