"""Tests for parsing raw text into typed values. The malformed inputs are synthetic."""

import math
import random
from datetime import datetime
from decimal import ROUND_HALF_UP, Decimal

from pyspark.sql import functions as F

from faultline.functions import clock, json_text, log_text
from faultline.functions.readings import measure, rounded_measure
from faultline.plans.silver import parse_log_lines, parse_register_lines
from tests.support import assert_rows, make_df, make_log_line, collect_sorted_rows


def assert_maps(spark, transform, cases, input_type="string"):
    input_df = make_df(spark, f"given {input_type}", [(value,) for value in cases])
    assert_rows(
        input_df.select("given", transform(F.col("given"))), cases.items(), tolerance=0
    )


def test_parses_both_date_formats_regardless_of_session_timezone(spark):
    valid_cases = {
        "2021/05/18": datetime(2021, 5, 18),
        "2021/05/8": datetime(2021, 5, 8),
        "2021-05-8 1:2:3": datetime(2021, 5, 8, 1, 2, 3),
        "2024-02-29 23:59:59": datetime(2024, 2, 29, 23, 59, 59),
        "2024-03-10 02:30:00": datetime(2024, 3, 10, 2, 30),
    }
    unsupported_formats = [
        "2021/5/8",
        "2021-5-18 01:02:03",
        "2021/05/18 10:11:12",
        "2021-05-18",
        "2021-05-18 01:02:03.5",
    ]
    out_of_range = [
        "2021-02-30 1:2:3",
        "2021-05-18 24:00:00",
        "2021-05-18 1:60:0",
        "2021-05-18 23:59:60",
        "2021/13/01",
    ]
    malformed = ["", " 2021/05/18", "2021/05/18\n", "２０２１/05/18"]
    cases = valid_cases | dict.fromkeys(unsupported_formats + out_of_range + malformed)
    lines_df = make_df(
        spark, "raw_line string", [(make_log_line(date_text),) for date_text in cases]
    )
    assert_rows(parse_log_lines(lines_df, ["date_text", "log_datetime"]), cases.items())


def test_to_number_rejects_non_decimal_formats(spark):
    valid_cases = {
        " 365.26 ": 365.26,
        "-1e3": -1000.0,
        "+.5": 0.5,
        "7.": 7.0,
        "NaN": math.nan,
        "-Infinity": -math.inf,
    }
    invalid_inputs = [
        "err",
        " err",
        "",
        "n/a",
        "1d",
        "0x1p3",
        "inf",
        "nan",
        "12 C",
        "1 2",
        "--1",
        "1e",
    ]
    assert_maps(spark, log_text.to_number, valid_cases | dict.fromkeys(invalid_inputs))


def test_to_integer_accepts_only_plain_64_bit_integers(spark):
    valid_cases = {"007": 7, "+3": 3, "-9223372036854775808": -(2**63)}
    assert_maps(
        spark,
        log_text.to_integer,
        valid_cases | dict.fromkeys(["", " 1", "12.0", "x", "9223372036854775808"]),
    )


def test_malformed_field_does_not_affect_other_fields(spark):
    timestamp = datetime(2024, 3, 4, 1, 2, 3)
    cases = {
        make_log_line(): (1, "ERROR", 20.5, -3.0, timestamp),
        make_log_line(sensor="007", temperature="err"): (
            7,
            "ERROR",
            None,
            -3.0,
            timestamp,
        ),
        make_log_line(sensor="9" * 20, log_type=""): (
            None,
            None,
            20.5,
            -3.0,
            timestamp,
        ),
        make_log_line(temperature="8,5", vibration="1)2")
        + "\tmore\tfields": (1, "ERROR", 8.0, 12.0, timestamp),
        '"' + make_log_line(log_type='"ERROR '): (1, '"ERROR ', 20.5, -3.0, timestamp),
        "[x]y]\tINFO\ta sensor[]: sensor[12]:z": (12, "INFO", None, None, None),
        "# gateway restarted": (None,) * 5,
    }
    lines_df = make_df(
        spark, "raw_line string", [(line,) for line in [*cases, "", " \t "]]
    )
    assert_rows(parse_log_lines(lines_df), cases.values())


def test_parses_register_lines(spark):
    null_entries = [(None, None, None)]
    cases = {
        '{"group_name": "g", "name": " K\\u00fchler ", "equipment_id": 5000000001}': [
            (5000000001, " Kühler ", "g")
        ],
        '{"equipment_id": "2", "name": "", "group_name": null}': [(None, "", None)],
        '{"equipment_id": 2.0, "name": 7, "group_name": true}': [(None, "7", "true")],
        '{"equipment_id": 99999999999999999999, "name": [1,"a"]}': [
            (None, '[1,"a"]', None)
        ],
        '{"equipment_id": 1, "name": "a", "equipment_id": 2, "name": "b"}': [
            (2, "b", None)
        ],
        '{"Name": "a", "site": {"equipment_id": 1}}': null_entries,
        '[{"equipment_id": 1}, {"equipment_id": 2}]': [
            (1, None, None),
            (2, None, None),
        ],
        '{"equipment_id": 3, "name": "cut': null_entries,
        '{"equipment_id": 3} and more': null_entries,
        '{"equipment_id": 3}, {"equipment_id": 4}': null_entries,
        '{"equipment_id": 3}]]': null_entries,
        '[{"equipment_id": 3}], [{"name": "x"}]': null_entries,
        '[{"equipment_id": 3}, 4]': null_entries,
        '[{"equipment_id": 3}, null]': null_entries,
        "{'equipment_id': 3}": null_entries,
        "null": null_entries,
        '""': null_entries,
        "7": null_entries,
        "[]": [],
        " \t": [],
    }
    entries_df = parse_register_lines(
        make_df(spark, "raw_line string", [(line,) for line in cases])
    ).drop("entry_no")
    assert_rows(
        entries_df,
        [(line, *entry) for line, expected in cases.items() for entry in expected],
    )


def test_splits_json_arrays_without_losing_numeric_precision(spark):
    valid_cases = {
        "[]": [],
        '[\n  {"a": 1.10, "b": {"c": [12345678901234567890.5e-3]}},\n  {"name": "]},[\\n\\"7:"}\n]': [
            '{"a":1.10,"b":{"c":[12345678901234567890.5e-3]}}',
            '{"name":"]},[\\n\\"7:"}',
        ],
    }
    invalid_inputs = [
        '[{"a": 1}, {"a"',
        '[{"a": 1}]]',
        '{"a": 1}',
        "[{}, 1]",
        "[{}, null]",
        '["{}"]',
        "",
    ]
    assert_maps(
        spark, json_text.array_objects, valid_cases | dict.fromkeys(invalid_inputs)
    )


def test_measurements_round_half_up_from_shortest_decimal_representation(spark):
    rng = random.Random(1)
    ties = [
        float(f"{rng.randrange(10 ** rng.randint(1, 10))}5e-4") for _ in range(5_000)
    ] + [9999999.9995, 0.0005]
    rounded_values = [rng.randrange(10**10) / 1000 for _ in range(5_000)] + [
        0.0,
        5e-324,
        12345678.9,
    ]
    adjacent_floats = [
        math.nextafter(value, direction)
        for value in ties + rounded_values
        for direction in (-math.inf, math.inf)
    ]
    values = [
        sign * value
        for value in ties + rounded_values + adjacent_floats
        for sign in (1, -1)
    ]

    def make_expected_row(value):
        rounded = Decimal(repr(value)).quantize(Decimal("0.001"), ROUND_HALF_UP)
        return (
            (value, rounded, float(rounded))
            if abs(rounded) < 10**7
            else (value, None, None)
        )

    invalid_inputs = [None, math.nan, math.inf, -math.inf, 1e300]
    result_df = make_df(
        spark, "v double", [(value,) for value in values + invalid_inputs]
    ).select("v", measure("v"), rounded_measure("v"))
    assert_rows(
        result_df,
        [
            *map(make_expected_row, values),
            *((value, None, None) for value in invalid_inputs),
        ],
        tolerance=0,
    )


def test_timestamp_arithmetic_ignores_daylight_saving_time(spark):
    timestamps = [
        datetime(2024, 3, 10, 2, 30, 0, 1),
        datetime(1969, 12, 31, 23, 59, 59),
        datetime(9999, 12, 31, 1, 1, 1),
    ]
    epoch_hours = {
        ts: (ts - datetime(1970, 1, 1)).total_seconds() // 3600 for ts in timestamps
    }
    assert_maps(
        spark,
        lambda ts: clock.period_index(clock.to_micros(ts), clock.HOUR),
        epoch_hours,
        "timestamp_ntz",
    )

    input_df = make_df(spark, "t timestamp_ntz", [(ts,) for ts in timestamps])
    assert collect_sorted_rows(
        input_df.select(clock.from_micros(clock.to_micros(F.col("t"))))
    ) == collect_sorted_rows(input_df)
