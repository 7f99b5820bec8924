"""Generate a small synthetic test dataset dominated by edge cases.

Timestamps cluster around the daylight saving gap and period boundaries, with fractional seconds and exact
ties. One skewed sensor accounts for a third of the logs. Duplicate and null keys appear throughout.
"""

import datetime
import json
import math
import random
from pathlib import Path

from tests.support import START, make_archive_rows, at, make_log_line, write_dataset

SENSORS = [-3, 0, *range(1, 13), 7_000_000_001]
ASSETS = [-1, 1, 2, 3, 4, 5_000_000_001]
NAMES = [None, "", " pump ", 'a, "b" \\', "two\nlines", "Kühler 予備", "#1", "null"]
GROUPS = [None, "", "A", "A ", "a"]
LOG_TYPES = ["ERROR"] * 8 + ["INFO"] * 8 + ["WARNING"] * 4 + ["error", "ERROR ", None]
EDGE_CASE_VALUES = [
    None,
    None,
    None,
    math.nan,
    math.inf,
    -math.inf,
    0.0,
    -0.0,
    -0.5,
    1.0005,
    -2.0005,
    9999999.9995,
    1e300,
]

# Deliberately malformed log fields and lines.
EDGE_CASE_DATES = [
    "2024/03/9",
    "2024/3/09",
    "2024/03/09 1:2:3",
    "2024-02-30 1:2:3",
    "2000-01-01 0:0:7",
    "",
    "2024-03-10",
]
EDGE_CASE_NUMBERS = [
    "err",
    "err",
    " err",
    "ERR",
    "",
    "NaN",
    "-Infinity",
    " 7.5 ",
    "1e3",
    "1d",
    "8,5",
    "-0.0",
    "0",
    "1e9",
]
EDGE_CASE_LINES = [
    "",
    "  \t ",
    "# restart",
    '"[2024-03-10 2:30:00]\tERROR',
    "\tERROR\tsensor[1]:\t\t\t",
    "[x\t[y]",
]


def write_edge_case_dataset(folder: Path, seed: int = 1) -> str:
    rng = random.Random(seed)
    relation = _generate_relation(rng)
    snapshot_dates = [
        (START + datetime.timedelta(days=days)).date() for days in (2, 3, 10, 20, 27)
    ]
    snapshots = [
        (day, *row)
        for day in snapshot_dates
        for row in relation + _generate_relation(rng)[:5]
        if rng.random() < 0.7
    ]
    return write_dataset(
        folder,
        sensor_logs=_generate_logs(rng),
        equipment_sensors=relation,
        equipments=_generate_equipments(rng),
        relation_snapshots=[*snapshots, (at(days=15).date(), None, None)],
        log_lines=_generate_log_files(rng),
        relation_csv_lines=_generate_relation_files(rng),
        equipment_json_lines=_generate_equipment_files(rng),
        equipment_json_arrays=_generate_json_array_files(rng),
    )


def _generate_timestamp(rng: random.Random) -> datetime.datetime:
    day = rng.choice([0, 0, 2, 3, 3, 6, 6, 6, 7, 7, 14, 15, 16, 17, 24, 31, 32])
    minutes = rng.choice([0, 0, 120, 120, 600, 1440]) + rng.choice(
        [-30, -2, -1, 0, 0, 1, 2, 10, 30, 31, 60, 90]
    )
    return at(
        days=day,
        minutes=minutes,
        microseconds=rng.choice([0, 0, 0, 0, -1, 1, 500_000, 20_000_000]),
    )


def _generate_sensor_code(rng: random.Random) -> int | None:
    return 1 if rng.random() < 1 / 3 else rng.choice([*SENSORS, 99, None])


def _generate_logs(rng: random.Random) -> list[tuple]:
    def generate_reading(mean: float) -> float | None:
        if rng.random() < 0.15:
            return rng.choice(EDGE_CASE_VALUES)
        return round(rng.gauss(mean, 3), rng.choice([0, 4])) + rng.choice(
            [0] * 12 + [43, 500]
        )

    logs = [
        (
            _generate_sensor_code(rng),
            rng.choice(LOG_TYPES),
            generate_reading(50),
            generate_reading(-100),
            _generate_timestamp(rng),
        )
        for _ in range(1500)
    ]
    logs = [row for row in logs if row[0] != 12 or row[4] < at(days=20)]
    flatlined = [
        (
            20,
            "INFO",
            rng.choice([5.0] * 20 + [4.0, 6.0, None]),
            None,
            _generate_timestamp(rng),
        )
        for _ in range(120)
    ]
    constant = [(21, "INFO", 0.1, 0.1, at(days=day)) for day in range(0, 33)]
    level_shift = [
        (22, "INFO", 30.0 * (day > 14) + day % 3, 0.1, at(days=day))
        for day in range(0, 33)
    ]
    null_timestamps = [(*row[:4], None) for row in logs[:30]]
    pre_epoch_time = datetime.datetime(1969, 12, 31, 23, 59, 50)
    pre_epoch_logs = [
        (99, "WARNING", 1.0, None, pre_epoch_time),
        (99, "ERROR", 1.0, None, pre_epoch_time.replace(second=51)),
    ]
    already_ingested = [
        (1, "ERROR", 20.5, -3.0, at(hours=1, minutes=2, seconds=3)),
        (1, "ERROR", math.nan, -0.0, START),
    ]
    logs += (
        flatlined
        + constant
        + level_shift
        + null_timestamps
        + pre_epoch_logs
        + already_ingested
        + logs[:100]
        + [(None,) * 5] * 2
    )
    rng.shuffle(logs)
    return logs


def _generate_relation(rng: random.Random) -> list[tuple]:
    rows = [
        (rng.choice(ASSETS), sensor)
        for sensor in [*SENSORS, 1, 2, 50]
        if sensor == 1 or rng.random() < 0.9
    ]
    return (
        rows
        + rows[:4]
        + [(None, 3), (None, 20), (77, 21), (77, 4), (2, None), (None, None)]
    )


def _generate_equipments(rng: random.Random) -> list[tuple]:
    rows = [
        (asset, rng.choice(NAMES), rng.choice(GROUPS))
        for asset in [*ASSETS, 1, 1, 2, rng.randint(6, 99), None]
    ]
    return rows + rows[2:5] + [(None, None, None)]


def _generate_log_files(rng: random.Random) -> list[tuple]:
    def generate_line() -> str:
        if rng.random() < 0.08:
            return rng.choice(EDGE_CASE_LINES)
        timestamp = (
            rng.choice(EDGE_CASE_DATES)
            if rng.random() < 0.15
            else f"{_generate_timestamp(rng):%Y-%m-%d %H:%M:%S}"
        )
        readings = [
            (
                rng.choice(EDGE_CASE_NUMBERS)
                if rng.random() < 0.4
                else f"{rng.gauss(50, 9):.4f}"
            )
            for _ in range(2)
        ]
        sensor = f"{rng.choice(['', '', '00'])}{_generate_sensor_code(rng)}"
        return make_log_line(
            timestamp, rng.choice(LOG_TYPES) or "", sensor, *readings
        ) + rng.choice(["", "", ")", "\tmore"])

    first, second, third = ([generate_line() for _ in range(120)] for _ in range(3))
    resent = [
        make_log_line(),
        make_log_line("2024/03/4", temperature="NaN", vibration="0"),
        *first[:20],
    ]
    return [
        *make_archive_rows("gw 1.log", first, at(days=8, hours=2)),
        *make_archive_rows("_gw=2%.log", second + resent, at(days=8, hours=2)),
        *make_archive_rows("gw3*ü.log", third, at(days=17)),
        *make_archive_rows("again.log", first, at(days=18)),
        *make_archive_rows("reversed.log", first[::-1], at(days=33)),
        *make_archive_rows("blank.log", ["", " "], at(days=33)),
        *make_archive_rows("gw4.log.tmp", third, at(days=1)),
    ]


def _generate_relation_files(rng: random.Random) -> list[tuple]:
    def generate_csv_lines() -> list[str]:
        return [
            ",".join("" if value is None else str(value) for value in row)
            for row in _generate_relation(rng)
        ]

    header = "equipment_id,sensor_id"
    edge_cases = [
        "",
        "  ",
        '"2","5"',
        "+3,007,x",
        "1, 6",
        "1.0,7",
        "4",
        header,
        "1,99999999999999999999",
        "#1,8",
    ]
    return [
        *make_archive_rows("a.csv", [header, *generate_csv_lines(), *edge_cases]),
        *make_archive_rows(
            "swapped.csv", ["sensor_id,equipment_id", *generate_csv_lines()]
        ),
        *make_archive_rows("late header.csv", ["", header, "1,1"]),
        *make_archive_rows("only header.csv", [header]),
    ]


def _generate_equipment_records(rng: random.Random) -> list[dict]:
    records = [
        dict(zip(("equipment_id", "name", "group_name"), row))
        for row in _generate_equipments(rng)[2:]
    ]
    return [
        *records,
        {"equipment_id": "3", "name": 7},
        {"equipment_id": 2.0},
        {"site": {"name": "]},["}},
        {},
    ]


def _generate_equipment_files(rng: random.Random) -> list[tuple]:
    edge_cases = [
        "",
        " \t",
        '{"equipment_id": 3, "name": "cut',
        '{"equipment_id": 3} x',
        "[]",
        json.dumps(_generate_equipment_records(rng)[:6]),
    ]
    return [
        *make_archive_rows(
            "b.json",
            [*map(json.dumps, _generate_equipment_records(rng)[:3]), *edge_cases],
        ),
        *make_archive_rows(
            "a.json",
            [
                json.dumps(record, ensure_ascii=False)
                for record in _generate_equipment_records(rng)
            ],
        ),
    ]


def _generate_json_array_files(rng: random.Random) -> list[tuple]:
    valid_json = json.dumps(_generate_equipment_records(rng))
    edge_cases = [
        valid_json[:-9],
        valid_json + "]",
        "[]",
        "",
        '{"name": "x"}',
        "[{}, 1]",
    ]
    documents = [
        valid_json,
        json.dumps(_generate_equipment_records(rng), indent=2),
        *edge_cases,
    ]
    return [(f"register_{i}.json", document) for i, document in enumerate(documents)]
