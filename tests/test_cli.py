"""End-to-end CLI tests that follow an operator's workflow over several days."""

import json
from pathlib import Path

import pytest
from pyspark.errors import AnalysisException

from faultline import cli
from faultline.plans.daily_summary import ASSET_DAILY_SUMMARY
from faultline.queries import QUERIES
from faultline.sources.warehouse import IncompleteTableError
from faultline.streaming.sensors import TOP_SENSORS
from faultline.tables import GOLD_ASSETS, GOLD_FACT, WAREHOUSE_TABLES
from tests.support import assert_rows, make_log_line, write_files

EQUIPMENT_RECORDS = [
    {"equipment_id": 10, "name": "pump", "group_name": "A"},
    {"equipment_id": 20, "name": "fan", "group_name": "A"},
]


@pytest.fixture
def raw(tmp_path):
    log_lines = [
        make_log_line(sensor=1),
        make_log_line("2024/03/5", sensor=1),
        make_log_line(sensor=2),
        make_log_line(sensor=3),
        "# banner",
    ]
    return {
        "logs": write_files(tmp_path / "logs", {"monday.log": log_lines}),
        "relation": write_files(
            tmp_path / "relation",
            {"r.csv": ["equipment_id,sensor_id", "10,1", "10,2", "20,3"]},
        ),
        "register": write_files(
            tmp_path / "register", {"e.json": map(json.dumps, EQUIPMENT_RECORDS)}
        ),
    }


@pytest.fixture
def run(warehouse):
    def run_command(*args, **options):
        default_options = {
            "data" if args[0] == "query" else "warehouse": warehouse.root
        }
        cli.main(
            [
                *args,
                *(
                    f"--{name.replace('_', '-')}={value}"
                    for name, value in (default_options | options).items()
                ),
            ]
        )

    return run_command


@pytest.fixture
def result(spark, run, tmp_path_factory):
    def run_and_read_output(*args, **options):
        output_path = str(tmp_path_factory.mktemp("result") / "rows")
        run(*args, output=output_path, **options)
        return spark.read.parquet(output_path)

    return run_and_read_output


def test_end_to_end_from_raw_files_to_reports_exports_and_sql(
    spark, run, result, raw, tmp_path, capsys
):
    answers_df = result("daily-all", **raw).select(
        "question", "name", "sensor_id", "rnk", "failures"
    )
    expected_ranking = [(4, "pump", 1, 1, 2), (4, "pump", 2, 2, 1), (4, "fan", 3, 1, 1)]
    assert_rows(
        answers_df,
        [
            (1, None, None, None, 4),
            (2, "pump", None, None, 3),
            (3, None, None, None, 4),
            *expected_ranking,
        ],
    )

    run("export-top-sensors", target=tmp_path / "sheet")
    [csv_file] = (tmp_path / "sheet").glob("part-*")
    assert (
        csv_file.read_text()
        == "rnk,failures,asset_id,name,group_name\n1,2,10,pump,A\n2,1,10,pump,A\n1,1,20,fan,A\n"
    )

    assert_rows(
        result("failures", first="2024-03-05", last="2024-03-06").select(
            "sensor_id", "name"
        ),
        [(1, "pump")],
    )
    assert_rows(result("query", "total_failures"), [(4,)])
    assert result("audit").count() == 20

    run(
        "sql",
        "SELECT max(name) AS last_name FROM fact_sensor_log JOIN dm_assets USING (asset_id)",
    )
    assert "pump" in capsys.readouterr().out
    row_counts_sql = " UNION ALL ".join(
        f"SELECT count(*) AS n FROM {table.name}" for table in WAREHOUSE_TABLES
    )
    assert_rows(result("sql", row_counts_sql), [(5,), (3,), (2,), (2,), (4,)])
    run("register-tables")
    assert (
        spark.sql(
            "SELECT * FROM gold.fact_sensor_log JOIN gold.dm_assets USING (asset_id)"
        ).count()
        == 4
    )


def test_incremental_loads_after_full_load(run, result, raw, warehouse, tmp_path):
    run("daily-sensors", logs=raw["logs"], relation=raw["relation"])
    run("daily-equipments", register=raw["register"])
    run("archive-deliveries", **raw)
    run("snapshot-relation", day="2024-03-04")

    write_files(
        Path(raw["logs"]),
        {
            "tuesday.log": [
                make_log_line(sensor=3),
                make_log_line("2024/03/6", sensor=3),
            ]
        },
    )
    for command in ("catch-up", "archive-deliveries"):
        run(command, logs=raw["logs"])
    run("compact")
    run("refresh-summary")
    assert warehouse.read(GOLD_FACT).count() == 5
    assert_rows(
        warehouse.read(ASSET_DAILY_SUMMARY).groupBy("asset_id").sum("logs"),
        [(10, 3), (20, 3)],
    )
    assert_rows(result("quarantine"), [("short_line", 1)])
    assert result("query", "sensor_assignment_history").count() == 3
    assert result("query", "relation_changes").isEmpty()

    updated_register_dir = write_files(
        tmp_path / "update",
        {"e.json": [json.dumps(EQUIPMENT_RECORDS[1] | {"name": "blower"})]},
    )
    assert_rows(
        result("upsert-assets", register=updated_register_dir),
        [("kept", 1), ("updated", 1)],
    )


def test_streaming_after_individual_table_loads(run, raw, warehouse, tmp_path):
    json_arrays_dir = write_files(
        tmp_path / "arrays", {"site.json": [json.dumps(EQUIPMENT_RECORDS, indent=1)]}
    )
    run("convert-registers", arrays=json_arrays_dir, target=tmp_path / "converted")
    run("load-equipments", register=tmp_path / "converted")
    run("load-relation", relation=raw["relation"])
    run("build-assets")
    assert_rows(
        warehouse.read(GOLD_ASSETS),
        [tuple(record.values()) for record in EQUIPMENT_RECORDS],
    )

    for new_files in ({}, {"tuesday.log": [make_log_line(sensor=2)] * 2}):
        run("follow-files", "ingest", logs=write_files(Path(raw["logs"]), new_files))
        run("follow-silver", "top-sensors")
    assert_rows(
        warehouse.read(TOP_SENSORS).select("sensor_id", "rnk", "failures"),
        [(2, 1, 3), (1, 2, 2), (3, 1, 1)],
    )


def test_errors_propagate_to_caller(run, tmp_path):
    with pytest.raises(IncompleteTableError):
        run("build-fact")
    with pytest.raises(AnalysisException, match="PATH_NOT_FOUND"):
        run("daily-equipments", register=tmp_path / "nowhere", retry_delay=0)
    with pytest.raises(SystemExit):
        run("load-logs")


def test_lists_every_query_with_description(capsys):
    cli.main(["list"])
    lines = [line.split(maxsplit=1) for line in capsys.readouterr().out.splitlines()]
    assert [name for name, _description in lines] == list(QUERIES)
