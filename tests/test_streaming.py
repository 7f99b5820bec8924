"""Test that streaming tables are unaffected by arrival order or a crash in the middle of a micro-batch."""

import random
from functools import partial
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from faultline.plans.gold import build_assets
from faultline.sources.dataset import INPUT_SCHEMAS, Dataset
from faultline.sources.storage import Storage
from faultline.sources.warehouse import StreamOwnedTableError
from faultline.streaming import (
    assets,
    batches,
    escalations,
    expected_sql,
    live,
    loads,
    sensors,
)
from faultline.streaming.batches import run_available_now
from faultline.tables import GOLD_ASSETS, GOLD_FACT, SILVER_LOGS, SILVER_RELATION
from tests.support import (
    make_arrow_table,
    assert_rows,
    at,
    list_data_files,
    make_failure_row,
    make_log_line,
    make_relation_df,
    collect_sorted_rows,
    run_duckdb,
    make_silver_logs_df,
    stopped_at,
)


class StreamHarness:
    """Run a streaming job against a source folder of Parquet files."""

    def __init__(self, spark, folder: Path, schema: str, job):
        self.spark = spark
        self.folder = folder
        self.schema = schema
        self.job = job
        folder.mkdir()

    def deliver(self, rows):
        pq.write_table(
            make_arrow_table(self.schema, rows),
            self.folder / f"{len(list(self.folder.iterdir()))}.parquet",
        )
        self.run()

    def run(self):
        run_available_now(
            self.job(
                self.spark.readStream.schema(self.schema).parquet(str(self.folder))
            )
        )


def delete_last_commit(warehouse, table):
    """Delete the latest checkpoint commit to simulate a crash just after the last batch was written."""
    commits_dir = Path(warehouse.stream_checkpoint(table), "commits")
    last_batch_id = max(
        int(path.name) for path in commits_dir.iterdir() if path.name.isdigit()
    )
    for path in commits_dir.glob(f"*{last_batch_id}*"):
        path.unlink()


@pytest.mark.parametrize(
    ("name", "table", "sql"),
    [
        pytest.param(*case, id=case[0])
        for case in [
            ("ingest", SILVER_LOGS, expected_sql.STREAM_LOG_INGEST),
            ("dedup", loads.UNIQUE_LOGS, expected_sql.STREAM_LOG_DEDUP),
            (
                "hourly-failures",
                assets.HOURLY_FAILURES,
                expected_sql.STREAM_HOURLY_FAILURES,
            ),
            ("fact", GOLD_FACT, expected_sql.STREAM_FACT_LOAD),
            ("top-sensors", sensors.TOP_SENSORS, expected_sql.STREAM_SENSOR_RANKING),
            (
                "sensor-state",
                sensors.SENSOR_STATE,
                expected_sql.STREAM_LATEST_SENSOR_STATE,
            ),
            ("burst-alerts", assets.BURST_ALERTS, expected_sql.STREAM_BURST_ALERTS),
            ("incidents", assets.INCIDENTS, expected_sql.STREAM_FAILURE_INCIDENTS),
            (
                "escalations",
                escalations.ESCALATIONS,
                expected_sql.STREAM_WARNING_ESCALATIONS,
            ),
        ]
    ],
)
def test_stream_handles_out_of_order_arrival_compaction_and_batch_replay(
    spark, warehouse, tmp_path, monkeypatch, awkward_data, name, table, sql
):
    monkeypatch.setattr(batches, "COMPACT_EVERY", 2)
    monkeypatch.setattr(batches, "MANY_FILES", 2)
    data = Dataset(spark, awkward_data)
    warehouse.replace_all(
        {SILVER_RELATION: data.relation, GOLD_ASSETS: build_assets(data.equipments)}
    )
    source, schema = (
        (data.log_lines, "log_lines")
        if name in live.FILE_JOBS
        else (data.logs, "sensor_logs")
    )
    job = partial((live.FILE_JOBS | live.SILVER_JOBS)[name], warehouse=warehouse)
    harness = StreamHarness(spark, tmp_path / "inbox", INPUT_SCHEMAS[schema], job)
    rows = collect_sorted_rows(source)
    random.Random(6).shuffle(rows)

    harness.deliver(rows[::2])
    harness.deliver(rows[1::2])
    delete_last_commit(warehouse, table)
    harness.run()

    expected = run_duckdb(awkward_data, sql)
    assert expected.num_rows > 0
    assert_rows(warehouse.read(table).select(expected.column_names), expected)
    if table is assets.HOURLY_FAILURES:
        assert warehouse.read(assets.LATE_FAILURES).count() == sum(
            expected["late_failures"].to_pylist()
        )


def test_late_failure_merges_incidents_across_weeks_despite_crash(
    spark, warehouse, tmp_path
):
    job = partial(
        assets.keep_incidents,
        warehouse=warehouse,
        relation=make_relation_df(spark, [(10, 1)]),
    )
    harness = StreamHarness(spark, tmp_path / "inbox", SILVER_LOGS.ddl, job)
    sunday, midpoint, monday = (
        at(days=7, minutes=minutes) for minutes in (-40, -10, 20)
    )
    harness.deliver([make_failure_row(1, sunday), make_failure_row(1, monday)])
    assert_rows(
        warehouse.read(assets.INCIDENTS),
        [(10, sunday, sunday, 1), (10, monday, monday, 1)],
    )

    with stopped_at(Storage, "rename", lambda _, target: "/applied/" in target):
        harness.deliver([make_failure_row(1, midpoint)])
    harness.run()
    assert_rows(warehouse.read(assets.INCIDENTS), [(10, sunday, monday, 3)])


def test_escalations_handle_late_warning_then_late_earlier_failure(
    spark, warehouse, tmp_path
):
    harness = StreamHarness(
        spark,
        tmp_path / "inbox",
        SILVER_LOGS.ddl,
        partial(escalations.keep_escalations, warehouse=warehouse),
    )
    warned_at = at(days=7, minutes=-10)
    harness.deliver(
        [make_failure_row(1, at(days=7, minutes=20)), make_failure_row(1, warned_at)]
    )
    harness.deliver([(1, "WARNING", None, None, warned_at)])
    assert_rows(
        warehouse.read(escalations.ESCALATIONS).select("warned_at", "lead_seconds"),
        [(warned_at, 1800)],
    )
    harness.deliver([make_failure_row(1, at(days=7))])
    assert_rows(
        warehouse.read(escalations.ESCALATIONS).select("warned_at", "lead_seconds"),
        [(warned_at, 600)],
    )


@pytest.mark.parametrize(
    "name", ["top-sensors", "sensor-state", "burst-alerts", "incidents", "escalations"]
)
def test_small_batch_appends_few_rows_without_rewriting_files(
    spark, warehouse, tmp_path, name
):
    sensor_ids = range(5000)
    relation = make_relation_df(spark, [(sensor, sensor) for sensor in sensor_ids])
    dimension = relation.selectExpr(
        "equipment_id asset_id", "'a' name", "'g' group_name"
    )
    warehouse.replace_all({SILVER_RELATION: relation, GOLD_ASSETS: dimension})
    harness = StreamHarness(
        spark,
        tmp_path / "inbox",
        SILVER_LOGS.ddl,
        partial(live.SILVER_JOBS[name], warehouse=warehouse),
    )
    harness.deliver([make_failure_row(sensor) for sensor in sensor_ids])
    files_before = list_data_files(warehouse.root)
    harness.deliver(
        [make_failure_row(sensor, at(minutes=1)) for sensor in sensor_ids[:10]]
    )
    files_after = list_data_files(warehouse.root)
    assert files_before < files_after
    assert (
        sum(
            pq.read_metadata(Path(warehouse.root, path)).num_rows
            for path in files_after - files_before
        )
        <= 20
    )


def test_batch_append_to_stream_owned_table_is_rejected(spark, warehouse, tmp_path):
    harness = StreamHarness(
        spark,
        tmp_path / "inbox",
        "raw_line string",
        partial(loads.ingest_logs, warehouse=warehouse),
    )
    harness.deliver([(make_log_line(),)])
    with pytest.raises(StreamOwnedTableError):
        warehouse.append(SILVER_LOGS, make_silver_logs_df(spark, [make_failure_row(1)]))


def test_stream_write_to_batch_loaded_table_is_rejected(spark, warehouse, tmp_path):
    warehouse.replace(SILVER_LOGS, make_silver_logs_df(spark, [make_failure_row(1)]))
    harness = StreamHarness(
        spark,
        tmp_path / "inbox",
        "raw_line string",
        partial(loads.ingest_logs, warehouse=warehouse),
    )
    with pytest.raises(StreamOwnedTableError):
        harness.deliver([(make_log_line(),)])
    assert_rows(warehouse.read(SILVER_LOGS), [make_failure_row(1)])
