"""Tests for loading, archiving and exporting files on disk. The malformed lines are synthetic."""

import gzip
import json
from functools import partial
from pathlib import Path

import pytest
from pyspark.errors import AnalysisException

from faultline.plans import registers, silver
from faultline.sources import archive, csv_export, raw_files
from faultline.sources.dataset import INPUT_SCHEMAS
from faultline.sources.warehouse import Warehouse
from faultline.tables import SILVER_EQUIPMENTS, SILVER_LOGS, SILVER_RELATION
from tests.awkward import NAMES
from tests.support import (
    make_archive_rows,
    assert_rows,
    at,
    make_df,
    make_log_line,
    collect_sorted_rows,
    write_files,
)

HEADER = raw_files.RELATION_HEADER


@pytest.fixture
def small_splits(spark):
    """Return a session that splits even small files into multiple input partitions."""
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", 700)
    return session


def test_log_load_skips_temp_files_and_is_idempotent(warehouse, tmp_path):
    files = {
        "a.log": [make_log_line(sensor=1)] * 2,
        "b c.log": [make_log_line(sensor=2) + "\r"],
        "d.log.tmp": [make_log_line()],
    }
    input_dir = write_files(tmp_path / "logs", files)
    for _ in range(2):
        silver.load_failure_logs(warehouse, input_dir)
        assert_rows(
            warehouse.read(SILVER_LOGS).select("sensor_code", "vibration"),
            [(1, -3), (1, -3), (2, -3)],
        )


def test_missing_input_path_raises_and_preserves_table(warehouse, tmp_path):
    silver.load_failure_logs(
        warehouse, write_files(tmp_path / "logs", {"a.log": [make_log_line()]})
    )
    with pytest.raises(AnalysisException, match="PATH_NOT_FOUND"):
        silver.load_failure_logs(warehouse, str(tmp_path / "nowhere"))
    assert warehouse.read(SILVER_LOGS).count() == 1


def test_relation_file_with_swapped_columns_is_rejected_and_logged(
    small_splits, tmp_path, caplog
):
    rows = [(equipment, equipment + 1000) for equipment in range(300)]
    lines = [f"{equipment},{sensor}" for equipment, sensor in rows]
    files = {
        "good.csv": [HEADER, *lines, "x,11", "2,", '"3","4",5'],
        "swapped.csv": ["sensor_id,equipment_id", *lines],
    }
    warehouse = Warehouse(small_splits, str(tmp_path / "warehouse"))
    silver.load_relation(warehouse, write_files(tmp_path / "export", files))

    assert_rows(warehouse.read(SILVER_RELATION), [*rows, (None, 11), (2, None), (3, 4)])
    [(path, header)] = collect_sorted_rows(
        warehouse.read(silver.REJECTED_RELATION_FILES)
    )
    assert path.endswith("/swapped.csv") and header == "sensor_id,equipment_id"
    assert "swapped.csv" in caplog.text


def test_hidden_log_files_raise_error_with_file_names(spark, warehouse, tmp_path):
    input_dir = write_files(
        tmp_path / "logs",
        dict.fromkeys(["a.log", "_gw.log", ".gw.log", "_SUCCESS"], [make_log_line()]),
    )
    for load_logs in (
        partial(silver.load_failure_logs, warehouse),
        partial(raw_files.watch_log_lines, spark),
    ):
        with pytest.raises(
            raw_files.HiddenLogFilesError, match=r"\['.gw.log', '_gw.log'\]"
        ):
            load_logs(input_dir)


def test_carriage_returns_parse_consistently_in_raw_archived_and_restored_logs(
    spark, warehouse, tmp_path
):
    lines = [
        make_log_line(log_type="A\rB"),
        make_log_line(log_type="CRLF") + "\r",
        "\r",
        "cut\toff\r\r",
    ]
    input_dir = write_files(tmp_path / "logs", {"a.log": lines})
    archived_df = archive.archive_files(spark, input_dir)
    expected = [("A\rB",), ("CRLF",), ("off\r",)]
    assert_rows(silver.parse_log_lines(archived_df, ["log_type"]), expected)
    for source in (
        input_dir,
        archive.restore_files(archived_df, str(tmp_path / "restored")),
    ):
        silver.load_failure_logs(warehouse, source)
        assert_rows(warehouse.read(SILVER_LOGS).select("log_type"), expected)


def test_relation_parses_consistently_from_file_and_archive(spark, warehouse, tmp_path):
    lines = [f"\ufeff{HEADER}", "1,2", "\t", "  ", "3,4\r5,6", HEADER]
    expected = [(1, 2), (3, None), *[(None, None)] * 2]
    silver.load_relation(
        warehouse,
        write_files(tmp_path / "export", {"a.csv": [f"{line}\r" for line in lines]}),
    )
    assert_rows(warehouse.read(SILVER_RELATION), expected)
    archived_df = make_df(
        spark, INPUT_SCHEMAS["relation_csv_lines"], make_archive_rows("a.csv", lines)
    )
    assert_rows(silver.parse_relation_lines(archived_df), expected)


def test_numeric_names_preserve_original_formatting(warehouse, tmp_path):
    lines = [
        '{"equipment_id": 1, "name": 1.10, "group_name": 12345678901234567890.5}',
        '[{"name": [1e3, {"a": "2.50"}], "group_name": ":7:"}, {"name": true, "group_name": ""}]',
        '{"name": 1, 2: 3}',
    ]
    silver.load_equipments(
        warehouse, write_files(tmp_path / "register", {"a.json": lines})
    )
    expected = [
        (1, "1.10", "12345678901234567890.5"),
        (None, '[1e3,{"a":"2.50"}]', ":7:"),
        (None, "true", ""),
    ]
    assert_rows(warehouse.read(SILVER_EQUIPMENTS), [*expected, (None, None, None)])


def test_loads_gzipped_register(warehouse, tmp_path):
    path = tmp_path / "equipment.json.gz"
    path.write_bytes(
        gzip.compress(b'{"equipment_id": 1, "name": "a", "group_name": "g"}\n')
    )
    silver.load_equipments(warehouse, str(path))
    assert_rows(warehouse.read(SILVER_EQUIPMENTS), [(1, "a", "g")])


def test_json_arrays_convert_to_loadable_json_lines_with_all_keys(
    spark, warehouse, tmp_path
):
    entries = [
        {"equipment_id": 1, "name": "two\nlines", "site": {"racks": [1, 2.5, None]}},
        {"group_name": "]},["},
    ]
    files = {
        "whole.json": [json.dumps(entries, indent=2)],
        "cut off.json": [json.dumps(entries)[:-3]],
    }
    documents_df = raw_files.read_documents(
        spark, write_files(tmp_path / "arrays", files)
    )
    output_dir = tmp_path / "lines"
    for _ in range(2):
        registers.convert_registers(warehouse, documents_df, str(output_dir))

    written = [
        json.loads(line)
        for part in output_dir.glob("part-*")
        for line in part.read_text().splitlines()
    ]
    assert sorted(written, key=len) == sorted(entries, key=len)
    assert_rows(warehouse.read(registers.REJECTED_REGISTERS), [("cut off.json",)])
    silver.load_equipments(warehouse, str(output_dir))
    assert_rows(
        warehouse.read(SILVER_EQUIPMENTS),
        [(1, "two\nlines", None), (None, None, "]},[")],
    )


def test_line_numbers_are_continuous_across_file_splits(small_splits, tmp_path):
    files = {
        "a +ü%.log": [f"line {i}" if i % 7 else "" for i in range(500)],
        "b.log": ["only"],
    }
    lines_df = archive.archive_files(
        small_splits, write_files(tmp_path / "logs", files)
    )
    assert_rows(
        lines_df.drop("landed_at"),
        [row for name in files for row in make_archive_rows(name, files[name])],
    )


def test_batches_contain_whole_files_in_landing_order(spark):
    landing_times = {
        "e": at(days=0),
        "b": at(days=1),
        "c": at(days=1),
        "d": at(days=1),
        "a": at(days=2),
    }
    rows = [
        row
        for name, landed_at in landing_times.items()
        for row in make_archive_rows(name, ["one", "two"], landed_at)
    ]
    batched_df = archive.with_landing_batch(
        make_df(spark, INPUT_SCHEMAS["log_lines"], rows), 3
    )
    assert_rows(
        batched_df.select("file_name", "wave"),
        [("e", 0), ("b", 0), ("c", 1), ("d", 1), ("a", 2)] * 2,
    )


def test_csv_restored_in_chunks_loads_same_rows_as_original(spark, warehouse, tmp_path):
    records = [f"{i},{i}" for i in range(10)]
    rows = make_archive_rows("a.csv", [HEADER, *records]) + make_archive_rows(
        "b.csv", ["other", *records, HEADER, *records]
    )
    lines_df = make_df(spark, INPUT_SCHEMAS["relation_csv_lines"], rows)
    silver.load_relation(
        warehouse,
        archive.restore_csv_files(
            lines_df, str(tmp_path / "restored"), lines_per_piece=4
        ),
    )
    assert_rows(warehouse.read(SILVER_RELATION), [(i, i) for i in range(10)])


def test_csv_export_preserves_row_order_and_special_characters(spark, tmp_path):
    rows = list(enumerate([*NAMES, "\\", '"', "a\r\nb", "\t"] * 20))
    df = make_df(spark, "no bigint, name string", rows).orderBy("no")
    output_dir = str(tmp_path / "export")
    csv_export.write_csv(df.limit(1), output_dir)
    csv_export.write_csv(df, output_dir)

    parts = sorted(Path(output_dir).glob("part-*"))
    assert parts[0].read_text(encoding="utf-8").startswith("no,name\n")
    assert [
        row
        for part in parts
        for row in csv_export.read_csv(spark, str(part), df.schema).collect()
    ] == rows


@pytest.mark.parametrize("target", ["reports", "reports/notes.txt"])
def test_csv_export_does_not_overwrite_unrelated_files(spark, tmp_path, target):
    write_files(tmp_path / "reports", {"notes.txt": ["keep me"]})
    with pytest.raises(FileExistsError):
        csv_export.write_csv(spark.range(1), str(tmp_path / target))
    assert (tmp_path / "reports/notes.txt").read_text() == "keep me\n"
