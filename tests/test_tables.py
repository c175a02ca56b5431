"""Tests for Parquet and CSV tables: lossless round trips and recovery from interrupted writes."""

from itertools import count
from pathlib import Path

import pytest

from tests.builders import Stopped, list_data_files, daily_row, stop_at_move
from tests.comparison import assert_rows_equal
from tests.odd_data import EDGE_CASE_CONTRACTS, MISSING_TEXTS
from viewledger import schema
from viewledger.sources.frames import create_small_df
from viewledger.sources.tables import CsvFolder, ParquetTable

EXISTING_ROWS = [daily_row("A", f"2022-04-0{day}", tv=day) for day in (1, 2, 3)]
NEW_ROWS = [
    daily_row("B", "2022-04-02", movie=0),
    daily_row("B", "2022-04-04", child=7),
]


@pytest.fixture
def frame(spark):
    return lambda rows: create_small_df(spark, rows, schema.DAILY)


def make_date_partitioned_table(table_dir: Path) -> ParquetTable:
    return ParquetTable(str(table_dir), schema.DAILY, "log_date", rebalance=True)


def test_csv_round_trip_preserves_all_values(spark, frame, tmp_path):
    csv_special_values = ['"', '""', "\\N", "two\nlines", "\r", "a\r\nb", "\0"]
    contracts = [*EDGE_CASE_CONTRACTS, *MISSING_TEXTS, *csv_special_values]
    rows = [
        daily_row(contract, "2022-04-01", child=0, sport=-(2**63), tv=2**63 - 1)
        for contract in contracts
    ]
    export = CsvFolder(str(tmp_path), schema.DAILY, rows_per_file=2)
    export.append(frame(rows))
    assert_rows_equal(export.read(spark), rows)
    headers = {
        (tmp_path / name).read_bytes().split(b"\n")[0]
        for name in list_data_files(export.path)
    }
    assert headers == {
        ",".join(["contract", "log_date", *schema.DURATION_COLUMNS]).encode()
    }


def test_csv_single_file_option_writes_one_file(spark, frame, tmp_path):
    export = CsvFolder(str(tmp_path), schema.DAILY, single_file=True, rows_per_file=1)
    export.append(frame(EXISTING_ROWS))
    assert len(list_data_files(export.path)) == 1
    assert_rows_equal(export.read(spark), EXISTING_ROWS)


def test_writes_are_idempotent_per_load_id(spark, frame, tmp_path):
    table = make_date_partitioned_table(tmp_path)
    table.append(frame(EXISTING_ROWS), "first/try")
    assert_rows_equal(table.store(frame(NEW_ROWS), "second"), NEW_ROWS)
    assert_rows_equal(table.store(frame(EXISTING_ROWS), "second"), NEW_ROWS)
    table.append(frame(EXISTING_ROWS), "first/try")
    table.append(frame(NEW_ROWS))
    assert_rows_equal(table.read(spark), EXISTING_ROWS + NEW_ROWS * 2)


def test_replace_rewrites_only_affected_partitions_and_backs_up_old_files(
    frame, tmp_path
):
    table = make_date_partitioned_table(tmp_path)
    table.append(frame(EXISTING_ROWS))
    files_before = list_data_files(table.path)
    assert table.replace(frame(NEW_ROWS)) == ["2022-04-02", "2022-04-04"]
    (replaced_file,) = files_before - list_data_files(table.path)
    assert replaced_file.parent.name == "log_date=2022-04-02"
    assert list(tmp_path.glob(f"_loads/*/_replaced/{replaced_file}"))


@pytest.mark.parametrize(
    ("write", "expected"),
    [
        (lambda table, df: table.append(df, "nightly"), EXISTING_ROWS + NEW_ROWS),
        (
            lambda table, df: table.replace(df, ["2022-04-03"]),
            EXISTING_ROWS[:1] + NEW_ROWS,
        ),
        (lambda table, df: table.overwrite(df), NEW_ROWS),
    ],
    ids=["append", "replace", "overwrite"],
)
def test_retry_completes_write_interrupted_at_any_step(
    spark, frame, tmp_path, write, expected
):
    for step in count(1):
        table = make_date_partitioned_table(tmp_path / str(step))
        table.append(frame(EXISTING_ROWS))
        try:
            with stop_at_move(step):
                write(table, frame(NEW_ROWS))
            break
        except Stopped:
            if step == 1:
                assert_rows_equal(table.read(spark), EXISTING_ROWS)
            else:
                with pytest.raises(RuntimeError, match="unfinished load"):
                    table.read(spark)
        write(table, frame(NEW_ROWS))
        assert_rows_equal(table.read(spark), expected)
    assert step > 4


def test_task_failure_leaves_table_unchanged(spark, frame, tmp_path):
    table = make_date_partitioned_table(tmp_path)
    table.append(frame(EXISTING_ROWS))
    failing_df = (
        frame(NEW_ROWS)
        .repartition(2)
        .filter("assert_true(child_duration IS NULL) IS NULL")
    )
    with pytest.raises(Exception, match="USER_RAISED_EXCEPTION"):
        table.replace(failing_df)
    assert_rows_equal(table.read(spark), EXISTING_ROWS)


def test_table_path_can_contain_glob_characters(spark, frame, tmp_path):
    table = make_date_partitioned_table(tmp_path / "[tv] {a,b} 100%")
    assert_rows_equal(table.store(frame(EXISTING_ROWS), "first"), EXISTING_ROWS)
    assert_rows_equal(table.read(spark), EXISTING_ROWS)
