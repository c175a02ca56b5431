"""Helpers for building test input. All contracts and log lines are synthetic."""

import json
from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from datetime import date, datetime
from itertools import count
from pathlib import Path

import pytest
from pyspark.sql import DataFrame, SparkSession

from viewledger import schema
from viewledger.sources.filesystem import FileSystem
from viewledger.sources.frames import create_small_df

LOADED_AT = datetime(2022, 6, 1)


def duration_values(**seconds: int) -> tuple:
    """Return values for the five duration columns from keyword arguments such as ``tv=60``."""
    return tuple(seconds.get(category.lower()) for category in schema.CATEGORIES)


def daily_row(contract: str, log_date: str, **seconds: int) -> tuple:
    """Build a row of the daily usage table."""
    return contract, date.fromisoformat(log_date), *duration_values(**seconds)


def make_daily_df(spark: SparkSession, daily_rows: Iterable[tuple]) -> DataFrame:
    return create_small_df(
        spark, [(*row, LOADED_AT) for row in daily_rows], schema.DAILY_USAGE
    )


def log_record(
    contract: str | None,
    app_name: str | None,
    seconds: int | None,
    file_name: str = "20220401.json",
    received_at: str | None = "2022-04-01 12:00",
    record_id: int = 1,
) -> tuple:
    """Build a row of the parsed viewing log."""
    received_ts = received_at and datetime.fromisoformat(received_at)
    return record_id, file_name, contract, app_name, seconds, "box", received_ts


def make_log_df(spark: SparkSession, records: Iterable[tuple]) -> DataFrame:
    return create_small_df(spark, records, schema.VIEWING_LOG)


def log_line(contract: object, app_name: object, seconds: object) -> str:
    """Build a raw JSON log line."""
    payload = {"Contract": contract, "AppName": app_name, "TotalDuration": seconds}
    return json.dumps({"_id": "1", "_source": payload})


def single_edit_variants(text: str, alphabet: str) -> set[str]:
    """Return all strings within one character deletion, insertion or substitution of ``text``."""
    return {
        text[:position] + character + text[position + num_removed :]
        for position in range(len(text) + 1)
        for character in ["", *alphabet]
        for num_removed in (0, 1)
    }


def write_logs(log_dir: Path, lines_by_file: dict[str, list[str]]) -> str:
    """Write each file's lines under ``log_dir`` and return the directory path."""
    log_dir.mkdir(exist_ok=True)
    for name, lines in lines_by_file.items():
        (log_dir / name).parent.mkdir(exist_ok=True)
        (log_dir / name).write_text(
            "".join(f"{line}\n" for line in lines), encoding="utf-8"
        )
    return str(log_dir)


def list_data_files(table_dir: str) -> set[Path]:
    """Return the relative paths of a table's data files, skipping hidden and metadata paths."""
    files = (
        path.relative_to(table_dir)
        for path in Path(table_dir).rglob("*")
        if path.is_file()
    )
    return {path for path in files if not any(part[0] in "_." for part in path.parts)}


@contextmanager
def session_setting(spark: SparkSession, name: str, value: str) -> Iterator[None]:
    original_value = spark.conf.get(name)
    spark.conf.set(name, value)
    try:
        yield
    finally:
        spark.conf.set(name, original_value)


class Stopped(Exception):
    """Raised to simulate a job crash."""


@contextmanager
def stop_at_move(number: int) -> Iterator[None]:
    """Simulate a crash just before the nth file move. Every write is committed by a move."""
    original_move = FileSystem.move
    move_counter = count(1)

    def failing_move(fs: FileSystem, source: str, target: str) -> None:
        if next(move_counter) == number:
            raise Stopped(target)
        original_move(fs, source, target)

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(FileSystem, "move", failing_move)
        yield
