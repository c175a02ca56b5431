"""Test streaming jobs batch by batch, covering corrections, late data and mid-batch failures."""

import os
from datetime import date
from itertools import count
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame

from tests.builders import (
    make_daily_df,
    list_data_files,
    daily_row,
    log_line,
    make_log_df,
    log_record,
    stop_at_move,
    write_logs,
)
from tests.comparison import assert_rows_equal
from tests.plan_shapes import get_plan_operators
from tests.task_metrics import recorded_tasks, count_shuffled_rows
from viewledger.operators.json_lines import ingest
from viewledger.sources import log_folder
from viewledger.sources.frames import get_schema_ddl, create_small_df
from viewledger.sources.tables import ParquetTable
from viewledger.streaming import day_close, live_tables
from viewledger.streaming.day_close import DayCloser
from viewledger.streaming.keyed_table import KeyedTable
from viewledger.streaming.replay import StreamJob, replay
from viewledger.streaming.runner import StreamRunner
from viewledger.workspace import cached


class StreamHarness:
    """Feed a streaming job from a source table, restarting the job for each append."""

    def __init__(self, base_dir: Path, job: StreamJob):
        self.folder, self.job = base_dir, job

    def add(self, df: DataFrame, stop_at: int = 0) -> bool:
        """Append ``df`` and run the job, restarting it if interrupted. Return whether it was interrupted."""
        table = ParquetTable(f"{self.folder}/feed", get_schema_ddl(df))
        table.append(df)
        job_args = table.stream(df.sparkSession), StreamRunner(
            f"{self.folder}/checkpoint"
        )
        try:
            with stop_at_move(stop_at):
                self.job(*job_args).awaitTermination()
            return False
        except StreamingQueryException as error:
            assert "Stopped" in str(error)
        self.job(*job_args).awaitTermination()
        return True


def test_late_lines_retract_and_restore_daily_total(spark, apps, tmp_path):
    table = live_tables.daily_table(f"{tmp_path}/daily")
    runner = StreamRunner(f"{tmp_path}/checkpoint")
    steps = [(86_000, 86_000), (401, None), (-1, 86_400)]
    for part, (seconds, total) in enumerate(steps):
        file_name = f"20220401.json/part-{part}"
        log_dir = write_logs(
            tmp_path / "logs", {file_name: [log_line("A", "VOD", seconds)]}
        )
        if part:
            os.utime(f"{log_dir}/{file_name}", (0, 0))
        log_df = ingest(log_folder.stream_daily_files(spark, log_dir))
        live_tables.maintain_daily(log_df, apps, table, runner).awaitTermination()
        assert_rows_equal(
            table.read(spark),
            [daily_row("A", "2022-04-01", movie=total)] if total else [],
        )


def test_running_stream_picks_up_appends_to_partitioned_table(
    spark, warehouse, tmp_path
):
    table = live_tables.statistics_table(f"{tmp_path}/statistics")
    warehouse.daily.recover(spark)
    runner = StreamRunner(f"{tmp_path}/checkpoint", every="100 milliseconds")
    query = live_tables.maintain_statistics(
        warehouse.daily.stream(spark), table, runner
    )
    steps = [
        ({"tv": 5}, ["TV"]),
        ({"movie": 5}, ["Movie", "TV"]),
        ({"movie": 1}, ["Movie"]),
    ]
    try:
        for day, (durations, top_categories) in enumerate(steps, 1):
            warehouse.daily.append(
                make_daily_df(spark, [daily_row("A", f"2022-04-0{day}", **durations)])
            )
            query.processAllAvailable()
            result_df = table.read(spark).select("month", "most_watch")
            assert_rows_equal(
                result_df, [("2022-04", category) for category in top_categories]
            )
    finally:
        query.stop()


def test_stream_config_applies_without_changing_session_config(
    spark, warehouse, tmp_path
):
    warehouse.daily.append(make_daily_df(spark, [daily_row("A", "2022-04-01", tv=1)]))
    table = live_tables.statistics_table(f"{tmp_path}/statistics")
    original_conf = spark.conf.getAll
    runner = StreamRunner(f"{tmp_path}/checkpoint", max_partitions=2)
    live_tables.maintain_statistics(
        warehouse.daily.stream(spark), table, runner
    ).awaitTermination()
    assert len(list(tmp_path.glob("checkpoint/state/0/*/1.changelog"))) == 2
    assert spark.conf.getAll == original_conf


def test_segments_drop_retracted_days_regardless_of_failure_point(
    spark, apps, tmp_path
):
    last_day_file = "20220430.json"
    first_batch = [
        log_record("A", "VOD", 5),
        log_record("A", "VOD", 6, last_day_file),
        log_record("B", "VOD", 1),
    ]
    second_batch = [
        log_record("A", "VOD", 2),
        log_record("A", "VOD", -7, last_day_file),
        log_record("B", "BHD", -2),
    ]

    def run_with_failure_at(step: int) -> bool:
        daily_table = live_tables.daily_table(f"{tmp_path}/{step}/daily")
        segment_table = live_tables.segment_table(f"{tmp_path}/{step}/segments")
        harness = StreamHarness(
            tmp_path / str(step),
            lambda df, runner: live_tables.maintain_segments(
                df, apps, daily_table, segment_table, runner
            ),
        )
        harness.add(make_log_df(spark, first_batch))
        interrupted = harness.add(make_log_df(spark, second_batch), stop_at=step)
        harness.add(make_log_df(spark, [log_record("A", "VOD", 10)]))
        assert_rows_equal(
            segment_table.read(spark), [("2022-04", "A", 29, 1, 17, "Low")]
        )
        return interrupted

    assert next(step for step in count(1) if not run_with_failure_at(step)) > 2


def test_latest_record_version_is_kept_when_arriving_out_of_order(spark, tmp_path):
    table = live_tables.record_table(f"{tmp_path}/records")
    harness = StreamHarness(
        tmp_path,
        lambda df, runner: live_tables.maintain_current_records(df, table, runner),
    )
    harness.add(
        make_log_df(spark, [log_record("A", "VOD", None, received_at="2022-04-03")])
    )
    older_rows = [
        log_record("A", "VOD", 9),
        log_record("A", "VOD", 9),
        log_record("A", "VOD", 99, received_at=None),
    ]
    assert harness.add(make_log_df(spark, older_rows), stop_at=1)
    assert_rows_equal(table.read(spark).select("total_duration", "copies"), [(None, 4)])


def test_writes_to_populated_buckets_avoid_shuffle_and_sort(spark, tmp_path):
    table = live_tables.record_table(f"{tmp_path}/records")
    harness = StreamHarness(
        tmp_path,
        lambda df, runner: live_tables.maintain_current_records(df, table, runner),
    )
    original_conf = spark.conf.getAll
    harness.add(
        make_log_df(spark, [log_record("A", "VOD", 1, record_id=i) for i in range(99)])
    )
    new_rows = [log_record("A", "VOD", 2, record_id=i) for i in range(98, 140)]
    with recorded_tasks(spark, tmp_path / "events") as tasks:
        harness.add(make_log_df(spark, new_rows * 2))
    result_df = table.read(spark).select("total_duration", "copies")
    assert_rows_equal(result_df, [(1, 1)] * 98 + [(2, 3)] + [(2, 2)] * 41)
    assert count_shuffled_rows(tasks) == 0
    assert not any(task["Peak Execution Memory"] for task in tasks)
    assert spark.conf.getAll == original_conf


@pytest.mark.parametrize("buckets", [1, 64], ids=["filled buckets", "empty buckets"])
def test_later_batch_with_duplicates_and_nulls_is_deduplicated_by_id(
    spark, tmp_path, buckets
):
    table = live_tables.record_table(f"{tmp_path}/records", buckets)
    harness = StreamHarness(
        tmp_path,
        lambda df, runner: live_tables.maintain_current_records(df, table, runner),
    )
    harness.add(make_log_df(spark, []))
    harness.add(make_log_df(spark, [log_record("A", "VOD", 1)] * 2))
    null_rows = [
        log_record(None, None, None, received_at=None, record_id=n)
        for n in (None, 2, 3)
    ]
    new_rows = [
        *null_rows,
        *null_rows,
        log_record("", None, None, received_at=None, record_id=3),
    ]
    assert harness.add(make_log_df(spark, new_rows), stop_at=1)
    for _ in range(2):
        result_df = table.read(spark).select("record_id", "contract", "copies")
        assert_rows_equal(
            result_df, [(1, "A", 2), (None, None, 2), (2, None, 2), (3, "", 3)]
        )
        table.settle(spark)


def test_inactivity_alerts_fire_for_idle_contracts_and_are_corrected_by_late_rows(
    spark, tmp_path
):
    table = live_tables.AlertTable(f"{tmp_path}/alerts")
    harness = StreamHarness(
        tmp_path,
        lambda df, runner: live_tables.maintain_inactivity_alerts(df, table, runner),
    )

    def add_and_read_alerts(*contract_days: tuple[str, int]) -> DataFrame:
        rows = [
            daily_row(contract, f"2022-04-{day:02}") for contract, day in contract_days
        ]
        harness.add(make_daily_df(spark, rows))
        return table.read(spark)

    april_1, april_16, april_17 = (date(2022, 4, day) for day in (1, 16, 17))
    assert_rows_equal(add_and_read_alerts(("quiet", 1), ("other", 15)), [])
    assert_rows_equal(
        add_and_read_alerts(("other", 16)), [("quiet", april_1, april_16, None)]
    )
    assert_rows_equal(
        add_and_read_alerts(("quiet", 17)), [("quiet", april_1, april_16, april_17)]
    )
    assert_rows_equal(add_and_read_alerts(("quiet", 16)), [])


def test_days_close_exactly_once_regardless_of_failure_point(spark, apps, tmp_path):
    def make_batch_df(*entries: tuple[int, int, str | None]) -> DataFrame:
        rows = [
            log_record("A", "VOD", seconds, f"2022040{day}.json", received_at)
            for seconds, day, received_at in entries
        ]
        return make_log_df(spark, rows).coalesce(1)

    def run_with_failure_at(step: int) -> bool:
        closer = DayCloser(f"{tmp_path}/{step}/days")
        harness = StreamHarness(
            tmp_path / str(step), lambda df, runner: closer.start(df, apps, runner)
        )
        harness.add(make_batch_df((1, 1, "2022-04-01 10:00"), (2, 1, None)))
        assert closer.published.read(spark).isEmpty()
        closing_entries = [
            (4, 1, "2022-04-02 23:59:59"),
            (8, 1, "2022-04-03"),
            (16, 2, "2022-04-03"),
        ]
        interrupted = harness.add(make_batch_df(*closing_entries), stop_at=step)
        assert_rows_equal(
            closer.published.read(spark).select("total_duration", "records"), [(5, 2)]
        )
        harness.add(make_batch_df((32, 1, "2022-04-01 11:00")))
        closer.finish(spark)
        assert_rows_equal(
            closer.published.read(spark).select("total_duration"), [(5,), (16,)]
        )
        assert_rows_equal(
            closer.late.read(spark).select("total_duration"), [(2,), (8,), (32,)]
        )
        return interrupted

    # The batch makes seven file moves: three for late rows, one for partial sums, three to publish the day.
    assert next(step for step in count(2, 2) if not run_with_failure_at(step)) == 8


@pytest.mark.parametrize("year", [1500, 1969, 2022])
def test_batch_finds_days_to_close_without_scanning_partial_sums(
    spark, apps, tmp_path, year
):
    closer = DayCloser(f"{tmp_path}/days [1]")
    harness = StreamHarness(tmp_path, lambda df, runner: closer.start(df, apps, runner))
    rows = [
        log_record(f"C{n}", "VOD", 1, f"{year}0403.json", f"{year}-04-03")
        for n in range(500)
    ]
    rows.append(log_record("A", "VOD", 7, f"{year}0401.json", f"{year}-04-01"))
    original_conf = spark.conf.getAll
    with recorded_tasks(spark, tmp_path / "events") as tasks:
        harness.add(make_log_df(spark, rows).coalesce(1))
    assert_rows_equal(
        closer.published.read(spark), [("A", date(year, 4, 1), "Movie", 7, 1)]
    )
    assert sum(task["Input Metrics"]["Records Read"] for task in tasks) < 1.5 * len(
        rows
    )
    assert spark.conf.getAll == original_conf


def test_days_from_single_batch_are_published_without_shuffle_or_sort(
    spark, apps, tmp_path
):
    closer = DayCloser(f"{tmp_path}/days")
    harness = StreamHarness(tmp_path, lambda df, runner: closer.start(df, apps, runner))
    rows = [
        log_record(f"C{n}", "VOD", 1, f"2022040{day}.json")
        for n in range(50)
        for day in (1, 2)
    ]
    harness.add(
        make_log_df(spark, [*rows, *rows, log_record("too long", "VOD", 86_401)])
    )
    with recorded_tasks(spark, tmp_path / "events") as tasks:
        closer.finish(spark)
    assert_rows_equal(
        closer.published.read(spark).select("total_duration", "records"), [(2, 2)] * 100
    )
    assert len(list_data_files(closer.published.path)) == 2
    assert count_shuffled_rows(tasks) == 0
    assert not any(task["Peak Execution Memory"] for task in tasks)


def test_on_time_record_is_cached_without_detail_fields(
    spark, apps, tmp_path, monkeypatch
):
    cached_rows = []

    def cache_spy(df: DataFrame):
        cached_rows.extend(df.collect())
        return cached(df)

    monkeypatch.setattr(day_close, "cached", cache_spy)
    closer = DayCloser(f"{tmp_path}/days")
    harness = StreamHarness(tmp_path, lambda df, runner: closer.start(df, apps, runner))
    harness.add(make_log_df(spark, [log_record("A", "VOD", 5)]))
    (row,) = cached_rows
    assert not any(detail in str(row) for detail in ("20220401.json", "VOD", "box"))


def test_late_records_retain_all_columns_nulls_and_duplicates(spark, apps, tmp_path):
    closer = DayCloser(f"{tmp_path}/days")
    harness = StreamHarness(tmp_path, lambda df, runner: closer.start(df, apps, runner))
    row_with_nulls = (None, "20220401.json", "A", "VOD", -3, None, None)
    late_rows = [
        row_with_nulls,
        log_record("A", "VOD", 4, received_at="2022-04-03"),
    ] * 2
    invalid_rows = [
        log_record(None, "VOD", 1),
        log_record("A", None, 1),
        log_record("A", "VOD", None),
    ]
    for rows in (
        invalid_rows,
        late_rows,
        [*late_rows, *[log_record("A", "VOD", 1)] * 2],
    ):
        harness.add(make_log_df(spark, rows))
    closer.finish(spark)
    log_date = date(2022, 4, 1)
    assert_rows_equal(closer.published.read(spark), [("A", log_date, "Movie", 2, 2)])
    assert_rows_equal(
        closer.late.read(spark), [(*row, log_date) for row in late_rows * 2]
    )


def test_compaction_preserves_keyed_table_contents(spark, tmp_path):
    schema = "name string, amount int"
    table = KeyedTable(str(tmp_path), schema, ("name",), compact_after=2)
    expected = {}
    for batch_id, change in enumerate(
        [("a", 1), ("b", 2), ("a", None), ("c", 3), ("a", 4)]
    ):
        changes_df = create_small_df(spark, [change], schema)
        table.upsert(changes_df, batch_id, visible=changes_df.amount.isNotNull())
        expected.update([change])
        assert_rows_equal(
            table.read(spark), [pair for pair in expected.items() if pair[1]]
        )
    assert (tmp_path / "snapshots").exists()
    with pytest.raises(ValueError, match="another checkpoint"):
        table.upsert(changes_df, 0)


@pytest.mark.parametrize(
    ("files", "times"),
    [
        (1, ["2022-04-01", "2022-04-02", "2022-04-03"]),
        (6, ["2022-04-01", "2022-04-02", "2022-04-03"]),
        (1, ["2022-04-01 12:00"]),
        (1, [None]),
        (1, [*(f"2022-04-01 12:{minute}" for minute in range(10, 59)), "9999-01-01"]),
    ],
    ids=["one file", "six files", "one moment", "no time", "one wild time"],
)
def test_replay_delivers_three_ordered_batches_using_one_checkpoint(
    spark, tmp_path, files, times
):
    rows = [
        log_record("A", "VOD", n, received_at=times[n % len(times)]) for n in range(150)
    ]
    make_log_df(spark, rows).repartition(files).write.parquet(f"{tmp_path}/log")
    checkpoints, batches = [], {}

    def job(log_df: DataFrame, runner: StreamRunner):
        checkpoints.append(runner.checkpoint)
        return runner.start(
            log_df,
            lambda batch_df, batch_id: batches.update({batch_id: batch_df.collect()}),
        )

    replay(spark.read.parquet(f"{tmp_path}/log"), "received_at", job)
    assert list(batches) == [0, 1, 2] and checkpoints == checkpoints[:1] * 3
    assert sorted(sum(batches.values(), [])) == rows
    assert min(map(len, batches.values())) >= 15
    arrival_times = [
        sorted(filter(None, (row.received_at for row in batch)))
        for batch in batches.values()
    ]
    assert sum(arrival_times, []) == sorted(sum(arrival_times, []))


def test_replay_writes_batches_without_buffering_rows(spark, tmp_path):
    rows = [
        log_record("A", "VOD", n, received_at=f"2022-04-0{1 + n % 9}")
        for n in range(900)
    ]
    make_log_df(spark, rows).coalesce(1).write.parquet(f"{tmp_path}/log")
    original_conf = spark.conf.getAll
    delivered_rows = []

    def job(log_df: DataFrame, runner: StreamRunner):
        return runner.start(
            log_df, lambda batch_df, _: delivered_rows.extend(batch_df.collect())
        )

    with recorded_tasks(spark, tmp_path / "events") as tasks:
        replay(spark.read.parquet(f"{tmp_path}/log"), "received_at", job)
    (write_task,) = [
        task for task in tasks if task["Output Metrics"]["Records Written"]
    ]
    assert write_task["Peak Execution Memory"] == 0
    assert sorted(delivered_rows) == rows
    assert spark.conf.getAll == original_conf


@pytest.fixture
def opened(monkeypatch) -> list[str]:
    """Record each folder that a ``KeyedTable`` scans during the test, as ``<table name>/<folder>``."""
    original_scan = KeyedTable._scan
    scanned_paths = []

    def scan_spy(table: KeyedTable, spark, folders):
        folders = list(folders)
        scanned_paths.extend(f"{Path(table.path).name}/{folder}" for folder in folders)
        return original_scan(table, spark, folders)

    monkeypatch.setattr(KeyedTable, "_scan", scan_spy)
    return scanned_paths


def test_rescoring_one_record_scans_one_bucket_of_its_month(
    spark, apps, tmp_path, opened
):
    daily_table = live_tables.daily_table(f"{tmp_path}/daily")
    segment_table = live_tables.segment_table(f"{tmp_path}/segments")
    harness = StreamHarness(
        tmp_path,
        lambda df, runner: live_tables.maintain_segments(
            df, apps, daily_table, segment_table, runner
        ),
    )
    history = [
        log_record(f"C{n}", "VOD", 5, f"20220{month}01.json")
        for n in range(40)
        for month in (3, 4)
    ]
    harness.add(make_log_df(spark, history))
    opened.clear()
    harness.add(make_log_df(spark, [log_record("C7", "VOD", 1, "20220430.json")]))
    current_batch_path, previous_batch_path = opened
    assert current_batch_path == "daily/changes/1/part=2022-04-01"
    assert previous_batch_path.startswith("segments/changes/0/part=2022-04_")
    assert_rows_equal(
        segment_table.read(spark).filter("monetary != 5"),
        [("2022-04", "C7", 0, 2, 6, "Mid")],
    )


def test_raising_alerts_does_not_scan_previous_batches(spark, tmp_path, opened):
    table = live_tables.AlertTable(f"{tmp_path}/alerts")
    harness = StreamHarness(
        tmp_path,
        lambda df, runner: live_tables.maintain_inactivity_alerts(df, table, runner),
    )
    harness.add(
        make_daily_df(spark, [daily_row(f"C{i}", "2022-04-01") for i in range(40)])
    )
    opened.clear()
    harness.add(make_daily_df(spark, [daily_row("new", "2022-04-30")]))
    assert opened == ["alerts/changes/1/part=all"]
    assert table.read(spark).count() == 40


def test_compaction_merges_only_changed_buckets_and_later_reads_avoid_shuffle(
    spark, tmp_path, opened
):
    table = live_tables.record_table(f"{tmp_path}/records")
    harness = StreamHarness(
        tmp_path,
        lambda df, runner: live_tables.maintain_current_records(df, table, runner),
    )
    harness.add(
        make_log_df(spark, [log_record("A", "VOD", 1, record_id=i) for i in range(40)])
    )
    harness.add(make_log_df(spark, [log_record("A", "VOD", 2, record_id=7)]))
    table.settle(spark)
    assert len(opened) == 2 and len({Path(folder).name for folder in opened}) == 1
    result_df = table.read(spark).select("total_duration", "copies")
    assert "Exchange" not in get_plan_operators(result_df)
    assert_rows_equal(result_df, [(1, 1)] * 39 + [(2, 2)])
