"""End-to-end CLI tests, from a log directory to reports."""

from pathlib import Path

import pytest

from tests.builders import list_data_files, log_line, write_logs
from tests.comparison import assert_rows_equal
from viewledger.cli import main
from viewledger.queries.catalog import get_all_queries


@pytest.fixture
def logs(spark, tmp_path) -> str:
    files = {
        "20220427.json": [log_line("A", "VOD", 60), log_line("B", "GAME", 5)],
        "20220428.json": [],
        "20220430.json": [log_line("A", "KPLUS", 90), log_line("B", "CHILD", "7")],
        "read me+.txt": ["A note, made up for the test."],
    }
    return write_logs(tmp_path / "logs", files)


@pytest.fixture
def result_of(spark, tmp_path_factory):
    def run_cli(*args: str):
        output_path = str(tmp_path_factory.mktemp("result") / "rows")
        main([*args, "--output", output_path])
        return spark.read.parquet(output_path)

    return run_cli


def test_list_describes_every_query(capsys):
    main(["list"])
    assert [line.split()[0] for line in capsys.readouterr().out.splitlines()] == list(
        get_all_queries()
    )


def test_run_writes_all_tables_and_prints_segments(logs, warehouse, capsys):
    main(["run", logs, warehouse.root, "--single-csv-file"])
    assert "3,1,1" in capsys.readouterr().out
    assert len(list_data_files(warehouse.daily_csv.path)) == 1
    assert len(list(Path(warehouse.reports).iterdir())) == 6


def test_duplicate_load_is_detected_and_repaired(spark, logs, warehouse, result_of):
    for _ in range(2):
        main(["load", logs, warehouse.root])
    assert_rows_equal(
        result_of("analyse", warehouse.root).select("top_category"), [("TV",)]
    )
    assert result_of("validate", warehouse.root).filter("surplus_rows = 1").count() == 2
    main(["compact", warehouse.root])
    main(["refresh", warehouse.root, "2022-04"])
    assert_rows_equal(warehouse.statistics.read(spark).select("tv_duration"), [(90,)])


def test_incremental_updates_populate_profiles_and_history(
    spark, logs, warehouse, result_of
):
    for files in ({}, {"20220501.json": [log_line("A", "SPORT", 1)]}):
        main(["update", "new-days", write_logs(Path(logs), files), warehouse.root])
        main(["publish", warehouse.root])
    assert_rows_equal(
        warehouse.profiles.read(spark).select("segment_path"), [("Mid>Low",)]
    )
    assert warehouse.segment_history.read(spark).count() == 2
    may_segments_df = result_of("segment", warehouse.root, "--months", "2022-05")
    assert_rows_equal(may_segments_df.select("monetary"), [(1,)])


def test_audit_drift_and_quarantine_report_log_issues(
    spark, logs, warehouse, result_of
):
    assert_rows_equal(
        result_of("audit", logs).filter("status != 'ok'").select("file_name", "status"),
        [
            ("20220428.json", "empty"),
            ("20220429.json", "missing"),
            ("read me+.txt", "stray"),
        ],
    )
    undeclared_df = result_of("drift", logs).filter("NOT declared")
    assert_rows_equal(
        undeclared_df.select("field", "kind"), [("TotalDuration", "string")]
    )
    main(["quarantine", logs, warehouse.root])
    reasons_df = warehouse.quarantine.read(spark).select("reason")
    assert_rows_equal(
        reasons_df, [("unknown_app",), ("bad_duration",), ("bad_file_name",)]
    )


def test_day_uses_custom_app_categories(spark, logs, tmp_path, result_of):
    spark.sql("SELECT 'GAME' AS app_name, 'Relax' AS category").write.parquet(
        f"{tmp_path}/apps"
    )
    totals_df = result_of("day", logs, "20220427.json", "--apps", f"{tmp_path}/apps")
    assert_rows_equal(totals_df.drop("log_date"), [("B", "Relax", 5)])


@pytest.mark.parametrize(
    "rows", ["('VOD', 'News')", "('VOD', 'Movie'), ('VOD', 'Movie')"]
)
def test_rejects_unknown_categories_and_duplicate_apps(spark, logs, tmp_path, rows):
    spark.sql(f"VALUES {rows} AS apps(app_name, category)").write.parquet(
        f"{tmp_path}/apps"
    )
    with pytest.raises(ValueError, match="VOD"):
        main(["day", logs, "20220427.json", "--apps", f"{tmp_path}/apps"])


def test_follow_ingests_only_new_files(logs, warehouse, result_of):
    assert_rows_equal(
        result_of("follow", logs, warehouse.root).select("monetary"), [(150,)]
    )
    write_logs(Path(logs), {"20220429.json": [log_line("A", "SPORT", 1)]})
    assert_rows_equal(
        result_of("follow", logs, warehouse.root).select("monetary"), [(151,)]
    )


def test_export_uses_custom_labels(logs, warehouse, tmp_path, result_of):
    wording_path = tmp_path / "wording.toml"
    wording_path.write_text('labels.Movie = "Film"')
    main(["load", logs, warehouse.root])
    totals_df = result_of(
        "export", warehouse.root, f"{tmp_path}/out", "--wording", str(wording_path)
    )
    long_df = totals_df.filter("export_name = 'long'").select(
        "heading", "total_seconds"
    )
    assert_rows_equal(long_df, [("Film", 60), ("TV", 90)])


def test_runs_query_by_name(data_dirs, result_of):
    assert result_of("query", "segment_counts", data_dirs["sample"]).count() == 12


def test_rejects_malformed_month(capsys):
    with pytest.raises(SystemExit):
        main(["refresh", "anywhere", "2022-4"])
    assert "invalid month" in capsys.readouterr().err
