"""Generate a small dataset of edge-case and malformed rows.

All contracts, log lines and data errors are synthetic.
"""

import json
import random
from datetime import date, datetime, time, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from viewledger import schema
from viewledger.sources.frames import parse_schema

SCHEMAS = {
    "log_lines": schema.LOG_LINES,
    "log_files": schema.LOG_FILES,
    "viewing_log": schema.VIEWING_LOG,
    "daily_usage": schema.DAILY_USAGE,
    "app_categories": schema.APP_CATEGORIES,
    "churn_labels": schema.CHURN_LABELS,
    "campaigns": schema.CAMPAIGNS,
}
MAX_LONG = 2**63 - 1
HOT_CONTRACT = "SHARED"
EDGE_CASE_CONTRACTS = [
    *["a1", "A1", " a1", "a1 ", "café", "cafe\u0301", "～", "\U0001f4fa", "null", " "],
    *[
        "x,y",
        'say "hi"',
        "back\\slash\\",
        "it's",
        "#1",
        "tab\there",
        "contract",
        "L" * 300,
    ],
]
MISSING_TEXTS = [None, "", "NULL", "None", "NaN", " nan ", "xNULLx"]
UNKNOWN_APPS = ["vod", " KPLUS ", "GAME", "ıPTV"]
INVALID_FILE_NAMES = [
    *[
        "20240230.json",
        "20240301.json.tmp",
        "20240301.JSON",
        "2024031.json",
        "notes 100%.txt",
    ],
    *["ghi chú.txt", "old/20240301.json", "_hidden", "..", "", "n" * 250],
]
MALFORMED_LINES = [
    *[
        "",
        "   ",
        "not json",
        "42",
        "null",
        "[]",
        "{}",
        '{"_source":',
        '{"_source":null}',
    ],
    *['{"_source":"text"}', '{"_source":{}}', '{"_source":[{"Contract":"a1"}]}'],
    '[{"_source":{"Contract":"a1","AppName":"VOD","TotalDuration":1}}]',
    '{"_source":{"Contract":"a1","AppName":"VOD","TotalDuration":2}} and more',
    '{"_source":{"Contract":"a1","AppName":"VOD","TotalDuration":4}}{"_source":{}}',
    '{"_source":{"Contract":"a1","AppName":"VOD","TotalDuration":8}',
    "{'_source':{'Contract':'a1','AppName':'VOD','TotalDuration':16}}",
    '{"_source":{"contract":"a1","AppName":"VOD","TotalDuration":32}}',
    '{"_source":{"Contract":77,"AppName":"V\\u004fD","TotalDuration":64,"Tags":[1,{"a":"}"}]}}',
    ' { "_source" : { "TotalDuration" : 128 , "AppName" : "VOD" , "Contract" : "a1" } } ',
    '{"_source":{"TotalDuration":{"s":1},"Contract":"a1","AppName":true}}',
]

# The logs span a leap day and skip a date. The daily table spans a year boundary and skips a month.
LOG_DAYS = [date(2024, 2, 26) + timedelta(days) for days in (0, 1, 2, 3, 4, 6)]
STORED_DAYS = [
    day
    for day in (date(2023, 10, 9) + timedelta(days) for days in range(142))
    if day.month != 11
]


def _file_name(day: date) -> str:
    return f"{day:%Y%m%d}.json"


def _make_contracts() -> list[str]:
    return [*EDGE_CASE_CONTRACTS, *[f"C{i:03}" for i in range(30)]]


def _make_random_record(rng: random.Random, day: date) -> tuple:
    def choose_weighted(common: list, rare: list):
        return rng.choice(rare if rng.random() < 0.1 else common)

    contract = (
        HOT_CONTRACT
        if rng.random() < 1 / 3
        else choose_weighted(_make_contracts(), MISSING_TEXTS)
    )
    return (
        choose_weighted([_file_name(day)], INVALID_FILE_NAMES),
        contract,
        choose_weighted(
            list(schema.DEFAULT_APP_CATEGORIES), [*UNKNOWN_APPS, *MISSING_TEXTS]
        ),
        choose_weighted(
            [0, 1, 700, 5000, 43_200, 86_400],
            [None, -1, -5000, 86_401, 2**32, MAX_LONG],
        ),
    )


def _make_viewing_log(rng: random.Random) -> list[tuple]:
    rows = []
    for day in LOG_DAYS:
        midnight = datetime.combine(day, time())
        delays = [
            timedelta(hours=hours) for hours in (-3, 1, 2.5, 20, 47.999, 48, 290.5)
        ]
        for _ in range(250):
            received_at = rng.choice([*[midnight + delay for delay in delays], None])
            device = rng.choice([None, "b1", "b2", "b3", "b4", "b5"])
            rows.append(
                (
                    rng.randrange(1100),
                    *_make_random_record(rng, day),
                    device,
                    received_at,
                )
            )
    overflow_row = (
        -1,
        _file_name(LOG_DAYS[0]),
        "C000",
        "VOD",
        MAX_LONG,
        "b1",
        datetime(2024, 2, 26),
    )
    return [*rows, *rows[::20], overflow_row, overflow_row]


def _make_log_lines(rng: random.Random) -> list[tuple]:
    lines = [
        (_file_name(day), text) for day in LOG_DAYS[-2:] for text in MALFORMED_LINES
    ]
    for day in LOG_DAYS * 150:
        file_name, contract, app_name, seconds = _make_random_record(rng, day)
        if rng.random() < 0.05:
            seconds = rng.choice(["60", 60.0, 1.5, MAX_LONG + 1, True, [60]])
        payload = {"Contract": contract, "AppName": app_name, "TotalDuration": seconds}
        text = json.dumps({"_source": payload}, ensure_ascii=rng.random() < 0.5)
        lines.append((file_name, text))
    lines += lines[::25]
    rng.shuffle(lines)
    return [(line_id, *line) for line_id, line in enumerate(lines, -5)]


def _make_log_files() -> list[tuple]:
    names = [
        *map(_file_name, [date(2024, 2, 24), *LOG_DAYS[1:]]),
        *INVALID_FILE_NAMES[:4],
    ]
    return [(name, datetime(2024, 3, 4, 23, 59)) for name in names]


def _make_daily_usage(rng: random.Random) -> list[tuple]:
    def make_row(contract: str, day: date, durations: list) -> tuple:
        loaded_at = datetime.combine(
            day + timedelta(rng.choice([1, 1, 1, 60])), time(2)
        )
        return contract, day, *durations, loaded_at

    rows = []
    for contract in [*_make_contracts(), *[HOT_CONTRACT] * 24]:
        start, end = sorted(rng.sample(range(-40, len(STORED_DAYS) + 40), 2))
        activity_rate = rng.choice([0.05, 0.3, 0.95])
        duration_choices = [
            rng.choice(
                [[None], [None], [None, 0, 600], [600, 9000, 86_400], [None, -7, 2**32]]
            )
            for _ in schema.DURATION_COLUMNS
        ]
        rows += [
            make_row(contract, day, list(map(rng.choice, duration_choices)))
            for day in STORED_DAYS[max(start, 0) : max(end, 1)]
            if rng.random() < activity_rate
        ]
    for day in (STORED_DAYS[0], STORED_DAYS[-1]):
        rows.append(make_row("nothing", day, [None] * 5))
        rows.append(make_row("all tied", day, [5] * 5))
        rows.append(make_row("negative", day, [None, -3, None, -3, -9]))
    return [*rows, *rows[::15]]


def _make_campaigns(rng: random.Random) -> list[tuple]:
    contracts = [*_make_contracts(), HOT_CONTRACT, "never seen"]
    days = [None, *STORED_DAYS[::20], STORED_DAYS[-31], STORED_DAYS[-30]]
    column_choices = (
        contracts,
        ["spring", "spring ", "SPRING"],
        days,
        [False, False, False, True, None],
    )
    rows = [tuple(map(rng.choice, column_choices)) for _ in range(150)]
    return [*rows, *rows[::10], ("C001", "no control", STORED_DAYS[50], False)]


def write_tables(data_dir: Path, tables: dict[str, list[tuple]], files: int = 1) -> str:
    """Write each table to ``data_dir`` as ``files`` Parquet files. Omitted tables are written empty."""
    for name, table_schema in SCHEMAS.items():
        arrow_schema = to_arrow_schema(parse_schema(table_schema))
        records = [
            dict(zip(arrow_schema.names, row, strict=True))
            for row in tables.get(name, [])
        ]
        (table_dir := data_dir / f"{name}.parquet").mkdir()
        for part in range(files):
            arrow_table = pa.Table.from_pylist(records[part::files], arrow_schema)
            pq.write_table(arrow_table, table_dir / f"part-{part}.parquet")
    return str(data_dir)


def write_edge_case_tables(data_dir: Path, seed: int = 0) -> str:
    """Write the edge-case dataset to ``data_dir`` with several files per table."""
    rng = random.Random(seed)
    labelled_contracts = [*_make_contracts()[5:], "never seen"]
    tables = {
        "log_lines": _make_log_lines(rng),
        "log_files": _make_log_files(),
        "viewing_log": _make_viewing_log(rng),
        "daily_usage": _make_daily_usage(rng),
        "app_categories": list(schema.DEFAULT_APP_CATEGORIES.items()),
        "churn_labels": [
            (contract, rng.choice([True, False, None]))
            for contract in labelled_contracts
        ],
        "campaigns": _make_campaigns(rng),
    }
    return write_tables(data_dir, tables, files=6)
