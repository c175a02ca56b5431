"""Tests for parsing raw JSON lines. All lines, valid and malformed, are synthetic."""

import json

from tests.builders import log_line, single_edit_variants
from tests.comparison import assert_rows_equal
from viewledger.operators.json_lines import (
    EXPECTED_FIELD_TYPES,
    ingest,
    profile_schema_drift,
)
from viewledger.operators.log_quality import validate_lines
from viewledger.sources.frames import create_small_df

VALID_LINE = log_line("A", "VOD", 5)


def make_lines_df(spark, texts, file_name="20220401.json"):
    rows = [(file_name, text) for text in texts]
    return create_small_df(spark, rows, "file_name string, line_text string")


def test_validation_assigns_first_matching_rejection_reason(spark, apps):
    lines_by_reason = {
        None: [
            VALID_LINE,
            f"  {VALID_LINE} ",
            log_line("}", "VOD", -(2**63)),
            log_line(7, "VOD", 0),
        ],
        "blank": ["", "   "],
        "not_json_object": [
            *[
                "\t",
                "text",
                "1",
                "null",
                f"[{VALID_LINE}]",
                VALID_LINE[:-1],
                VALID_LINE + VALID_LINE,
                VALID_LINE + "}",
            ],
            *[
                f"{VALID_LINE} junk",
                f"{VALID_LINE},1",
                VALID_LINE.replace('"', "'"),
                VALID_LINE.replace("5", "05"),
            ],
            log_line("A", "VOD", float("nan")),
        ],
        "no_source": ["{}", '{"_source":null}', '{"_source":""}', '{"_Source":{}}'],
        "missing_contract": ['{"_source":{}}', log_line("NULL", None, None)],
        "missing_app": [
            log_line("A", "", None),
            VALID_LINE.replace("AppName", "appname"),
        ],
        "bad_duration": [
            log_line("A", "GAME", value) for value in (None, "5", 5.0, 2**63, [5])
        ],
        "unknown_app": [log_line("A", "vod", 5)],
    }
    expected = [
        (text, reason) for reason, texts in lines_by_reason.items() for text in texts
    ]
    validated_df = validate_lines(
        make_lines_df(spark, [text for text, _ in expected]), apps
    )
    assert_rows_equal(validated_df.select("line_text", "reason"), expected)


def test_malformed_line_handling_matches_strict_json_parser(spark):
    def parse_payload(text: str) -> dict | None:
        try:
            document = json.loads(text)
        except ValueError:
            return None
        payload = document.get("_source") if isinstance(document, dict) else None
        return payload if isinstance(payload, dict) else None

    nested_line = '{"_source":{"TotalDuration":-120,"X":{"y":[1,"}"]},"Contract":"\\u00e9"},"z":null}'
    characters = '{}[]",:\\ \t\f\x00\xa0\ufeff0.e-x/'
    texts = sorted(
        single_edit_variants(VALID_LINE, characters)
        | single_edit_variants(nested_line, characters)
    )
    payloads = [payload for payload in map(parse_payload, texts) if payload is not None]
    expected = [
        (contract, app_name, seconds if type(seconds) is int else None)
        for contract, app_name, seconds in (
            map(payload.get, EXPECTED_FIELD_TYPES) for payload in payloads
        )
    ]
    lines_df = make_lines_df(spark, texts)
    assert_rows_equal(ingest(lines_df).drop("file_name", "log_date"), expected)
    field_count = sum(
        row.line_count for row in profile_schema_drift(lines_df).collect()
    )
    assert field_count == sum(map(len, payloads))


def test_invalid_file_name_takes_precedence_and_yields_no_records(spark, apps):
    lines_df = make_lines_df(spark, [VALID_LINE, ""], "20220431.json")
    assert_rows_equal(
        validate_lines(lines_df, apps).select("reason"), [("bad_file_name",)] * 2
    )
    assert_rows_equal(ingest(lines_df), [])


def test_invalid_duration_does_not_affect_other_fields(spark):
    values = [
        '"5"',
        "5.0",
        "1e3",
        str(2**63),
        "true",
        '{"Contract":"B"}',
        "[1,[2]]",
        '""',
    ]
    texts = [
        f'{{"_source":{{"TotalDuration":{value},"Contract":"A"}}}}' for value in values
    ]
    records_df = ingest(make_lines_df(spark, texts)).select(
        "contract", "app_name", "total_duration"
    )
    assert_rows_equal(records_df, [("A", None, None)] * len(values))


def test_text_is_decoded_but_not_cleaned(spark):
    expected = {
        ' "é\\ ': ' "é\\ ',
        "NULL": "NULL",
        "": "",
        12: "12",
        True: "true",
        None: None,
    }
    records_df = ingest(
        make_lines_df(spark, [log_line(contract, "VOD", 1) for contract in expected])
    )
    assert_rows_equal(
        records_df.select("contract"), [(text,) for text in expected.values()]
    )


def test_schema_drift_infers_types_from_json_literals(spark):
    literals_by_kind = {
        "integer": ["0", "-0", "300", str(2**63), "9" * 50],
        "fraction": ["5.0", "1e2", "-0.5"],
        "string": ['"5"'],
        "boolean": ["false"],
        "null": ["null"],
        "object": ['{"Inner":1}'],
        "array": ["[]"],
    }
    texts = [
        f'{{"_source":{{"TotalDuration":{v}}}}}'
        for values in literals_by_kind.values()
        for v in values
    ]
    drift_df = profile_schema_drift(
        make_lines_df(spark, [*texts, f"{VALID_LINE} junk", '{"_source":"text"}'])
    )
    assert_rows_equal(
        drift_df.drop("file_name"),
        [
            ("TotalDuration", kind, len(values), kind == "integer")
            for kind, values in literals_by_kind.items()
        ],
    )


def test_non_string_values_preserve_number_formatting(spark, apps):
    values = ["1.50", "1e3", "-0", "1E+999", "9" * 1100, '{"a":[1.0,-0,"2.50"]}', "[]"]
    expected = {**dict(zip(values, values)), '"1.50"': "1.50", '"7\\":1.0"': '7":1.0'}
    template = '{"_id":"\\"1.5","_source":{"AppName":"VOD","Contract": %s,"TotalDuration":5},"x":0.10}'
    lines_df = make_lines_df(spark, [template % value for value in expected])
    expected_rows = [(text, 5) for text in expected.values()]
    assert_rows_equal(
        ingest(lines_df).select("contract", "total_duration"), expected_rows
    )
    valid_df = validate_lines(lines_df, apps).filter("reason IS NULL")
    assert_rows_equal(valid_df.select("contract", "total_duration"), expected_rows)


def test_oversized_duration_nulls_only_the_duration(spark, apps):
    digits = "9" * 1100
    numbers = [digits, f"0.{digits}", f"0{digits}"]
    lines_df = make_lines_df(
        spark, [log_line(digits, "VOD", 5).replace("5", n) for n in numbers]
    )
    assert_rows_equal(
        ingest(lines_df).select("contract", "total_duration"), [(digits, None)] * 2
    )
    reasons_df = validate_lines(lines_df, apps).select("reason")
    assert_rows_equal(
        reasons_df, [("bad_duration",), ("bad_duration",), ("not_json_object",)]
    )
    kinds_df = (
        profile_schema_drift(lines_df)
        .filter("field = 'TotalDuration'")
        .select("kind", "line_count")
    )
    assert_rows_equal(kinds_df, [("integer", 1), ("fraction", 1)])
