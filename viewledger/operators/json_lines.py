"""Strict parsing of raw JSON log lines against an explicit schema."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    explode,
    expr,
    from_json,
    get_json_object,
    isnull,
    octet_length,
    regexp_replace,
    schema_of_variant,
    try_parse_json,
    try_variant_get,
    when,
)

from viewledger.functions.evaluation import evaluate_once
from viewledger.operators.cleaning import with_log_date
from viewledger.schema import LOG_DOCUMENT

# Payload fields required by the load, mapped to their expected JSON types.
EXPECTED_FIELD_TYPES = {
    "Contract": "string",
    "AppName": "string",
    "TotalDuration": "integer",
}

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "_damaged",
}

# Spark's JSON parsers ignore trailing content after the first value. To detect it, wrap the
# line in an array followed by the line's hash: the hash parses as the second element only if
# the line is exactly one complete value.
_IS_SINGLE_JSON_VALUE = """try_variant_get(
    try_parse_json(concat('[', json_text, ',', xxhash64(json_text), ']')), '$[1]', 'bigint'
) <=> xxhash64(json_text)"""

# Fast path: an object containing another object needs two closing braces. If the second ends
# the line, there is no trailing content, so nearly all lines can skip the check above.
_ENDS_AT_SECOND_BRACE = (
    "octet_length(substring_index(line_text, '}', 2)) = octet_length(line_text) - 1"
)

_JSON_STRING_PATTERN = r'"(?:[^"\\]++|\\.)*+"'
# Both patterns are anchored to the end of the previous match, so they never start inside a string.
_NEXT_NUMBER_PATTERN = rf'\G((?:[^"\d-]++|{_JSON_STRING_PATTERN})*+)([-\d][-+.\deE]*+)'
_LONG_DIGIT_RUN_PATTERN = (
    rf'\G((?:[^"\d]++|{_JSON_STRING_PATTERN}|\d{{1,300}}+(?!\d))*+\d{{30}})\d++'
)
_MAX_NUMBER_LENGTH = 1000
# A Unicode noncharacter, reserved for application-internal use.
_NUMBER_SENTINEL = "\ufdd0"


def _with_json_text(lines: DataFrame) -> DataFrame:
    """Add ``json_text``, the line preprocessed for the JSON parsers.

    The parsers reject an entire line if one number is too long, so such numbers are truncated.
    Truncation does not change whether a number is well formed, and it still far exceeds 64 bits.
    """
    is_long = octet_length("line_text") > _MAX_NUMBER_LENGTH
    truncated_text = when(
        is_long, regexp_replace("line_text", _LONG_DIGIT_RUN_PATTERN, "$1")
    )
    return lines.withColumn(
        "json_text", evaluate_once(coalesce(truncated_text, "line_text"))
    )


def _extract_raw_field(field: str) -> Column:
    """Extract a payload field as a string, preserving the original formatting of numbers.

    The parser normalizes 1.50 to 1.5 and -0 to 0. The rare lines that may be affected are
    reparsed with their numbers converted to sentinel-prefixed strings.
    """
    parsed = col(f"document._source.{field}")
    may_be_non_string = F.ascii(parsed).isin(*b'-0123456789[{"')
    may_reformat_number = col("line_text").rlike(
        r"[:,\[]\s*(?:-0|-?\d++[.eE]|-?\d{301})"
    )
    quoted_line = regexp_replace(
        "line_text", _NEXT_NUMBER_PATTERN, f'$1"{_NUMBER_SENTINEL}$2"'
    )
    reparsed = get_json_object(quoted_line, f"$._source.{field}")
    raw_value = regexp_replace(reparsed, f'"?{_NUMBER_SENTINEL}([^"]*)"?', "$1")
    return when(
        may_be_non_string & may_reformat_number & (reparsed != parsed), raw_value
    ).otherwise(parsed)


def parse_lines(lines: DataFrame) -> DataFrame:
    """Add ``log_date`` and typed payload columns to lines with ``file_name`` and ``line_text``.

    ``defect`` gives the reason a line has no payload: ``blank``, ``not_json_object`` or
    ``no_source``. A duration that is not an unquoted 64-bit integer becomes null without
    affecting the other fields. No lines are dropped.
    """
    document = from_json(
        "json_text", f"{LOG_DOCUMENT}, _damaged string", _STRICT_JSON_OPTIONS
    )
    defect_sql = rf"""CASE
        WHEN document._source IS NOT NULL AND document._damaged IS NULL
            AND {_ENDS_AT_SECOND_BRACE} THEN NULL
        WHEN trim(line_text) = '' THEN 'blank'
        WHEN NOT (line_text RLIKE r'^\s*\{{' AND {_IS_SINGLE_JSON_VALUE}) THEN 'not_json_object'
        WHEN document._source IS NULL THEN 'no_source' END"""
    fields = {
        "contract": _extract_raw_field("Contract"),
        "app_name": _extract_raw_field("AppName"),
        "total_duration": col("document._source.TotalDuration"),
    }
    payload_columns = {
        column: when(isnull("defect"), value) for column, value in fields.items()
    }
    return (
        _with_json_text(with_log_date(lines))
        .withColumn("document", evaluate_once(document))
        .withColumn("defect", evaluate_once(expr(defect_sql)))
        .withColumns(payload_columns)
        .drop("document", "json_text")
    )


def ingest(lines: DataFrame) -> DataFrame:
    """Parse lines into raw records, skipping undated files and lines without a payload."""
    return (
        parse_lines(lines)
        .filter("log_date IS NOT NULL AND defect IS NULL")
        .select("file_name", "log_date", "contract", "app_name", "total_duration")
    )


def profile_schema_drift(lines: DataFrame) -> DataFrame:
    """Count lines by file, payload field and observed JSON type."""
    payload = when(
        expr(f"{_ENDS_AT_SECOND_BRACE} OR {_IS_SINGLE_JSON_VALUE}"),
        try_variant_get(
            try_parse_json("json_text"), "$._source", "map<string, variant>"
        ),
    )
    # The variant type does not distinguish 5.0 from an integer that exceeds 64 bits, so these
    # rare numbers are reparsed as strings.
    raw_value_sql = "from_json(json_text, '_source map<string, string>')._source[field]"
    json_type_sql = f"""CASE
        WHEN value_type = 'STRING' THEN 'string'
        WHEN value_type = 'BIGINT' THEN 'integer'
        WHEN value_type = 'BOOLEAN' THEN 'boolean'
        WHEN value_type = 'VOID' THEN 'null'
        WHEN startswith(value_type, 'OBJECT') THEN 'object'
        WHEN startswith(value_type, 'ARRAY') THEN 'array'
        WHEN {raw_value_sql} RLIKE '^-?[0-9]+$' THEN 'integer'
        ELSE 'fraction' END"""
    matches_schema_sql = " OR ".join(
        f"(field = '{field}' AND kind = '{expected_type}')"
        for field, expected_type in EXPECTED_FIELD_TYPES.items()
    )
    return (
        _with_json_text(lines)
        .select("file_name", "json_text", explode(payload).alias("field", "value"))
        .withColumn("value_type", schema_of_variant("value"))
        .groupBy("file_name", "field", expr(json_type_sql).alias("kind"))
        .agg(count("*").alias("line_count"))
        .withColumn("declared", expr(matches_schema_sql))
    )
