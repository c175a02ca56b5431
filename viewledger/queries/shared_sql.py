"""SQL expressions and common table expressions (CTEs) shared by the queries."""

from string import ascii_lowercase, ascii_uppercase

from viewledger.schema import DURATION_COLUMN_BY_CATEGORY

DURATION_COLUMNS = ", ".join(DURATION_COLUMN_BY_CATEGORY.values())
DURATION_SUMS = ", ".join(
    f"sum({name})::BIGINT AS {name}" for name in DURATION_COLUMN_BY_CATEGORY.values()
)
ROW_SECONDS = f"list_sum([{DURATION_COLUMNS}])"
MONTH = "strftime(log_date, '%Y-%m')"
TASTE = "concat_ws('-', {})".format(
    ", ".join(
        f"if({name} IS NULL, NULL, '{category}')"
        for category, name in DURATION_COLUMN_BY_CATEGORY.items()
    )
)
FILE_DATE = r"""if(regexp_full_match(file_name, '[0-9]{8}\.json') AND file_name NOT LIKE '0000%',
    try_strptime(left(file_name, 8), '%Y%m%d')::DATE, NULL)"""


def is_missing_sql(column: str) -> str:
    """Build a predicate that matches null, empty and null-placeholder strings."""
    return (
        f"({column} IS NULL OR {column} = '' OR lower(trim({column}, ' ')) = 'nan' "
        f"OR contains({column}, 'None') OR contains({column}, 'NULL'))"
    )


def normalize_name_sql(column: str) -> str:
    """Build an expression that trims spaces and uppercases ASCII letters."""
    return f"translate(trim({column}, ' '), '{ascii_lowercase}', '{ascii_uppercase}')"


def unpivot_sql(table: str, id_columns: str) -> str:
    """Build a subquery that unpivots each row into five ``category``/``total_duration`` rows."""
    selects = (
        f"SELECT {id_columns}, '{category}' AS category, {name} AS total_duration FROM {table}"
        for category, name in DURATION_COLUMN_BY_CATEGORY.items()
    )
    return f"({' UNION ALL '.join(selects)})"


def date_spine_sql(table: str) -> str:
    """Build a date spine subquery from a table's minimum through its maximum ``log_date``."""
    return f"""(SELECT unnest(generate_series(min(log_date), max(log_date), INTERVAL 1 DAY))::DATE
        AS log_date FROM {table})"""


IS_INCOMPLETE = f"({is_missing_sql('contract')} OR {is_missing_sql('app_name')} OR total_duration IS NULL)"

CURRENT_RECORDS = """
SELECT * EXCLUDE (device), count(*) OVER (PARTITION BY record_id) AS copies FROM viewing_log
QUALIFY row_number() OVER (PARTITION BY record_id ORDER BY received_at DESC NULLS LAST,
    total_duration DESC NULLS LAST, contract DESC NULLS LAST, app_name DESC NULLS LAST,
    file_name DESC) = 1"""

PARSED_LINES_CTES = """
documents AS (
    SELECT *, if(json_valid(line_text), line_text, 'null')::JSON AS document FROM log_lines),
parsed_lines AS (
    SELECT *,
        json_type(document) = 'OBJECT' AS is_object,
        coalesce(json_type(document, '$._source') = 'OBJECT', false) AS has_source,
        json_extract_string(document, '$._source.Contract') AS contract,
        json_extract_string(document, '$._source.AppName') AS app_name,
        if(json_type(document, '$._source.TotalDuration') IN ('BIGINT', 'UBIGINT'),
           try_cast(json_extract_string(document, '$._source.TotalDuration') AS BIGINT), NULL)
            AS total_duration
    FROM documents)"""


def build_daily_ctes(log_table: str) -> str:
    """Build the CTEs ``usable`` (valid records), ``kept`` (in-range sums) and ``wide`` (daily rows)."""
    pivot_columns = ", ".join(
        f"max(total_duration) FILTER (category = '{category}') AS {name}"
        for category, name in DURATION_COLUMN_BY_CATEGORY.items()
    )
    return f"""
usable AS (
    SELECT *, {FILE_DATE} AS log_date FROM {log_table} JOIN app_categories USING (app_name)
    WHERE log_date IS NOT NULL AND total_duration IS NOT NULL AND NOT {is_missing_sql("contract")}),
kept AS (
    SELECT contract, log_date, category, sum(total_duration)::BIGINT AS total_duration
    FROM usable GROUP BY ALL HAVING sum(usable.total_duration) BETWEEN 0 AND 86400),
wide AS (SELECT contract, log_date, {pivot_columns} FROM kept GROUP BY ALL)"""


DAILY_FROM_LOG_CTES = build_daily_ctes("viewing_log")
DAILY_FROM_LINES_CTES = f"{PARSED_LINES_CTES}, {build_daily_ctes('parsed_lines')}"


def build_statistics_ctes(daily_table: str) -> str:
    """Build the ``totals``, ``long_totals``, ``leaders`` and ``statistics`` CTEs over a daily table."""
    return f"""
totals AS (SELECT {MONTH} AS month, contract, {DURATION_SUMS} FROM {daily_table} GROUP BY ALL),
long_totals AS {unpivot_sql("totals", "month, contract")},
leaders AS (
    SELECT month, contract, category AS most_watch FROM long_totals
    QUALIFY rank() OVER (PARTITION BY month, contract ORDER BY total_duration DESC NULLS LAST) = 1),
statistics AS (
    SELECT totals.*, {TASTE} AS taste, most_watch
    FROM totals JOIN leaders USING (month, contract))"""


def rfm_scores_sql(metrics_table: str) -> str:
    """Build a subquery that adds the RFM scores and segment to a table of RFM metrics."""
    return f"""(
    SELECT *,
        CASE WHEN recency <= 5 THEN 3 WHEN recency <= 14 THEN 2 ELSE 1 END AS r_score,
        CASE WHEN frequency >= 15 THEN 3 WHEN frequency >= 6 THEN 2 ELSE 1 END AS f_score,
        CASE WHEN monetary >= 1555200 THEN 3 WHEN monetary >= 777600 THEN 2 ELSE 1 END AS m_score,
        CASE WHEN r_score + f_score + m_score >= 6 THEN 'High'
             WHEN r_score + f_score + m_score = 5 THEN 'Mid' ELSE 'Low' END AS segment
    FROM {metrics_table})"""


def build_segment_ctes(daily_table: str) -> str:
    """Build the ``measures`` and ``segments`` CTEs, with one row per month and contract."""
    return f"""
measures AS (
    SELECT {MONTH} AS month, contract,
        (last_day(max(log_date)) - max(log_date))::INT AS recency,
        count(DISTINCT log_date)::INT AS frequency, sum({ROW_SECONDS})::BIGINT AS monetary
    FROM {daily_table} GROUP BY ALL),
segments AS {rfm_scores_sql("measures")}"""


STATISTICS_CTES = build_statistics_ctes("daily_usage")
SEGMENT_CTES = build_segment_ctes("daily_usage")
