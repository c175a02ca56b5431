"""Domain constants and the DDL schema of every table."""

# Content categories in alphabetical order. This also determines the order of the duration
# columns, the order of the names in the ``taste`` column and the tie-break order.
CATEGORIES = ("Child", "Movie", "Relax", "Sport", "TV")
DURATION_COLUMN_BY_CATEGORY = {
    category: f"{category.lower()}_duration" for category in CATEGORIES
}
DURATION_COLUMNS = tuple(DURATION_COLUMN_BY_CATEGORY.values())

# Default app-to-category mapping, for callers without their own lookup table.
DEFAULT_APP_CATEGORIES = {
    "CHILD": "Child",
    "VOD": "Movie",
    "FIMS": "Movie",
    "BHD": "Movie",
    "RELAX": "Relax",
    "SPORT": "Sport",
    "KPLUS": "TV",
    "CHANNEL": "TV",
}

# Vietnamese display names for the categories.
VIETNAMESE_NAMES = {
    "Child": "Thiếu Nhi",
    "Movie": "Phim Truyện",
    "Relax": "Giải Trí",
    "Sport": "Thể Thao",
    "TV": "Truyền Hình",
}

UNKNOWN_CATEGORY = "Error"
SEGMENTS = ("Low", "Mid", "High")
INACTIVE = "Inactive"
ALL = "ALL"
SECONDS_PER_DAY = 86_400

_DURATION_FIELDS = ", ".join(f"{name} bigint" for name in DURATION_COLUMNS)

LOG_LINES = "line_id bigint, file_name string, line_text string"
LOG_FILES = "file_name string, landed_at timestamp_ntz"
VIEWING_LOG = (
    "record_id bigint, file_name string, contract string, app_name string, "
    "total_duration bigint, device string, received_at timestamp_ntz"
)
APP_CATEGORIES = "app_name string, category string"
CHURN_LABELS = "contract string, cancelled boolean"
CAMPAIGNS = "contract string, campaign string, sent_on date, in_control_group boolean"

# The JSON fields extracted from a log line. The parser ignores all other fields.
LOG_DOCUMENT = (
    "_source struct<Contract: string, AppName: string, TotalDuration: bigint>"
)

USABLE_RECORDS = "log_date date, contract string, app_name string, category string, total_duration bigint"
QUARANTINE = f"{LOG_LINES}, reason string"
DAILY = f"contract string, log_date date, {_DURATION_FIELDS}"
DAILY_USAGE = f"{DAILY}, loaded_at timestamp_ntz"
DAILY_LONG = "contract string, log_date date, category string, total_duration bigint"
MONTHLY_TOTALS = f"month string, contract string, {_DURATION_FIELDS}"
MONTHLY_STATISTICS = f"{MONTHLY_TOTALS}, taste string, most_watch string"
MONTHLY_SEGMENTS = "month string, contract string, recency int, frequency int, monetary bigint, segment string"
SEGMENT_HISTORY = (
    "contract string, from_month string, to_month string, segment string, months int, "
    "is_current boolean"
)
CONTRACT_PROFILES = (
    "contract string, first_date date, last_date date, active_days int, total_seconds bigint, "
    "taste string, segment_path string, current_segment string"
)
REACH_SKETCHES = "log_date date, category string, records bigint, sketch binary"
CURRENT_RECORDS = (
    "record_id bigint, file_name string, contract string, app_name string, "
    "total_duration bigint, received_at timestamp_ntz, copies bigint"
)
HOURLY_LOAD = (
    "hour_start timestamp_ntz, category string, records bigint, total_seconds bigint"
)
CLOSED_DAYS = "contract string, log_date date, category string, total_duration bigint, records bigint"
INACTIVITY_ALERTS = (
    "contract string, last_active date, alert_date date, returned_on date"
)
