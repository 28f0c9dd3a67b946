"""Columns of the loaded check-in table (parsed records with lineage and local date)."""

INGEST_COLUMNS = [
    "source_file",
    "line_no",
    "checkin_id",
    "user_id",
    "session_id",
    "utc_time",
    "tz_offset_min",
    "lat",
    "lon",
    "category",
    "subcategory",
    "local_date",
]
