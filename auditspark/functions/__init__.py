"""Column expressions over audit events.

Every function here returns a ``pyspark.sql.Column`` built from built-in
Spark functions, so it stays inside whole-stage code generation.
"""

from auditspark.functions.nulls import is_error, null_if_token, normalize_null_tokens
from auditspark.functions.timeparse import (
    is_night,
    is_weekend,
    parse_event_time,
    utc_hour,
    utc_weekday,
)
from auditspark.functions.service import service_category, source_host
from auditspark.functions.actions import (
    contains_any_word,
    event_class_flag,
    is_root,
    is_sensitive_action,
)

__all__ = [
    "contains_any_word",
    "event_class_flag",
    "is_error",
    "is_night",
    "is_root",
    "is_sensitive_action",
    "is_weekend",
    "normalize_null_tokens",
    "null_if_token",
    "parse_event_time",
    "service_category",
    "source_host",
    "utc_hour",
    "utc_weekday",
]
