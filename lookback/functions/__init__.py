"""Column-expression helpers shared by the operators (all JVM-side built-ins)."""

from lookback.functions.random import uniform
from lookback.functions.dates import parse_survey_time, yyyymmdd_to_date, date_to_yyyymmdd, weekday_number
from lookback.functions.values import present, is_missing, as_double_or_null

__all__ = [
    "uniform", "parse_survey_time", "yyyymmdd_to_date", "date_to_yyyymmdd", "weekday_number",
    "present", "is_missing", "as_double_or_null",
]
