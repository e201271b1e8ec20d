"""Column functions: typed parsing, keys, ages, durations, text rules, bands."""

from clinarc.functions.bands import AGE_BANDS, age_groups, band_of, with_age_group
from clinarc.functions.columns import (
    age_years,
    description_text,
    description_type,
    duration_days,
    duration_hours,
    expand_date,
    expand_instant,
    is_batch_stamp,
    month_attributes,
    month_start,
    safe_date,
    safe_instant,
    safe_numeric,
    stamp_instant,
    stamp_text,
    surrogate_key,
    title_case,
)

__all__ = [
    "AGE_BANDS", "age_groups", "band_of", "with_age_group", "age_years", "description_text",
    "description_type", "duration_days", "duration_hours", "expand_date", "expand_instant",
    "is_batch_stamp", "month_attributes", "month_start", "safe_date", "safe_instant",
    "safe_numeric", "stamp_instant", "stamp_text", "surrogate_key", "title_case",
]
