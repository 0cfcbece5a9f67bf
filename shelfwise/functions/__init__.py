"""Column expressions for the vendor's text formats and the retail calendar.

Everything here returns a ``Column`` built from Spark's built-in functions, so
parsing runs inside whole-stage code generation on the executors.  Parsers
never raise on bad input: unreadable text becomes ``NULL``, which the
null-profile report counts.
"""

from .parsing import (
    composite_key, normalize_barcode, normalize_id, parse_dmy_date,
    parse_number, positive_int, strip_leading_zeros,
)
from .calendar import (
    business_week, business_year, date_to_time_id, format_date, iso_week_label,
    iso_year, iso_week, label_week_end, label_week_start, period_last_day,
    time_id_to_date, trailing_weeks, utc_date, week_bounds, week_label_of,
)

# Day-month-year text to a date.
parse_date = parse_dmy_date

__all__ = [
    "composite_key", "normalize_barcode", "normalize_id", "parse_dmy_date",
    "parse_number", "positive_int", "strip_leading_zeros",
    "business_week", "business_year", "date_to_time_id", "format_date",
    "iso_week_label", "iso_year", "iso_week", "label_week_end",
    "label_week_start", "period_last_day", "time_id_to_date", "trailing_weeks", "utc_date", "week_bounds",
    "week_label_of", "parse_date",
]
