"""Column expressions: text cleaning, calendar parts, money rounding, predicates."""

from starloom.functions.dates import (
    date_key, date_spine, day_name, is_weekend, iso_weekday, key_to_date, month_name,
    padded_year_end, padded_year_start, to_day,
)
from starloom.functions.money import (
    fits_decimal, fits_short, round_money, round_whole, rounds_into, zero_if_null,
)
from starloom.functions.predicates import valid_at
from starloom.functions.text import (
    UNICODE_WHITESPACE, clean_text, normalize_key, null_or_blank,
)

__all__ = [
    "UNICODE_WHITESPACE", "clean_text", "date_key", "date_spine", "day_name",
    "fits_decimal", "fits_short", "is_weekend",
    "iso_weekday", "key_to_date", "month_name", "normalize_key",
    "null_or_blank", "padded_year_end", "padded_year_start", "round_money",
    "round_whole", "rounds_into", "to_day", "valid_at", "zero_if_null",
]
