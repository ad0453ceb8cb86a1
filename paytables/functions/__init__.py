"""Column expressions shared by the jobs."""

from paytables.functions.expressions import (
    WHITE_SPACE,
    calendar_days_filter,
    cvv_to_int,
    digits_value,
    fold_text,
    fold_text_py,
    parse_mdy,
    rounded_mean,
    user_id_to_int,
)

__all__ = [
    "WHITE_SPACE",
    "calendar_days_filter",
    "cvv_to_int",
    "digits_value",
    "fold_text",
    "fold_text_py",
    "parse_mdy",
    "rounded_mean",
    "user_id_to_int",
]
