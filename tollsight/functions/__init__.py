"""Column expressions shared by the operators. All are built-in Spark functions."""

from tollsight.functions.columns import (
    as_number,
    calendar_day,
    flag,
    latest,
    truncated_ratio,
)

__all__ = ["as_number", "calendar_day", "flag", "latest", "truncated_ratio"]
