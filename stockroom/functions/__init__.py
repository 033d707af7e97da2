"""Column expressions shared by the operators; all are Spark built-ins."""

from stockroom.functions.columns import (
    ascii_lower,
    ascii_upper,
    blank_to_null,
    is_blank,
    pipe_join_sorted,
    storage_type,
    trim_ws,
    whole_days,
    whole_number,
)

__all__ = ["ascii_lower", "ascii_upper", "blank_to_null", "is_blank", "pipe_join_sorted", "storage_type", "trim_ws", "whole_days", "whole_number"]
