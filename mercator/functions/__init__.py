"""Column expressions shared by every job."""

from mercator.functions.lines import (
    FIELD_NAMES,
    FLOWS,
    HEADER_LINE,
    TOTALS_CATEGORY,
    finite_number,
    is_finite,
    is_flow,
    is_invalid_number,
    is_number_text,
    is_year,
    parse_number,
    split_fields,
    strip_line_marks,
)

__all__ = [
    "FIELD_NAMES",
    "FLOWS",
    "HEADER_LINE",
    "TOTALS_CATEGORY",
    "finite_number",
    "is_finite",
    "is_flow",
    "is_invalid_number",
    "is_number_text",
    "is_year",
    "parse_number",
    "split_fields",
    "strip_line_marks",
]
