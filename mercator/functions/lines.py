"""Column expressions for semicolon-delimited trade lines.

Everything here is a built-in Spark expression, so it runs inside
whole-stage codegen on the executors and never calls into Python.
"""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

# Field names of the ten-field trade line layout, in line order.
FIELD_NAMES = (
    "country_or_area",
    "year",
    "comm_code",
    "commodity",
    "flow",
    "trade_usd",
    "weight_kg",
    "quantity_name",
    "quantity",
    "category",
)

# The header line every delivered file starts with.
HEADER_LINE = ";".join(FIELD_NAMES)

# The four trade flows a valid line may carry, spelled exactly.
FLOWS = ("Export", "Import", "Re-Export", "Re-Import")

# Category label of the all-commodities total lines.
TOTALS_CATEGORY = "all_commodities"

# Text accepted as a number: optional space padding, optional sign, then
# NaN, Infinity, or a decimal with optional point, exponent and d/f suffix.
# These are the forms Java's Double.parseDouble accepts for decimal text.
NUMBER_PATTERN = (
    r"\A *[+-]?(NaN|Infinity|([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?) *\z"
)

# A data year label: exactly four ASCII digits.
YEAR_PATTERN = r"\A[0-9]{4}\z"

_BYTE_ORDER_MARK = "﻿"


def strip_line_marks(value: Column) -> Column:
    """Drop one leading byte-order mark and one trailing carriage return."""
    no_bom = F.when(
        value.startswith(_BYTE_ORDER_MARK), F.substring(value, 2, 1 << 30)
    ).otherwise(value)
    return F.when(no_bom.endswith("\r"), no_bom.substr(F.lit(1), F.length(no_bom) - 1)).otherwise(no_bom)


def split_fields(text: Column, sep: str = ";") -> Column:
    """Split at every ``sep`` with no quoting, dropping trailing empty fields.

    This matches Java's ``String.split(";")``: an empty line is one empty
    field, and a line made only of separators has no fields at all.
    """
    trimmed = F.rtrim(text, F.lit(sep))
    return F.when(
        (trimmed == "") & (text != ""), F.array().cast("array<string>")
    ).otherwise(F.split(trimmed, re.escape(sep), -1))


def is_number_text(field: Column) -> Column:
    """True when the field text is a number (finite, NaN or Infinity)."""
    return field.rlike(NUMBER_PATTERN)


def parse_number(field: Column) -> Column:
    """The field as a double, or NULL when it is missing, empty or not a number."""
    return F.when(is_number_text(field), F.trim(field).try_cast("double"))


def is_invalid_number(field: Column) -> Column:
    """True when the field is present, non-empty and not a number."""
    return F.coalesce((field != "") & ~is_number_text(field), F.lit(False))


def is_finite(number: Column) -> Column:
    """True for a non-NULL double that is neither NaN nor infinite."""
    return (
        number.isNotNull()
        & ~F.isnan(number)
        & (number != float("inf"))
        & (number != float("-inf"))
    )


def finite_number(field: Column) -> Column:
    """The field as a finite double, else NULL."""
    number = parse_number(field)
    return F.when(is_finite(number), number)


def is_year(field: Column) -> Column:
    return F.coalesce(field.rlike(YEAR_PATTERN), F.lit(False))


def is_flow(field: Column) -> Column:
    return F.coalesce(field.isin(*FLOWS), F.lit(False))
