"""From raw delivered lines to field columns and typed trade rows.

Two readings of a line exist. The *report* reading splits the line exactly
as delivered, so a trailing carriage return or a byte-order mark stays in
the first or last field. The *clean* reading first drops one leading
byte-order mark and one trailing carriage return. Both split at every ';'
with no quoting and drop trailing empty fields.

Parsing goes through :func:`compute_once`. Catalyst normally substitutes a
projected expression into every filter and projection that uses it, which
would split each line and run the number pattern a dozen times per row and
bloat the generated code. A generator node is a boundary the optimizer
does not push filters through, so each expression runs once per line.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mercator.functions.lines import (
    FIELD_NAMES,
    TOTALS_CATEGORY,
    is_finite,
    is_flow,
    is_year,
    parse_number,
    split_fields,
    strip_line_marks,
)

HEADER_FIELD = FIELD_NAMES[0]


def compute_once(df: DataFrame, **columns: Column) -> DataFrame:
    """Append columns whose expressions are evaluated exactly once per row."""
    packed = F.struct(*[expr.alias(name) for name, expr in columns.items()])
    return df.select("*", F.inline(F.array(packed)))


def split_lines(lines: DataFrame, *, clean: bool = False, keep: tuple[str, ...] = ()) -> DataFrame:
    """Add ``text``, ``n_fields`` and the ten named fields to delivered lines.

    ``text`` is the line that was split: the raw value, or with ``clean``
    the value without a leading byte-order mark and a trailing carriage
    return. A field past the end of the line is NULL; an empty field is ''.
    ``keep`` names extra input columns to carry along. Lines that were
    already split this way, for example read back from a stored split, are
    passed through for the report reading.
    """
    carried = ["file_name", "value", *keep]
    if not clean and _is_split(lines):
        return lines.select(*carried, "text", "n_fields", *FIELD_NAMES)
    staged = lines.select(*carried)
    if clean:
        staged = compute_once(staged, text=strip_line_marks(F.col("value")))
    else:
        staged = staged.withColumn("text", F.col("value"))
    staged = staged.withColumn("_fields", split_fields(F.col("text")))
    fields = {"n_fields": F.size("_fields")}
    fields.update({name: F.get("_fields", i) for i, name in enumerate(FIELD_NAMES)})
    return compute_once(staged, **fields).drop("_fields")


def _is_split(lines: DataFrame) -> bool:
    """True for lines already split in the report reading (a stored
    :func:`split_lines` result), which are passed through unchanged."""
    return {"text", "n_fields", *FIELD_NAMES} <= set(lines.columns)


def with_measures(fields: DataFrame) -> DataFrame:
    """Parse trade value, weight and quantity once: ``price_number``,
    ``weight_number``, ``quantity_number`` (NULL when empty or not a number)
    and whether each of the three texts is a number at all."""
    return compute_once(
        fields,
        price_number=parse_number(F.col("trade_usd")),
        weight_number=parse_number(F.col("weight_kg")),
        quantity_number=parse_number(F.col("quantity")),
    )


def typed_trade_lines(lines: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """The typed trade table: every line kept, measures typed and flagged.

    One row per input row (headers, blanks and repeats included). ``price``
    and ``amount`` are fields 5 and 8 as doubles (NULL when empty, missing
    or not a number; NaN and Infinity kept), and ``price_invalid`` and
    ``amount_invalid`` mark fields that are present but not numbers.
    """
    fields = compute_once(
        split_lines(lines, keep=keep),
        price=parse_number(F.col("trade_usd")),
        amount=parse_number(F.col("quantity")),
    )
    return fields.select(
        "file_name",
        *keep,
        *FIELD_NAMES,
        F.col("n_fields").cast("int").alias("n_fields"),
        "price",
        "amount",
        _invalid(F.col("trade_usd"), F.col("price")).alias("price_invalid"),
        _invalid(F.col("quantity"), F.col("amount")).alias("amount_invalid"),
    )


def project_fields(lines: DataFrame) -> DataFrame:
    """Pick the fields by position and type the measures: the trade table.

    The same as :func:`typed_trade_lines`; named for the step it performs.
    """
    return typed_trade_lines(lines)


def _invalid(field: Column, number: Column) -> Column:
    """Whether a field is present but its parsed ``number`` is not."""
    return F.coalesce((field != "") & number.isNull(), F.lit(False))


def finite(number: Column) -> Column:
    """The number when it is finite, else NULL."""
    return F.when(is_finite(number), number)


def valid_trades(
    lines: DataFrame, *, include_totals: bool = False, keep: tuple[str, ...] = ()
) -> DataFrame:
    """Clean, valid trade lines with typed measures.

    Valid lines have at least ten fields, are not headers, carry a
    four-digit year, one of the four flows and a finite, non-negative trade
    value (``price``). All-commodities total lines are left out unless
    ``include_totals``. Repeats and every delivery are kept. ``weight`` and
    ``quantity_value`` are fields 6 and 8 when finite numbers, else NULL.
    """
    fields = split_lines(lines, clean=True, keep=keep).where(
        (F.col("n_fields") >= 10)
        & (F.col("country_or_area") != HEADER_FIELD)
        & is_year(F.col("year"))
        & is_flow(F.col("flow"))
    )
    if not include_totals:
        fields = fields.where(F.col("category") != TOTALS_CATEGORY)
    measured = with_measures(fields).where(
        is_finite(F.col("price_number")) & (F.col("price_number") >= 0)
    )
    return measured.select(
        "file_name",
        "value",
        *keep,
        "country_or_area",
        "year",
        "comm_code",
        "commodity",
        "flow",
        "quantity_name",
        "category",
        F.col("price_number").alias("price"),
        finite(F.col("weight_number")).alias("weight"),
        finite(F.col("quantity_number")).alias("quantity_value"),
        "weight_kg",
        "quantity",
    )


# The same readings in DuckDB SQL, as common table expressions over a view
# named ``trade_lines``; query modules build their reference SQL on them.

NUMBER_SQL_PATTERN = r"^ *[+-]?(NaN|Infinity|([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?) *$"


def number_sql(field: str) -> str:
    """SQL for a field's number, NULL when empty or not a number."""
    return (
        f"(CASE WHEN regexp_full_match({field}, '{NUMBER_SQL_PATTERN}') "
        f"THEN TRY_CAST(regexp_replace(trim({field}), '[dDfF]$', '') AS DOUBLE) END)"
    )


def _fields_sql(name: str, source: str, text: str) -> str:
    split = (
        f"CASE WHEN rtrim({text}, ';') = '' AND {text} <> '' THEN []::VARCHAR[] "
        f"ELSE string_split(rtrim({text}, ';'), ';') END"
    )
    columns = ", ".join(f"f[{i + 1}] AS f{i}" for i in range(10))
    return (
        f"{name} AS (SELECT file_name, value, {text} AS text, len(f) AS n, {columns} "
        f"FROM (SELECT *, {split} AS f FROM {source}))"
    )


# Lines split as delivered: report_fields(file_name, value, text, n, f0..f9).
REPORT_FIELDS_SQL = _fields_sql("report_fields", "trade_lines", "value")

# Lines split after dropping a leading byte-order mark and a trailing
# carriage return: clean_fields(file_name, value, text, n, f0..f9).
CLEAN_FIELDS_SQL = (
    "clean_text AS (SELECT file_name, value, CASE WHEN ends_with(t1, chr(13)) "
    "THEN left(t1, length(t1) - 1) ELSE t1 END AS t FROM (SELECT file_name, value, "
    "CASE WHEN starts_with(value, chr(65279)) THEN substr(value, 2) ELSE value END AS t1 "
    "FROM trade_lines)), " + _fields_sql("clean_fields", "clean_text", "t")
)

# Valid trade lines, totals included: valid_all(..., price, weight, quantity_value).
VALID_LINES_SQL = (
    CLEAN_FIELDS_SQL
    + ", valid_all AS (SELECT file_name, value, f0 AS country_or_area, f1 AS year, "
    "f2 AS comm_code, f4 AS flow, f7 AS quantity_name, f9 AS category, f6 AS weight_kg, "
    f"{number_sql('f5')} AS price, "
    f"CASE WHEN isfinite({number_sql('f6')}) THEN {number_sql('f6')} END AS weight, "
    f"CASE WHEN isfinite({number_sql('f8')}) THEN {number_sql('f8')} END AS quantity_value "
    "FROM clean_fields WHERE n >= 10 AND f0 <> 'country_or_area' "
    "AND regexp_full_match(f1, '[0-9]{4}') "
    "AND f4 IN ('Export', 'Import', 'Re-Export', 'Re-Import') "
    f"AND isfinite({number_sql('f5')}) AND {number_sql('f5')} >= 0), "
    "valid AS (SELECT * FROM valid_all WHERE category <> 'all_commodities')"
)
