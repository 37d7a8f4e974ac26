"""Random lines: the Spark expressions agree with a plain statement of the rules."""

import re

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from mercator.functions.lines import is_number_text, split_fields, strip_line_marks

# Characters that matter to splitting and number rules, plus ordinary text.
ALPHABET = st.sampled_from(list(";;;ab 1234.eE+-dDfFNaInity\r\"") + ["﻿"])
LINES = st.lists(st.text(ALPHABET, max_size=24), min_size=1, max_size=60)

NUMBER = re.compile(r" *[+-]?(NaN|Infinity|([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?) *")


def java_split(text):
    """String.split(";") as Java does it: trailing empty fields removed."""
    parts = text.split(";")
    while len(parts) > 1 and parts[-1] == "":
        parts.pop()
    if parts == [""] and text != "":
        return []
    return parts


def clean(text):
    if text.startswith("﻿"):
        text = text[1:]
    if text.endswith("\r"):
        text = text[:-1]
    return text


@settings(max_examples=8, deadline=None)
@given(LINES)
def test_split_and_numbers_follow_the_rules(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "v string")
    rows = df.select(
        split_fields(F.col("v")).alias("fields"),
        strip_line_marks(F.col("v")).alias("clean"),
        is_number_text(F.col("v")).alias("number"),
    ).collect()
    for value, row in zip(values, rows):
        assert row.fields == java_split(value), value
        assert row.clean == clean(value), value
        assert row.number == bool(NUMBER.fullmatch(value)), value
