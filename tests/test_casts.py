"""Typed values of literal texts, stated by hand."""

from __future__ import annotations

from datetime import date, datetime
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from salesrecon.functions import casts

CASES = [
    (casts.parse_date, "2025-03-01", date(2025, 3, 1)), (casts.parse_date, " 2025-03-01 ", None),
    (casts.parse_date, "2025-03-01\n", None), (casts.parse_date, "2025/03/01", None),
    (casts.parse_date, "2025-02-30", None),
    (casts.parse_timestamp, "2026-01-02T03:04", datetime(2026, 1, 2, 3, 4)),
    (casts.parse_timestamp, "2026-01-02 03:04:05.5+02:00", datetime(2026, 1, 2, 3, 4, 5, 500000)),
    (casts.parse_timestamp, "2026-02-30T03:04", None), (casts.parse_timestamp, "2026-1-2 03:04", None),
    (casts.parse_int, " +5\n", 5), (casts.parse_int, "5.0", None), (casts.parse_int, "1\n2", None),
    (casts.parse_decimal, "1.500", Decimal("1.50")), (casts.parse_decimal, "1.505", None),
    (casts.parse_decimal, ".5", Decimal("0.50")), (casts.parse_decimal, ".", None),
]


@pytest.mark.parametrize("parse, text, wanted", CASES)
def test_parsed_value(spark, parse, text, wanted):
    value, bad = parse(F.col("text"))
    row = spark.createDataFrame([(text,)], "text string").select(value.alias("v"), bad.alias("bad")).first()
    assert row.v == wanted and row.bad == (wanted is None)


@pytest.mark.parametrize("parse", [casts.parse_timestamp, casts.parse_int, casts.parse_decimal])
def test_a_value_takes_one_search_of_its_text(spark, parse):
    typed = spark.createDataFrame([], "text string").select(parse(F.col("text"))[0])
    assert typed._jdf.queryExecution().analyzed().toString().count("regexp_") == 1 + typed.columns[0].count("regexp_")
