"""CSV export: exact round trip of awkward text, value formats, empty refusal."""

from __future__ import annotations

from datetime import datetime
from decimal import Decimal

import pandas as pd
import pytest

from salesrecon.plans import exports

SALES_SCHEMA = ("sale_id string, customer_email string, sku string, quantity int, "
                "unit_price decimal(18,2), sale_amount decimal(29,2), sale_ts timestamp_ntz, "
                "source_channel string")


def test_round_trip_keeps_text_nulls_and_formats(spark, tmp_path):
    rows = [
        ("A1", " spaced ", "SKU,1", 2, Decimal("12.50"), Decimal("25.00"),
         datetime(2026, 7, 1, 10, 0, 0), "online"),
        ("A2", "", 'say "hi"', None, Decimal("0.10"), None,
         datetime(2026, 7, 1, 10, 0, 0, 250000), "pos"),
        ("A3", None, "line\nbreak", 1, None, Decimal("3.00"), None, "pos"),
    ]
    sales = spark.createDataFrame(rows, SALES_SCHEMA)
    text = exports.sales_as_text(sales)
    exports.export_csv(text, str(tmp_path / "out"))
    back = exports.read_export(spark, str(tmp_path / "out"), text.columns)
    got = {r.sale_id: r for r in back.collect()}
    assert len(got) == 3
    assert got["A1"].customer_email == " spaced " and got["A1"].sku == "SKU,1"
    assert got["A1"].unit_price == "12.50" and got["A1"].sale_ts == "2026-07-01T10:00:00"
    assert got["A2"].customer_email == "" and got["A2"].sku == 'say "hi"'
    assert got["A2"].quantity is None and got["A2"].sale_ts == "2026-07-01T10:00:00.25"
    assert got["A3"].customer_email is None and got["A3"].sku == "line\nbreak"
    raw = "".join(p.read_text() for p in sorted((tmp_path / "out").glob("part-*.csv")))
    assert '"say ""hi"""' in raw and ',"",' in raw


def test_files_hold_a_bounded_number_of_rows(spark, tmp_path):
    table = spark.range(25).selectExpr("cast(id as string) as id").coalesce(1)
    exports.export_csv(table, str(tmp_path / "out"), rows_per_file=10)
    files = list((tmp_path / "out").glob("part-*.csv"))
    assert sorted(len(f.read_text().splitlines()) for f in files) == [6, 11, 11]
    assert exports.read_export(spark, str(tmp_path / "out"), ["id"]).exceptAll(table).isEmpty()


def test_a_file_is_read_a_few_records_at_a_time():
    files = pd.DataFrame({"value": ["id\n" + "".join(f"{i}\n" for i in range(25)), "id\n", "id\nlast\n"]})
    frames = [list(f["fields"]) for f in exports._data_records(iter([files]), rows_per_frame=10)]
    assert [len(f) for f in frames] == [10, 10, 5, 1]
    assert [r for f in frames for r in f] == [*([str(i)] for i in range(25)), ["last"]]


def test_empty_export_is_refused(spark, tmp_path):
    empty = exports.sales_as_text(spark.createDataFrame([], SALES_SCHEMA))
    with pytest.raises(exports.EmptyExportError):
        exports.export_csv(empty, str(tmp_path / "none"))
    assert not (tmp_path / "none").exists()


def test_sales_export_reads_back_as_formatted_table(spark, small_dir):
    from salesrecon.plans import marts
    back = exports.export_sales_csv(spark, small_dir)
    expected = exports.sales_as_text(marts.fct_sales(spark, small_dir))
    assert back.count() == expected.count()
    assert back.exceptAll(expected).count() == 0 and expected.exceptAll(back).count() == 0
