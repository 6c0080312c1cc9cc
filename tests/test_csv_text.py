"""CSV record splitting: round trips and agreement with Python's csv module."""

from __future__ import annotations

import csv
import io
import os

import pyarrow.parquet as pq
from hypothesis import given, settings
from hypothesis import strategies as st

from conftest import data_root
from salesrecon.functions.csv_text import quote_field, split_records


def python_csv(text: str) -> list[list[str | None]]:
    """The standard library's reading: unquoted empty fields become None."""
    rows = csv.reader(io.StringIO(text, newline=""), quoting=csv.QUOTE_NOTNULL)
    return [row if row else [None] for row in rows]


def test_null_versus_empty_string():
    assert split_records('a,,"",b\n') == [["a", None, "", "b"]]


def test_quoted_delimiters_and_line_breaks():
    text = 'id,name\r\n1,"Smith, ""Jo""\nJr."\r\n2, spaced \n'
    assert split_records(text) == [["id", "name"], ["1", 'Smith, "Jo"\nJr.'], ["2", " spaced "]]


def test_missing_final_line_break_and_trailing_comma():
    assert split_records("a,b\nc,") == [["a", "b"], ["c", None]]


def test_empty_text():
    assert split_records("") == []
    assert split_records(None) == []


def test_lenient_stray_quotes_match_python():
    for text in ['a"b,c\n', '"ab"c,d\n', '"open,never closed\n', 'x,"y""z"\r\n']:
        assert split_records(text) == python_csv(text), text


FIELD = st.one_of(st.none(), st.text(alphabet='ab ,"\r\né', max_size=6))
RECORD = st.lists(FIELD, min_size=2, max_size=5)


@settings(max_examples=300, deadline=None)
@given(st.lists(RECORD, min_size=1, max_size=6), st.sampled_from(["\n", "\r\n"]), st.booleans())
def test_round_trip(records, newline, final_break):
    text = newline.join(",".join(quote_field(v) for v in r) for r in records)
    if final_break:
        text += newline
    assert split_records(text) == records


@settings(max_examples=300, deadline=None)
@given(st.text(alphabet='ab,"\r\n ', max_size=30))
def test_agrees_with_python_csv(text):
    if text.endswith("\r") or '"\r' in text:
        return
    assert split_records(text) == python_csv(text)


def test_delivered_files_agree_with_python_csv():
    path = os.path.join(data_root(), "sf0.001", "feed_files.parquet")
    for content in pq.read_table(path, columns=["content"]).column("content").to_pylist():
        assert split_records(content) == python_csv(content)
