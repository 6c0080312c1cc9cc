"""CSV export of the sales table for downstream systems.

Values are formatted as text by Spark expressions first (two decimals,
ISO timestamps with a fraction only when non-zero), then written by Spark's
CSV writer with a header line: fields holding commas, quotes or line breaks
are quoted with quotes doubled, NULL is an unquoted empty field and the empty
string a quoted one, and surrounding spaces are kept. An empty export is
refused before anything is written.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import islice

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesrecon.functions.casts import format_decimal, format_iso
from salesrecon.functions.csv_text import iter_records
from salesrecon.plans import marts
from salesrecon.session import run_dir

# Writer and reader options that keep NULL and the empty string apart and keep spaces.
CSV_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "nullValue": "",
    "emptyValue": '""',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "lineSep": "\n",
}


class EmptyExportError(ValueError):
    """Raised instead of writing an export with no rows."""


def sales_as_text(sales: DataFrame) -> DataFrame:
    """The sales columns formatted as export text."""
    return sales.select(
        "sale_id", "customer_email", "sku",
        F.col("quantity").cast("string").alias("quantity"),
        format_decimal(F.col("unit_price")).alias("unit_price"),
        format_decimal(F.col("sale_amount")).alias("sale_amount"),
        format_iso(F.col("sale_ts")).alias("sale_ts"),
        "source_channel")


def export_csv(df: DataFrame, target: str, rows_per_file: int = 500_000) -> None:
    """Write ``df`` (text columns) as CSV files with a header under the new folder ``target``.

    No file holds more than ``rows_per_file`` rows, so that a reader can take one whole.
    """
    if df.isEmpty():
        raise EmptyExportError(f"refusing to write an empty export to {target}")
    df.write.mode("errorifexists").options(**CSV_OPTIONS).option("maxRecordsPerFile", rows_per_file).csv(target)


def _data_records(batches: Iterator[pd.DataFrame], rows_per_frame: int = 10_000) -> Iterator[pd.DataFrame]:
    """The records after each file's header, a few at a time: split, they take far more memory than as text."""
    for batch in batches:
        for text in batch["value"]:
            records = islice(iter_records(text), 1, None)
            while rows := list(islice(records, rows_per_frame)):
                yield pd.DataFrame({"fields": rows}, dtype=object)


def read_export(spark: SparkSession, target: str, columns: list[str]) -> DataFrame:
    """Read an export back as text, one task per file, by the same RFC 4180 rules.

    Spark's CSV reader turns a quoted empty field into NULL, so each written
    file is read whole and split by the library's own record splitter.
    """
    files = spark.read.text(f"{target}/*.csv", wholetext=True)
    records = files.mapInPandas(_data_records, "fields array<string>")
    return records.select(*[F.col("fields")[i].alias(c) for i, c in enumerate(columns)])


def export_sales_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the sales table as CSV and return the export read back as text."""
    text = sales_as_text(marts.fct_sales(spark, data_dir))
    target = run_dir(spark, "sales_export")
    export_csv(text, target)
    return read_export(spark, target, text.columns)
