"""Generic typing of raw text columns with a quarantine for rows that do not cast.

``conform`` takes a list of column specs and returns one DataFrame carrying
the typed columns plus ``failed_column`` and ``raw_value``: the first raw
column, in table order, whose non-NULL text does not cast, and that text.
``accepted`` and ``rejected`` split it. Both halves come from one projection,
so a row is accounted for exactly once.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesrecon.functions import casts


@dataclass(frozen=True)
class ColumnSpec:
    """One output column: its name, the raw column it comes from, and its kind.

    Kinds: ``text`` (unchanged), ``lower`` (lower-cased text), ``timestamp``,
    ``int``, ``decimal`` and ``date``.
    """

    name: str
    source: str
    kind: str = "text"


_PARSERS = {
    "text": lambda text: (text, None),
    "lower": lambda text: (casts.lower_email(text), None),
    "timestamp": casts.parse_timestamp,
    "int": casts.parse_int,
    "decimal": casts.parse_decimal,
    "date": casts.parse_date,
}


def conform(raw: DataFrame, specs: list[ColumnSpec], column_order: list[str]) -> DataFrame:
    """Typed columns plus the first failing raw column and its text (NULL when clean)."""
    parsed = {s.name: _PARSERS[s.kind](F.col(s.source)) for s in specs}
    # Values are typed in a step of their own, so that looking for failures doesn't type them again.
    sources = dict.fromkeys([column_order[0], *(s.source for s in specs)])
    typed = raw.select(*sources, *[value.alias(f"_typed_{name}") for name, (value, _) in parsed.items()])
    failures = sorted((column_order.index(s.source), s.source, f"_typed_{s.name}")
                      for s in specs if parsed[s.name][1] is not None)
    failed_column = F.lit(None).cast("string")
    raw_value = F.lit(None).cast("string")
    for _, source, value in reversed(failures):
        bad = F.col(source).isNotNull() & F.col(value).isNull()
        failed_column = F.when(bad, F.lit(source)).otherwise(failed_column)
        raw_value = F.when(bad, F.col(source)).otherwise(raw_value)
    return typed.select(*[F.col(f"_typed_{s.name}").alias(s.name) for s in specs],
                        failed_column.alias("failed_column"), raw_value.alias("raw_value"),
                        F.col(column_order[0]).alias("record_id"))


def accepted(conformed: DataFrame, specs: list[ColumnSpec]) -> DataFrame:
    """Rows whose every value casts, with the typed columns only."""
    return conformed.where(F.col("failed_column").isNull()).select(*[s.name for s in specs])


def rejected(conformed: DataFrame, feed: str) -> DataFrame:
    """Rows set aside: feed, record_id, failed_column, raw_value."""
    return (conformed.where(F.col("failed_column").isNotNull())
            .select(F.lit(feed).alias("feed"), "record_id", "failed_column", "raw_value"))
