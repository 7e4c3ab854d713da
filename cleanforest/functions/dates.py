"""Strict date-text detection and expansion into year, month and day."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Date layouts tried in order: ISO first, then month-first, then day-first.
# Each pairs the Spark datetime pattern with the exact text shape it accepts.
DATE_FORMATS: list[tuple[str, str]] = [
    ("yyyy-MM-dd", r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"),
    ("MM/dd/yyyy", r"^[0-9]{2}/[0-9]{2}/[0-9]{4}$"),
    ("dd/MM/yyyy", r"^[0-9]{2}/[0-9]{2}/[0-9]{4}$"),
]


def parse_date(c: Column, fmt: str) -> Column:
    """The date written in ``c`` under ``fmt``, or NULL when it is not exactly such a date."""
    shape = dict(DATE_FORMATS)[fmt]
    return F.when(c.rlike(shape), F.call_function("try_to_date", c, F.lit(fmt)))


def matches_format(c: Column, fmt: str) -> Column:
    return parse_date(c, fmt).isNotNull()


def date_part_columns(name: str, c: Column, fmt: str) -> list[Column]:
    """``{name}_year``, ``{name}_month``, ``{name}_day`` as int; NULL text gives NULL parts."""
    d = parse_date(c, fmt)
    return [F.year(d).alias(f"{name}_year"), F.month(d).alias(f"{name}_month"),
            F.dayofmonth(d).alias(f"{name}_day")]
