"""Date expressions for the date dimension and period grouping."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def weekday_name(col: Column | str) -> Column:
    """Full English weekday name with a capital initial (2026-01-01 -> Thursday)."""
    return F.date_format(_c(col), "EEEE")


def week_start(col: Column | str) -> Column:
    """The Monday that starts the date's week, as a DATE."""
    return F.to_date(F.date_trunc("week", _c(col)))


def year_month(col: Column | str) -> Column:
    """The calendar month as ``yyyy-MM``."""
    return F.date_format(_c(col), "yyyy-MM")
