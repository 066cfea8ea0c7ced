"""Column expressions shared by the operators.

All of them are built-in Spark SQL expressions, so they stay inside
whole-stage code generation; none is a Python UDF.
"""

from pricewise.functions.dates import week_start, weekday_name, year_month
from pricewise.functions.text import fold_for_matching, padded_id, strip_spaces

__all__ = [
    "fold_for_matching",
    "padded_id",
    "strip_spaces",
    "week_start",
    "weekday_name",
    "year_month",
]
