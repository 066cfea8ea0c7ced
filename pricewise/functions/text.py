"""String expressions for names and identifiers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Collation under which names that differ only in case or accents are equal
# (Unicode root collation, case- and accent-insensitive).
FOLDED_COLLATION = "UNICODE_CI_AI"


def strip_spaces(col: Column | str) -> Column:
    """Remove leading and trailing U+0020 spaces; tabs and other white space stay."""
    return F.trim(F.col(col) if isinstance(col, str) else col)


def single_spaced(col: Column | str) -> Column:
    """The text without outer white space of any kind, and with one space for each run inside."""
    return strip_spaces(F.regexp_replace(col, r"\p{IsWhite_Space}+", " "))


def padded_id(prefix: str, number: Column | str, width: int) -> Column:
    """``prefix`` followed by ``number`` zero-padded to at least ``width`` digits.

    Longer numbers are never truncated: ``padded_id('P', 1000, 3)`` is ``P1000``.
    """
    num = F.col(number) if isinstance(number, str) else number
    return F.format_string(f"{prefix}%0{width}d", num.cast("long"))


def fold_for_matching(col: Column | str) -> Column:
    """The name under a case- and accent-insensitive collation.

    Grouping or joining on the result treats ``Crème``, ``CRÈME``, ``creme``
    and the decomposed spelling as one value, without rewriting the text.
    """
    return F.collate(F.col(col) if isinstance(col, str) else col, FOLDED_COLLATION)


def fact_number(col: Column | str) -> Column:
    """The numeric part of an observation key such as ``F000071`` (71)."""
    c = F.col(col) if isinstance(col, str) else col
    return F.substring(c, 2, 64).try_cast("long")
