"""Delivered CSV files given as text lines: parsing, validation and quarantine.

Input is one row per line: ``file_name, line_no, line``.  Parsing is done by
Spark's own CSV reader applied to each line (``from_csv``), so quoting rules
are the standard ones and everything stays in the JVM.  Each file's header
(line 1) is parsed once and joined to its data lines to bind columns by name;
the header table has one row per file.

A line is bad when its field count differs from its header's, its
``fact_id`` is missing, its ``raw_date`` is not a valid ``yyyy-MM-dd`` date
or its ``price_gbp`` is not a plain decimal number.  Missing-value tokens
are NULL; prices round half up to two places.  A file listed twice with the
same lines counts once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pricewise.sources.csv_io import MISSING_TOKENS
from pricewise.sources.tables import OBS_COLUMNS

_PRICE_PATTERN = r"^-?[0-9]+(\.[0-9]+)?$"
_DATE_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"


# A whole quoted field.  Possessive repeats keep long values from using up the stack.
_QUOTED_FIELD = r'(^|,)"[^"]*+(?:""[^"]*+)*+"'


def _fields(line: Column, width: int) -> Column:
    """The line's first ``width`` CSV fields as an array (an empty field and a missing one are both NULL)."""
    parsed = F.from_csv(
        line,
        ", ".join(f"c{i} string" for i in range(width)),
        {
            "ignoreLeadingWhiteSpace": "false",
            "ignoreTrailingWhiteSpace": "false",
            "mode": "PERMISSIVE",
            "quote": '"',
            "escape": '"',
        },
    )
    return F.array(*[parsed[f"c{i}"] for i in range(width)])


def _field_count(line: Column) -> Column:
    """Number of fields: separators outside quoted sections, plus one.

    (The parsed array cannot tell an empty last field from a missing one,
    since the CSV reader returns NULL for both.)
    """
    unquoted = F.regexp_replace(line, _QUOTED_FIELD, "$1q")
    return F.size(F.split(unquoted, ",", -1))


def normalized_lines(lines: DataFrame) -> DataFrame:
    """Distinct lines without trailing carriage returns; header lines also lose a byte-order mark."""
    no_cr = F.regexp_replace(F.col("line"), "\r+$", "")
    text = F.when(F.col("line_no") == 1, F.regexp_replace(no_cr, "^\ufeff", "")).otherwise(no_cr)
    return (
        lines.select("file_name", "line_no", "line")
        .distinct()
        .select("file_name", "line_no", text.alias("line"))
    )


def parse_lines(lines: DataFrame) -> DataFrame:
    """Every data line with its five typed fields and, for a bad line, the reason.

    Output: ``file_name, line_no, fact_id, raw_date, supermarket,
    product_name, price_gbp, reason`` (``reason`` NULL for a good line).
    Header lines and empty lines are left out.
    """
    norm = normalized_lines(lines)
    header_lines = norm.filter(F.col("line_no") == 1)
    # One number; fields beyond the widest header belong to bad lines only.
    widest = header_lines.agg(F.max(_field_count(F.col("line")))).first()[0] or 1
    headers = header_lines.select(
        "file_name",
        _field_count(F.col("line")).alias("_width"),
        *[
            F.array_position(_fields(F.col("line"), widest), name).alias(f"_pos_{name}")
            for name in OBS_COLUMNS
        ],
    )
    data = norm.filter((F.col("line_no") > 1) & (F.col("line") != "")).withColumn(
        "_f", _fields(F.col("line"), widest)
    )
    joined = data.join(headers, "file_name", "left")

    def field(name: str) -> Column:
        pos = F.col(f"_pos_{name}")
        raw = F.when(pos > 0, F.element_at(F.col("_f"), pos.cast("int")))
        return F.when(raw.isNotNull() & ~raw.isin(*MISSING_TOKENS), raw)

    fact_id = field("fact_id")
    date_text = field("raw_date")
    price_text = field("price_gbp")
    width = _field_count(F.col("line"))
    date_ok = date_text.isNull() | (
        date_text.rlike(_DATE_PATTERN) & F.try_to_date(date_text, "yyyy-MM-dd").isNotNull()
    )
    price_ok = price_text.isNull() | price_text.rlike(_PRICE_PATTERN)
    price = price_text.try_cast(T.DecimalType(10, 2))
    reason = (
        F.when(F.col("_width").isNull(), F.lit("file has no header line"))
        .when(width != F.col("_width"), F.format_string("has %d fields, header has %d", width, F.col("_width")))
        .when(fact_id.isNull(), F.lit("fact_id is missing"))
        .when(~date_ok, F.format_string("raw_date %s is not a valid yyyy-MM-dd date", date_text))
        .when(~price_ok, F.format_string("price_gbp %s is not a decimal number", price_text))
        .when(price_text.isNotNull() & price.isNull(), F.format_string("price_gbp %s is out of range", price_text))
    )
    return joined.select(
        "file_name",
        "line_no",
        fact_id.alias("fact_id"),
        F.when(date_ok, F.try_to_date(date_text, "yyyy-MM-dd")).alias("raw_date"),
        field("supermarket").alias("supermarket"),
        field("product_name").alias("product_name"),
        F.when(price_ok, price).alias("price_gbp"),
        reason.alias("reason"),
    )


def good_lines(parsed: DataFrame) -> DataFrame:
    """Loadable lines with their position (``file_name, line_no``) and the five columns."""
    return parsed.filter(F.col("reason").isNull()).drop("reason")


def rejected_lines(parsed: DataFrame) -> DataFrame:
    """``file_name, line_no, reason`` of every line that cannot be loaded."""
    return parsed.filter(F.col("reason").isNotNull()).select("file_name", "line_no", "reason")
