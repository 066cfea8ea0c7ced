"""Check queries of the scalar expressions the pipelines rely on, over every staging row.

Each query shows, per staging row, what the string, date, arithmetic and
conditional expressions of the cleaning and loading steps produce, so a
change of engine or settings that alters one of them shows up as a
difference against the plain SQL statement of the same query.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricewise.functions.dates import weekday_name
from pricewise.functions.text import fact_number, padded_id, strip_spaces
from pricewise.jobs.inputs import STAGING_CTE, staging_table
from pricewise.operators.quality import FIXED_LOWER, FIXED_UPPER


def scalar_strings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stripping, upper-casing, concatenation and both ways of padding numbers.

    ``lpad_number`` is SQL ``LPAD(n, 3, '0')``, which cuts longer numbers to
    three characters; ``padded_number`` pads without ever cutting, which is
    how ids are made.
    """
    stg = staging_table(spark, data_dir)
    n = fact_number("fact_id")
    return stg.select(
        "fact_id",
        strip_spaces("supermarket").alias("store_stripped"),
        F.upper(strip_spaces("supermarket")).alias("store_upper"),
        F.concat(F.col("fact_id"), F.lit("@"), strip_spaces("supermarket")).alias("label"),
        F.lpad(n.cast("string"), 3, "0").alias("lpad_number"),
        padded_id("", n, 3).alias("padded_number"),
    )


SCALAR_STRINGS_SQL = (
    "WITH "
    + STAGING_CTE
    + """
SELECT fact_id, trim(supermarket, ' ') AS store_stripped, upper(trim(supermarket, ' ')) AS store_upper,
       fact_id || '@' || trim(supermarket, ' ') AS label,
       lpad(CAST(CAST(substr(fact_id, 2) AS BIGINT) AS VARCHAR), 3, '0') AS lpad_number,
       printf('%03d', CAST(substr(fact_id, 2) AS BIGINT)) AS padded_number
FROM staging
"""
)


def scalar_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Date formatting and parsing, date parts, weekday names and day arithmetic."""
    stg = staging_table(spark, data_dir).filter(F.col("raw_date").isNotNull())
    text = F.date_format("raw_date", "yyyy-MM-dd")
    return stg.select(
        "fact_id",
        "raw_date",
        text.alias("date_text"),
        F.to_date(text, "yyyy-MM-dd").alias("parsed"),
        F.dayofmonth("raw_date").alias("day"),
        F.month("raw_date").alias("month"),
        F.year("raw_date").alias("year"),
        weekday_name("raw_date").alias("weekday"),
        F.date_add("raw_date", 7).alias("week_later"),
    )


SCALAR_DATES_SQL = (
    "WITH "
    + STAGING_CTE
    + """
SELECT fact_id, raw_date, strftime(raw_date, '%Y-%m-%d') AS date_text,
       CAST(strptime(strftime(raw_date, '%Y-%m-%d'), '%Y-%m-%d') AS DATE) AS parsed,
       CAST(day(raw_date) AS INTEGER) AS day, CAST(month(raw_date) AS INTEGER) AS month,
       CAST(year(raw_date) AS INTEGER) AS year, dayname(raw_date) AS weekday,
       CAST(raw_date + INTERVAL 7 DAY AS DATE) AS week_later
FROM staging WHERE raw_date IS NOT NULL
"""
)


def scalar_math(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rounding, printing to two places, arithmetic and the fixed-limit comparison."""
    stg = staging_table(spark, data_dir).filter(F.col("price_gbp").isNotNull())
    p = F.col("price_gbp")
    return stg.select(
        "fact_id",
        "price_gbp",
        F.format_string("%.2f", p.cast("double")).alias("price_text"),
        F.round(p / 3, 2).alias("third_rounded"),
        (p * 2 - 1).alias("doubled_less_one"),
        ((p >= F.lit(FIXED_LOWER)) & (p <= F.lit(FIXED_UPPER))).alias("within_fixed_limits"),
    )


SCALAR_MATH_SQL = (
    "WITH "
    + STAGING_CTE
    + """
SELECT fact_id, price_gbp, printf('%.2f', price_gbp) AS price_text,
       round(price_gbp / 3, 2) AS third_rounded, price_gbp * 2 - 1 AS doubled_less_one,
       price_gbp >= -36.64 AND price_gbp <= 62.40 AS within_fixed_limits
FROM staging WHERE price_gbp IS NOT NULL
"""
)


def scalar_conditionals(spark: SparkSession, data_dir: str) -> DataFrame:
    """``CASE`` without ``ELSE`` (NULL by default) and NULL tests used as 0/1 counts."""
    stg = staging_table(spark, data_dir)
    return stg.select(
        "fact_id",
        F.when(F.col("price_gbp") > 0, F.col("price_gbp")).alias("positive_price"),
        F.col("raw_date").isNull().cast("int").alias("date_missing"),
        F.col("supermarket").isNull().cast("int").alias("store_missing"),
        F.col("product_name").isNull().cast("int").alias("product_missing"),
        F.col("price_gbp").isNull().cast("int").alias("price_missing"),
    )


SCALAR_CONDITIONALS_SQL = (
    "WITH "
    + STAGING_CTE
    + """
SELECT fact_id, CASE WHEN price_gbp > 0 THEN price_gbp END AS positive_price,
       CAST(raw_date IS NULL AS INTEGER) AS date_missing, CAST(supermarket IS NULL AS INTEGER) AS store_missing,
       CAST(product_name IS NULL AS INTEGER) AS product_missing,
       CAST(price_gbp IS NULL AS INTEGER) AS price_missing
FROM staging
"""
)
