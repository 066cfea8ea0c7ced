"""The two cleaning paths.

* SQL path (``clean_view``): keep complete rows with a positive price and strip
  outer spaces from names.  Outliers and unknown stores stay.
* Script path (``transform_clean``): drop rows with any NULL, keep positive
  prices, drop exact repeats, then drop prices outside the 1.5 × IQR fences of
  the surviving prices.  Names are kept exactly as stored.

Both are narrow transformations apart from the repeat removal (one shuffle on
all five columns) and the fences (exact quartiles, see
``pricewise.operators.ranking``).  The fences are a one-row frame, attached as
a scalar subquery, so the outlier filter runs inside each scan task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pricewise.functions.text import strip_spaces
from pricewise.operators.ranking import exact_quantiles, grouped_exact_quantiles
from pricewise.sources.tables import OBS_COLUMNS

# What the SQL path keeps: complete rows with a positive price.
CLEAN_CONDITION = "raw_date IS NOT NULL AND supermarket IS NOT NULL AND product_name IS NOT NULL AND price_gbp > 0"


def _price() -> Column:
    return F.col("price_gbp")


def require_columns(df: DataFrame, cols: list[str]) -> DataFrame:
    """Rows where none of ``cols`` is NULL."""
    return df.na.drop(how="any", subset=cols)


def positive_prices(df: DataFrame, price: str = "price_gbp") -> DataFrame:
    """Rows with a price above zero; a NULL price fails."""
    return df.filter(F.col(price) > 0)


def drop_null_rows(df: DataFrame, cols: list[str] | None = None) -> DataFrame:
    """Rows with no NULL in any of ``cols`` (default: the five observation columns)."""
    return df.na.drop(how="any", subset=cols or OBS_COLUMNS)


def dedup_rows(df: DataFrame, cols: list[str] | None = None) -> DataFrame:
    """One row per distinct combination of ``cols``; NULLs compare equal.

    Repeats are only rows equal in every observation column, the key
    included: equal prices under different keys are real observations.
    Rows that aren't dealt out by key yet should be (``repartition``), or
    every task first holds nearly all rows of its input file.
    """
    return df.select(*(cols or OBS_COLUMNS)).dropDuplicates()


def dedup_by_key(df: DataFrame, repeated: DataFrame, key: str = "fact_id") -> DataFrame:
    """``dedup_rows`` for rows whose ``repeated`` keys are known and stored (see ``staging.repeated_keys``).

    Repeats have the same key, so only rows of these keys are compared; all
    others stay where they are.  No ``key`` may be NULL.
    """
    rows = df.select(*OBS_COLUMNS)
    if repeated.isEmpty():
        return rows
    keys = repeated.select(key)
    return rows.join(keys, key, "left_anti").unionByName(dedup_rows(rows.join(keys, key, "left_semi")))


def clean_view(staging: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """SQL-path clean rows: complete, positive price, names stripped of outer spaces; ``keep`` lists further columns."""
    return staging.where(CLEAN_CONDITION).select(
        "fact_id",
        "raw_date",
        strip_spaces("supermarket").alias("supermarket"),
        strip_spaces("product_name").alias("product_name"),
        "price_gbp",
        *(keep or []),
    )


def partly_cleaned(staging: DataFrame) -> DataFrame:
    """Script-path rows before outlier removal: no NULLs, positive price, no repeats."""
    return dedup_rows(positive_prices(drop_null_rows(staging.select(*OBS_COLUMNS))))


def price_quartiles(rows: DataFrame, price: str = "price_gbp") -> DataFrame:
    """Exact first and third quartiles (linear interpolation): one row ``q1, q3``."""
    return exact_quantiles(rows, price, [0.25, 0.75], ["q1", "q3"])


def iqr_bounds(quartiles: DataFrame, factor: float = 1.5) -> DataFrame:
    """Fences ``factor`` interquartile ranges beyond the quartiles.

    Input: one row ``q1, q3``.  Output: ``q1, q3, iqr, lower_bound, upper_bound``.
    """
    iqr = F.col("q3") - F.col("q1")
    return quartiles.select("q1", "q3", _exact(iqr).alias("iqr"), *_around(factor))


def _exact(value: Column) -> Column:
    """The double nearest to the decimal value that was computed.

    Fences of two-place prices need five places at most.  Rounding removes
    the error of the steps before, so a price equal to a fence compares equal.
    """
    return F.round(value, 8)


def _around(factor: float) -> list[Column]:
    iqr = F.col("q3") - F.col("q1")
    return [
        _exact(F.col("q1") - F.lit(factor) * iqr).alias("lower_bound"),
        _exact(F.col("q3") + F.lit(factor) * iqr).alias("upper_bound"),
    ]


def _fences(bounds: DataFrame) -> tuple[Column, Column]:
    """Both fences from one scalar subquery (a struct), so the quartiles are planned once."""
    pair = bounds.select(F.struct("lower_bound", "upper_bound")).scalar()
    return pair.getField("lower_bound"), pair.getField("upper_bound")


def iqr_inliers(rows: DataFrame, bounds: DataFrame, price: str = "price_gbp") -> DataFrame:
    """Rows whose price lies within the fences, bounds inclusive."""
    lo, hi = _fences(bounds)
    p = F.col(price).cast("double")
    return rows.filter((p >= lo) & (p <= hi))


def iqr_outliers(rows: DataFrame, bounds: DataFrame, price: str = "price_gbp") -> DataFrame:
    """Rows whose price lies strictly outside the fences (the complement of the inliers)."""
    lo, hi = _fences(bounds)
    p = F.col(price).cast("double")
    return rows.filter((p < lo) | (p > hi))


def transform_clean(staging: DataFrame, factor: float = 1.5) -> DataFrame:
    """Script-path cleaning of a staging table (five observation columns).

    The quartiles come from the rows that survive the first three steps, and
    all products are fenced together in one pass.  Running it again on its own
    output can remove more rows, since the fences move.
    """
    rows = partly_cleaned(staging)
    bounds = iqr_bounds(price_quartiles(rows), factor)
    return iqr_inliers(rows, bounds)


def cleaning_steps(staging: DataFrame, factor: float = 1.5) -> list[tuple[str, DataFrame]]:
    """The script path's intermediate tables, in order, named by step."""
    base = staging.select(*OBS_COLUMNS)
    no_nulls = drop_null_rows(base)
    positive = positive_prices(no_nulls)
    deduped = dedup_rows(positive)
    bounds = iqr_bounds(price_quartiles(deduped), factor)
    final = iqr_inliers(deduped, bounds)
    return [
        ("staging", base),
        ("after_drop_nulls", no_nulls),
        ("after_positive_prices", positive),
        ("after_dedup", deduped),
        ("after_outliers", final),
    ]


def cleaning_funnel(
    staging: DataFrame,
    factor: float = 1.5,
    deduped: DataFrame | None = None,
    bounds: DataFrame | None = None,
) -> DataFrame:
    """Row counts at the start of script-path cleaning and after each step.

    The first three steps are counted in one pass with conditional counts;
    the last two need the repeat removal and the fences.  ``deduped`` may
    pass already materialized partly cleaned rows (``partly_cleaned``) and
    ``bounds`` fences already computed from them (``iqr_bounds``).
    """
    base = staging.select(*OBS_COLUMNS)
    complete = F.lit(True)
    for c in OBS_COLUMNS:
        complete = complete & F.col(c).isNotNull()
    first = base.agg(
        F.count(F.lit(1)).alias("staging"),
        F.count_if(complete).alias("after_drop_nulls"),
        F.count_if(complete & (_price() > 0)).alias("after_positive_prices"),
    )
    deduped = partly_cleaned(staging) if deduped is None else deduped
    if bounds is None:
        bounds = iqr_bounds(price_quartiles(deduped), factor)
    second = deduped.agg(F.count(F.lit(1)).alias("after_dedup"))
    third = iqr_inliers(deduped, bounds).agg(F.count(F.lit(1)).alias("after_outliers"))
    steps = ["staging", "after_drop_nulls", "after_positive_prices", "after_dedup", "after_outliers"]
    # One-row frames side by side, as one row, without a join.
    both = first.unionByName(second, allowMissingColumns=True).unionByName(
        third, allowMissingColumns=True
    )
    wide = both.agg(*[F.max(s).alias(s) for s in steps])
    stacked = ", ".join(f"'{s}', {s}" for s in steps)
    return wide.selectExpr(f"stack({len(steps)}, {stacked}) as (step, row_count)").select(
        "step", F.coalesce(F.col("row_count"), F.lit(0)).cast("long").alias("row_count")
    )


def product_iqr_outliers(rows: DataFrame, factor: float = 1.5) -> DataFrame:
    """Rows outside their own product's 1.5 × IQR fences, with those fences.

    One pass over all products together hides the outliers of cheap items
    behind the spread of dear ones; here each product gets its own exact
    quartiles.  The per-product fences table has one row per product and is
    joined back on the product name.
    """
    q = grouped_exact_quantiles(rows, "product_name", "price_gbp", [0.25, 0.75], ["q1", "q3"])
    fences = q.select("product_name", *_around(factor))
    p = F.col("price_gbp").cast("double")
    return rows.join(fences, "product_name").filter(
        (p < F.col("lower_bound")) | (p > F.col("upper_bound"))
    ).select(*OBS_COLUMNS, "lower_bound", "upper_bound")
