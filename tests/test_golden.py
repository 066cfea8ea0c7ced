"""The whole SQL and script paths on a 17-line delivery with every kind of defect."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest

from pricewise.operators import cleaning, facts, quality, ranking, staging
from tests import golden
from pyspark.sql import functions as F


@pytest.fixture(scope="module")
def raw(spark):
    return golden.delivered(spark)


@pytest.fixture(scope="module")
def stg(raw):
    return staging.staging_rows(raw)


def test_profiles(raw, stg):
    assert raw.count() == 17
    assert staging.repeated_keys(raw).count() == 2
    assert stg.count() == 15
    prof = quality.null_profile(stg).first()
    assert (prof.null_fact_id, prof.null_dates, prof.null_supermarket, prof.null_product, prof.null_price) == (0, 1, 1, 1, 1)
    assert quality.invalid_price_count(stg).first().invalid_prices == 2
    stats = quality.price_stats(stg, population=True).first()
    assert round(stats.avg_price, 6) == 36.937857
    assert round(stats.std_price, 6) == 128.433991
    assert quality.fixed_outlier_count(stg).first().outliers == 1


def test_ntile_bucket_minimums(stg):
    order = [F.col("price_gbp"), F.col("fact_id")]
    b = ranking.with_ntile(stg.select("fact_id", "price_gbp"), order, 4, "q")
    mins = b.groupBy("q").agg(F.min("price_gbp").alias("m")).collect()
    by = {r.q: r.m for r in mins}
    assert by[1] == Decimal("-1.00") and by[3] == Decimal("1.50")
    sizes = sorted(r["count"] for r in b.groupBy("q").count().collect())
    assert sizes == [3, 4, 4, 4]


def test_outliers_and_inliers_partition_the_rows(stg):
    rows = cleaning.partly_cleaned(stg)
    bounds = cleaning.iqr_bounds(cleaning.price_quartiles(rows))
    out = {r.fact_id for r in cleaning.iqr_outliers(rows, bounds).collect()}
    inn = {r.fact_id for r in cleaning.iqr_inliers(rows, bounds).collect()}
    assert out == {"F000007"}
    assert not (out & inn) and len(out | inn) == rows.count()


def test_strict_lookup_raises_before_writing(spark, stg):
    clean = cleaning.transform_clean(stg)
    with pytest.raises(facts.UnknownStoreError) as err:
        facts.check_stores(clean, golden.stores(spark))
    assert err.value.total == 2
