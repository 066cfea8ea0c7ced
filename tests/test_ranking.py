"""Global ranks, ntiles and quantiles computed without a single-partition window.

The values are random numbers made up for the tests.
"""

from __future__ import annotations

import random

import pandas as pd
from pyspark.sql import functions as F

from pricewise.operators import ranking


def _values(spark, n, seed, nulls=True):
    rnd = random.Random(seed)
    choices = [round(rnd.uniform(0, 20), 2) for _ in range(40)]
    rows = [(i, None if nulls and rnd.random() < 0.05 else rnd.choice(choices)) for i in range(n)]
    return spark.createDataFrame(rows, "id long, p double"), rows


def test_ntile_matches_sql_ntile(spark):
    df, _ = _values(spark, 1001, 7)
    order = [F.col("p"), F.col("id")]
    ours = {r.id: r.q for r in ranking.with_ntile(df, order, 4, "q", num_partitions=5).collect()}
    df.createOrReplaceTempView("ntile_input")
    sql = spark.sql("SELECT id, ntile(4) OVER (ORDER BY p NULLS FIRST, id) AS q FROM ntile_input")
    assert ours == {r.id: r.q for r in sql.collect()}


def test_positions_do_not_depend_on_partitioning(spark):
    df, _ = _values(spark, 777, 3)
    order = [F.col("p"), F.col("id")]
    a = {r.id: r.position for r in ranking.with_global_position(df, order, num_partitions=2).collect()}
    b = {r.id: r.position for r in ranking.with_global_position(df, order, num_partitions=13).collect()}
    assert a == b and sorted(a.values()) == list(range(777))


def test_exact_quantiles_match_pandas(spark):
    df, rows = _values(spark, 503, 11)
    got = ranking.exact_quantiles(df, "p", [0.25, 0.5, 0.75], ["a", "b", "c"], num_partitions=4).first()
    s = pd.Series([p for _, p in rows if p is not None])
    for name, q in (("a", 0.25), ("b", 0.5), ("c", 0.75)):
        assert abs(got[name] - s.quantile(q)) < 1e-9


def test_approx_quantiles_rank_error_is_bounded(spark):
    df, rows = _values(spark, 20000, 5, nulls=False)
    got = ranking.approx_quantiles(df, "p", [0.25, 0.75], ["q1", "q3"], 0.0001).first()
    values = [p for _, p in rows]
    n = len(values)
    for q, v in ((0.25, got.q1), (0.75, got.q3)):
        assert v in set(values)
        below = sum(1 for x in values if x < v)
        at_or_below = sum(1 for x in values if x <= v)
        assert below <= q * n + 0.001 * n
        assert at_or_below >= q * n - 0.001 * n


def test_approx_quartiles_job_within_rank_error(spark, small_dir):
    from pricewise.jobs.quality import approx_price_quartiles
    from pricewise.jobs.inputs import staging_table
    from pricewise.operators.cleaning import partly_cleaned

    prices = [float(r.price_gbp) for r in partly_cleaned(staging_table(spark, small_dir)).collect()]
    n = len(prices)
    got = approx_price_quartiles(spark, small_dir).first()
    for q, v in ((0.25, got.q1), (0.75, got.q3)):
        assert v in set(prices)
        assert sum(1 for x in prices if x < v) <= q * n + 0.001 * n
        assert sum(1 for x in prices if x <= v) >= q * n - 0.001 * n


def test_grouped_quantiles_match_pandas(spark):
    import random as _r

    rnd = _r.Random(4)
    # A hot group with most rows, a small one and a single-row one.
    rows = [("hot", round(rnd.uniform(0, 5), 2)) for _ in range(900)]
    rows += [("small", round(rnd.uniform(0, 50), 2)) for _ in range(37)]
    rows += [("one", 3.0), ("small", None)]
    df = spark.createDataFrame(rows, "g string, v double")
    got = {r.g: (r.a, r.b) for r in ranking.grouped_exact_quantiles(df, "g", "v", [0.25, 0.75], ["a", "b"]).collect()}
    pdf = pd.DataFrame(rows, columns=["g", "v"]).dropna()
    for g, part in pdf.groupby("g"):
        assert abs(got[g][0] - part.v.quantile(0.25)) < 1e-9
        assert abs(got[g][1] - part.v.quantile(0.75)) < 1e-9


def test_positions_are_exact_on_many_buckets(spark):
    # Made-up keys with a value shared by a third of the rows and some NULLs.
    df = spark.range(60000).select(
        F.col("id"),
        F.when(F.col("id") % 3 == 0, F.lit(5.0))
        .when(F.col("id") % 97 == 0, F.lit(None))
        .otherwise((F.col("id") * 7919 % 1000).cast("double"))
        .alias("p"),
    )
    order = [F.col("p"), F.col("id")]
    ours = ranking.with_ntile(df, order, 4, "q", num_partitions=37)
    df.createOrReplaceTempView("many_buckets")
    sql = spark.sql("SELECT id, ntile(4) OVER (ORDER BY p NULLS FIRST, id) AS q FROM many_buckets")
    assert ours.join(sql.withColumnRenamed("q", "q2"), "id").filter("q <> q2").count() == 0
    pos = ranking.with_global_position(df, order, num_partitions=37)
    stats = pos.agg(F.min("position"), F.max("position"), F.count_distinct("position")).first()
    assert tuple(stats) == (0, 59999, 60000)
    sizes = ranking.sorted_places(df, order, 37).groupBy("_part").count().collect()
    assert len(sizes) > 20 and max(r["count"] for r in sizes) < 60000 / 3


def test_planning_does_not_grow_with_the_partition_count(spark):
    df = spark.range(500).select("id")
    few, many = (
        len(ranking.with_global_position(df, [F.col("id")], num_partitions=n)._jdf.queryExecution().analyzed().toString())
        for n in (8, 2000)
    )
    assert abs(many - few) < 200
