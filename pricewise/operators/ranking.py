"""Global ordering without a single-partition window.

``row_number()`` or ``ntile()`` over a window with no ``PARTITION BY`` moves
every row into one task.  Here rows are sorted by one range shuffle on their
whole sort key and written once to the checkpoint folder with the partition
and the row number that they got.  The only global step is a running sum over
one count per partition, whose offsets are broadcast back.  Because the places
are read from storage, counts and rows always agree.  Sort keys must be a
total order (add a unique tie-breaker); then even a value shared by a third of
all rows is spread over several partitions.

Exact quantiles use the same offsets over the distinct values and their
counts, so no task ever holds all values.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pricewise.session import checkpoint_root

# monotonically_increasing_id holds the partition above these bits and the row below.
_ROW_BITS = 33


def materialize_small(df: DataFrame) -> DataFrame:
    """Write a small intermediate table once to the shared checkpoint folder and read it back.

    Used for tables bounded by a count of distinct things (names, prices),
    so that sampling range boundaries and sorting the rows do not each
    recompute the expensive steps underneath.  The checkpoint is reliable
    storage, so a lost executor does not force a recomputation either.
    """
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)


def _default_parts(df: DataFrame) -> int:
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def sorted_places(df: DataFrame, order: list[Column], num_partitions: int) -> DataFrame:
    """``df`` in ``order`` with its place: ``_part`` (0..) and ``_row`` in that partition, stored once."""
    checkpoint_root(df.sparkSession)
    placed = df.repartitionByRange(num_partitions, *order).sortWithinPartitions(*order)
    stored = placed.withColumn("_place", F.monotonically_increasing_id()).checkpoint(eager=True)
    return stored.select(
        *df.columns,
        F.shiftright("_place", _ROW_BITS).alias("_part"),
        F.col("_place").bitwiseAND((1 << _ROW_BITS) - 1).alias("_row"),
    )


def with_running_total(
    df: DataFrame,
    order: list[Column],
    weight: Column | None = None,
    out_before: str = "_before",
    out_through: str = "_through",
    num_partitions: int | None = None,
) -> DataFrame:
    """Add, per row, the total ``weight`` of all rows before it and through it.

    ``order`` lists ascending sort columns (NULLs first) forming a total
    order.  ``weight`` defaults to 1, which makes ``out_before`` the
    zero-based row position.  Costs one sorting shuffle of the rows.
    """
    placed, offsets = _with_offsets(df, order, weight, num_partitions)
    if weight is None:
        through = F.col("_row") + 1
    else:
        local = Window.partitionBy("_part").orderBy("_row").rowsBetween(Window.unboundedPreceding, Window.currentRow)
        through = F.sum("_w").over(local)
    return (
        placed.withColumn("_local", through)
        .join(F.broadcast(offsets), "_part")
        .withColumn(out_through, F.col("_offset") + F.col("_local"))
        .withColumn(out_before, F.col(out_through) - F.col("_w"))
        .drop("_part", "_row", "_w", "_local", "_offset")
    )


def _with_offsets(
    df: DataFrame, order: list[Column], weight: Column | None, num_partitions: int | None
) -> tuple[DataFrame, DataFrame]:
    """Placed rows with their weight ``_w``, and one row per partition with the weight before it."""
    w = F.lit(1).cast("long") if weight is None else weight.cast("long")
    placed = sorted_places(df.withColumn("_w", w), order, num_partitions or _default_parts(df))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    sizes = placed.groupBy("_part").agg(F.sum("_w").alias("_size"))
    return placed, sizes.select("_part", F.coalesce(F.sum("_size").over(before), F.lit(0)).alias("_offset"))


def with_global_position(
    df: DataFrame, order: list[Column], out: str = "position", num_partitions: int | None = None
) -> DataFrame:
    """Add the zero-based position of each row in ``order`` (ascending, NULLs first)."""
    return with_running_total(
        df, order, None, out_before=out, out_through="_through", num_partitions=num_partitions
    ).drop("_through")


def ntile_of_position(position: Column, total: Column, buckets: int) -> Column:
    """Bucket 1..``buckets`` of a zero-based position, as SQL ``NTILE`` cuts them.

    Sizes are ``total div buckets`` and the first ``total mod buckets`` buckets
    get one row more.
    """
    base = F.floor(total / buckets).cast("long")
    rem = (total % buckets).cast("long")
    big = rem * (base + 1)
    return (
        F.when(position < big, F.floor(position / (base + 1)) + 1)
        .otherwise(rem + F.floor((position - big) / F.greatest(base, F.lit(1))) + 1)
        .cast("int")
    )


def with_ntile(
    df: DataFrame,
    order: list[Column],
    buckets: int,
    out: str = "ntile",
    num_partitions: int | None = None,
) -> DataFrame:
    """``NTILE(buckets) OVER (ORDER BY order)`` computed without one global partition.

    ``order`` lists ascending sort columns (NULLs first) forming a total order.
    """
    pos = with_running_total(df, order, None, "_pos", "_thr", num_partitions)
    total = pos.agg(F.max("_thr")).scalar()
    return pos.withColumn(out, ntile_of_position(F.col("_pos"), total, buckets)).drop(
        "_pos", "_thr"
    )


def exact_quantiles(
    df: DataFrame,
    value: str,
    probabilities: list[float],
    names: list[str],
    num_partitions: int | None = None,
) -> DataFrame:
    """Exact quantiles with linear interpolation (zero-based position ``(n-1)q``).

    One output row with a DOUBLE column per probability; NULLs when there are
    no values.  Values are first counted per distinct value (partial counts
    are combined before the shuffle), then ranked with running totals, and
    only the at most two values around each position are kept.
    """
    counts = materialize_small(
        df.select(F.col(value).cast("double").alias("_v"))
        .filter(F.col("_v").isNotNull())
        .groupBy("_v")
        .agg(F.count(F.lit(1)).alias("_c"))
    )
    ranked = with_running_total(
        counts, [F.col("_v")], F.col("_c"), "_before", "_through", num_partitions
    )
    with_n = ranked.withColumn("_n", ranked.agg(F.max("_through")).scalar())
    picks = []
    for q, name in zip(probabilities, names):
        h = (F.col("_n") - 1) * F.lit(q)
        lo = F.floor(h)
        hi = lo + 1
        frac = h - lo
        # A value covers the zero-based positions [_before, _through).
        covers_lo = (F.col("_before") <= lo) & (lo < F.col("_through"))
        covers_hi = (F.col("_before") <= hi) & (hi < F.col("_through"))
        picks.append(
            (
                F.max(F.when(covers_lo, F.col("_v"))),
                F.max(F.when(covers_hi, F.col("_v"))),
                F.max(frac),
                name,
            )
        )
    aggs = []
    for lo_v, hi_v, frac, name in picks:
        aggs += [lo_v.alias(f"{name}_lo"), hi_v.alias(f"{name}_hi"), frac.alias(f"{name}_f")]
    narrowed = with_n.filter(_any_cover(probabilities))
    one = narrowed.agg(*aggs)
    return one.select(
        *[
            (
                F.col(f"{name}_lo")
                + F.coalesce(F.col(f"{name}_f"), F.lit(0.0))
                * (F.coalesce(F.col(f"{name}_hi"), F.col(f"{name}_lo")) - F.col(f"{name}_lo"))
            ).alias(name)
            for name in names
        ]
    )


def _any_cover(probabilities: list[float]) -> Column:
    cond = F.lit(False)
    for q in probabilities:
        lo = F.floor((F.col("_n") - 1) * F.lit(q))
        for pos in (lo, lo + 1):
            cond = cond | ((F.col("_before") <= pos) & (pos < F.col("_through")))
    return cond


def approx_quantiles(
    df: DataFrame,
    value: str,
    probabilities: list[float],
    names: list[str],
    relative_error: float = 0.0001,
) -> DataFrame:
    """Quantiles with a guaranteed rank error of ``relative_error`` × n.

    Each task builds a bounded-size Greenwald-Khanna summary and the summaries
    are merged, so memory does not grow with the input.  Every result is one of
    the input values.
    """
    accuracy = int(round(1.0 / relative_error))
    arr = F.percentile_approx(F.col(value).cast("double"), probabilities, accuracy)
    one = df.agg(arr.alias("_q"))
    return one.select(*[F.col("_q")[i].alias(name) for i, name in enumerate(names)])


def grouped_exact_quantiles(
    df: DataFrame,
    group: str,
    value: str,
    probabilities: list[float],
    names: list[str],
) -> DataFrame:
    """Exact, linearly interpolated quantiles per group: ``group`` plus one DOUBLE per name.

    Rows are first counted per (group, distinct value), so a group holding a
    large share of all rows costs one row per distinct value; the running
    counts then run per group over those distinct values only.
    """
    counts = (
        df.select(F.col(group), F.col(value).cast("double").alias("_v"))
        .filter(F.col("_v").isNotNull())
        .groupBy(group, "_v")
        .agg(F.count(F.lit(1)).alias("_c"))
    )
    w = Window.partitionBy(group).orderBy("_v").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    ranked = (
        counts.withColumn("_through", F.sum("_c").over(w))
        .withColumn("_before", F.col("_through") - F.col("_c"))
        .withColumn("_n", F.sum("_c").over(Window.partitionBy(group)))
    )
    aggs = []
    for q, name in zip(probabilities, names):
        h = (F.col("_n") - 1) * F.lit(q)
        lo = F.floor(h)
        covers_lo = (F.col("_before") <= lo) & (lo < F.col("_through"))
        covers_hi = (F.col("_before") <= lo + 1) & (lo + 1 < F.col("_through"))
        aggs += [
            F.max(F.when(covers_lo, F.col("_v"))).alias(f"{name}_lo"),
            F.max(F.when(covers_hi, F.col("_v"))).alias(f"{name}_hi"),
            F.max(h - lo).alias(f"{name}_f"),
        ]
    one = ranked.groupBy(group).agg(*aggs)
    return one.select(
        group,
        *[
            (
                F.col(f"{name}_lo")
                + F.col(f"{name}_f")
                * (F.coalesce(F.col(f"{name}_hi"), F.col(f"{name}_lo")) - F.col(f"{name}_lo"))
            ).alias(name)
            for name in names
        ],
    )
