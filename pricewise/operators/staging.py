"""Keyed loading: latest row per key, upserts, insert-if-absent and checked appends.

Parquet tables have no primary key or ``MERGE``, so keyed writes are expressed
as joins and windows over whole tables and written to a new table version by
the caller (see ``pricewise.sources.store``).  Every operator here shuffles at
most once, on the key; keys are observation ids, which are close to unique,
so no key can concentrate a large share of rows in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pricewise.operators.dealing import dealt_by_key
from pricewise.sources.tables import OBS_COLUMNS


def latest_per_key(
    df: DataFrame,
    key: str | list[str] = "fact_id",
    order: str | list[str] = "ingest_seq",
    columns: list[str] | None = None,
) -> DataFrame:
    """Keep, per key, the whole row with the highest ``order`` value.

    A later row replaces every value of an earlier one, NULLs included.
    Rows meet by key before they are sorted: keys are close to unique, so a
    sort of each input file first would hold the whole file and drop little.
    ``columns`` (default: all) selects the result columns.
    """
    keys = [key] if isinstance(key, str) else list(key)
    orders = [order] if isinstance(order, str) else list(order)
    w = Window.partitionBy(*keys).orderBy(*[F.col(o).desc() for o in orders])
    out = (
        dealt_by_key(df, *keys)
        .withColumn("_rank", F.row_number().over(w))
        .filter(F.col("_rank") == 1)
        .drop("_rank")
    )
    return out.select(*columns) if columns else out


def staging_rows(price_obs: DataFrame, keep_order: bool = False) -> DataFrame:
    """The staging table: one row per ``fact_id``, the most recently loaded one.

    With ``keep_order`` the ``ingest_seq`` column is kept, which incremental
    loads need to compare a stored row with a newer one.
    """
    cols = (["ingest_seq"] if keep_order else []) + OBS_COLUMNS
    return latest_per_key(price_obs, "fact_id", "ingest_seq", cols)


def upsert_by_key(
    stored: DataFrame,
    incoming: DataFrame,
    key: str | list[str] = "fact_id",
    order: str | None = None,
) -> DataFrame:
    """Replace whole stored rows by key with incoming rows; other rows stay.

    Without ``order`` incoming rows are reduced to one per key and replace
    the stored row.  With ``order`` the stored table also carries it and the
    newest row per key wins over stored and incoming rows together (one
    shuffle), so replaying a batch, or applying batches out of order, gives
    the same table.
    """
    keys = [key] if isinstance(key, str) else list(key)
    if order is None:
        new = dealt_by_key(incoming, *keys).dropDuplicates(keys)
        kept = stored.join(incoming.select(*keys), keys, "left_anti")
        return kept.unionByName(new.select(*stored.columns))
    both = stored.unionByName(incoming.select(*stored.columns))
    return latest_per_key(both, keys, order)


def insert_if_absent(
    stored: DataFrame, incoming: DataFrame, key: str | list[str]
) -> DataFrame:
    """Incoming rows whose key is not stored yet, one per key (the stored row wins).

    Returns only the rows to append.
    """
    keys = [key] if isinstance(key, str) else list(key)
    return incoming.dropDuplicates(keys).join(stored.select(*keys), keys, "left_anti")


def repeated_keys(df: DataFrame, key: str = "fact_id", count_col: str = "key_count") -> DataFrame:
    """Keys that occur in two or more rows, with their number of rows.

    Only the keys are shuffled, before they are counted: most occur once, so
    counts per input file would hold nearly every key of the file.
    """
    return (
        dealt_by_key(df.select(key), key)
        .groupBy(key)
        .agg(F.count(F.lit(1)).alias(count_col))
        .filter(F.col(count_col) > 1)
    )


def append_conflicts(stored: DataFrame, batch: DataFrame, key: str = "fact_id") -> DataFrame:
    """Keys that make appending ``batch`` invalid: ``key, reason``.

    ``reason`` is ``repeated in batch`` or ``already stored``.  Both checks are
    aggregations or semi joins on the key, with partial aggregation first.
    """
    within = repeated_keys(batch.select(key), key).select(key, F.lit("repeated in batch").alias("reason"))
    already = (
        batch.select(key)
        .distinct()
        .join(stored.select(key), key, "left_semi")
        .select(key, F.lit("already stored").alias("reason"))
    )
    return within.unionByName(already)


def first_failing_batch(
    rows: DataFrame, batch_col: str = "batch_id", key: str = "fact_id"
) -> DataFrame:
    """For append-only batches taken in ascending ``batch_col``: the first one that fails.

    A batch fails when a key occurs twice in it or was stored by an earlier
    batch.  Because every batch before the first failure was appended, a key's
    failing batch is the batch of its second occurrence in batch order, and the
    run's failing batch is the smallest of those.  Returns the failing batch
    (one row: ``batch_col``) or no row; a window per key finds the second
    occurrence without gathering any key's rows into a list.
    """
    w = Window.partitionBy(key).orderBy(F.col(batch_col))
    second = (
        rows.select(key, batch_col)
        .withColumn("_n", F.row_number().over(w))
        .filter(F.col("_n") == 2)
    )
    return second.agg(F.min(batch_col).alias(batch_col)).filter(F.col(batch_col).isNotNull())


def failing_batch_report(
    rows: DataFrame, batch_col: str = "batch_id", key: str = "fact_id"
) -> DataFrame:
    """The failing batch's offending keys: ``batch_col, key, reason``.

    ``reason`` is ``repeated in batch`` or ``already stored``; no row when
    every batch can be appended.
    """
    fail = F.broadcast(first_failing_batch(rows, batch_col, key))
    batch = rows.join(fail, batch_col, "left_semi").select(batch_col, key)
    earlier = rows_before(rows, fail, batch_col).select(key).distinct()
    within = (
        batch.groupBy(batch_col, key)
        .agg(F.count(F.lit(1)).alias("_n"))
        .filter(F.col("_n") > 1)
        .select(batch_col, key, F.lit("repeated in batch").alias("reason"))
    )
    stored = (
        batch.distinct()
        .join(earlier, key, "left_semi")
        .select(batch_col, key, F.lit("already stored").alias("reason"))
    )
    return within.unionByName(stored)


def rows_before(rows: DataFrame, boundary: DataFrame, batch_col: str = "batch_id") -> DataFrame:
    """Rows whose batch comes before the one-row ``boundary`` (all rows when it is empty).

    ``boundary`` is a global aggregate, so it has at most one row and is
    broadcast; the comparison runs inside each task of ``rows``.
    """
    b = F.broadcast(boundary.select(F.col(batch_col).alias("_stop")))
    return rows.join(b, F.col(batch_col) >= F.col("_stop"), "left_anti")
