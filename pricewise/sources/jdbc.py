"""Moving warehouse tables to and from a relational database over JDBC.

Reads are split into ``num_partitions`` range queries on a numeric or date
column, so executors fetch in parallel; writes go out from every task in
batches of ``batch_size`` rows.  The caller supplies the URL, the driver
class and credentials (as connection properties); nothing here names a
particular database.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def read_table(
    spark: SparkSession,
    url: str,
    table: str,
    properties: dict[str, str],
    partition_column: str | None = None,
    num_partitions: int = 8,
    fetch_size: int = 10000,
) -> DataFrame:
    """Read ``table``; with ``partition_column`` the read is split into parallel ranges.

    The range bounds come from one ``MIN``/``MAX`` query pushed to the database.
    """
    props = dict(properties)
    props.setdefault("fetchsize", str(fetch_size))
    if not partition_column:
        return spark.read.jdbc(url, table, properties=props)
    bounds = spark.read.jdbc(
        url,
        f"(SELECT MIN({partition_column}) AS lo, MAX({partition_column}) AS hi FROM {table}) b",
        properties=props,
    ).first()
    if bounds is None or bounds["lo"] is None:
        return spark.read.jdbc(url, table, properties=props)
    return spark.read.jdbc(
        url,
        table,
        column=partition_column,
        lowerBound=str(bounds["lo"]),
        upperBound=str(bounds["hi"]),
        numPartitions=num_partitions,
        properties=props,
    )


def write_table(
    df: DataFrame,
    url: str,
    table: str,
    properties: dict[str, str],
    mode: str = "append",
    num_partitions: int | None = None,
    batch_size: int = 5000,
) -> None:
    """Write ``df`` to ``table`` from every task in batches (``mode``: append or overwrite).

    ``num_partitions`` caps the number of concurrent connections.
    """
    props = dict(properties)
    props.setdefault("batchsize", str(batch_size))
    out = df.coalesce(num_partitions) if num_partitions else df
    out.write.mode(mode).jdbc(url, table, properties=props)


def export_warehouse(
    store_tables: dict[str, DataFrame], url: str, properties: dict[str, str], prefix: str = ""
) -> list[str]:
    """Overwrite one database table per warehouse table; returns the names written."""
    for name, df in store_tables.items():
        write_table(df, url, f"{prefix}{name}", properties, mode="overwrite")
    return [f"{prefix}{name}" for name in store_tables]
