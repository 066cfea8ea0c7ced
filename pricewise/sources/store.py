"""A warehouse of versioned Parquet tables.

Parquet has no ``MERGE`` and Spark cannot overwrite a table it is reading,
so every write of a table goes to a new version folder
``<root>/<table>/v<NNNNNN>``; the current version is the highest one whose
write committed (Spark's ``_SUCCESS`` marker).  A failed write leaves the
previous version current, which is what "a failed load leaves the table
unchanged" needs, and readers never see half a table.  The layout lives
entirely in storage, so a restarted job finds its tables again.

``register_catalog`` exposes the current versions as catalog tables in two
databases (staging and analytics) plus the clean view, for SQL users.
"""

from __future__ import annotations

import re
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

_VERSION = re.compile(r"^v(\d{6,})-[0-9a-f]+$")
_NO_DAY = "__HIVE_DEFAULT_PARTITION__"


class TableStore:
    """Versioned Parquet tables under one root folder (local, HDFS or object store).

    Nothing is ever deleted or overwritten: each write creates a new folder
    ``v<NNNNNN>-<tag>``, and a version counts once its write has committed.
    A folder left by a failed write is ignored.
    """

    def __init__(self, spark: SparkSession, root: str, schemas: dict[str, T.StructType] | None = None):
        self.spark = spark
        self.root = root.rstrip("/")
        self.schemas = dict(schemas or {})

    # -- storage listing through the Hadoop file system of the path ----------
    def _fs(self, path: str):
        jvm = self.spark.sparkContext._jvm
        conf = self.spark.sparkContext._jsc.hadoopConfiguration()
        p = jvm.org.apache.hadoop.fs.Path(path)
        return p.getFileSystem(conf), p, jvm

    def committed(self, table: str) -> dict[int, str]:
        """Committed versions of ``table`` and their folders."""
        folder = f"{self.root}/{table}"
        fs, p, jvm = self._fs(folder)
        if not fs.exists(p):
            return {}
        out: dict[int, str] = {}
        for status in fs.listStatus(p):
            m = _VERSION.match(status.getPath().getName())
            if m and status.isDirectory():
                marker = jvm.org.apache.hadoop.fs.Path(status.getPath(), "_SUCCESS")
                if fs.exists(marker):
                    out.setdefault(int(m.group(1)), f"{folder}/{status.getPath().getName()}")
        return out

    def versions(self, table: str) -> list[int]:
        """Committed version numbers of ``table``, ascending."""
        return sorted(self.committed(table))

    def current_path(self, table: str) -> str | None:
        c = self.committed(table)
        return c[max(c)] if c else None

    def read_before(self, table: str, version: int) -> DataFrame:
        """The latest committed version of ``table`` older than ``version``.

        A table with no older version reads as empty (its declared layout).
        """
        c = self.committed(table)
        older = [v for v in c if v < version]
        if not older:
            return self._empty(table)
        return self._read_path(table, c[max(older)])

    def _empty(self, table: str) -> DataFrame:
        if table not in self.schemas:
            raise FileNotFoundError(f"table {table!r} has no committed version under {self.root}")
        return self.spark.createDataFrame([], self.schemas[table])

    def read_version(self, table: str, version: int) -> DataFrame:
        """Exactly version ``version`` of ``table`` (which must have committed)."""
        return self._read_path(table, self.committed(table)[version])

    def exists(self, table: str) -> bool:
        return self.current_path(table) is not None

    # -- reading and writing -------------------------------------------------
    def read(self, table: str) -> DataFrame:
        """The current version; a declared table with no version yet reads as empty."""
        path = self.current_path(table)
        if path is None:
            return self._empty(table)
        return self._read_path(table, path)

    def _read_path(self, table: str, path: str) -> DataFrame:
        reader = self.spark.read
        if table in self.schemas:
            reader = reader.schema(self.schemas[table])
        return reader.parquet(path)

    def write(
        self,
        table: str,
        df: DataFrame,
        version: int | None = None,
        partition_by: list[str] | None = None,
    ) -> str:
        """Write ``df`` as a new version of ``table`` and return its folder.

        ``version`` pins the version number: a replayed stream batch asks for
        the same version again, and the write is skipped when that version has
        already committed.
        """
        existing = self.committed(table)
        if version is None:
            version = (max(existing) + 1) if existing else 1
        elif version in existing:
            return existing[version]
        path = self.new_folder(table, version)
        if table in self.schemas:
            df = df.select(*self.schemas[table].fieldNames(), *[c for c in partition_by or [] if c == "_day"])
        writer = df.write.mode("errorifexists")
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.parquet(path)
        return path

    # -- tables kept by day --------------------------------------------------
    def _day_folders(self, table: str, before: int | None = None) -> dict[str, str]:
        """The folder that holds each day (one row per day, so it stays small)."""
        listed = {v: p for v, p in self.committed(f"{table}_days").items() if before is None or v < before}
        return {r.day: r.folder for r in self.spark.read.parquet(listed[max(listed)]).collect()} if listed else {}

    def read_days(self, table: str, days: list | None = None, before: int | None = None) -> DataFrame:
        """A table written by ``replace_days``: all of it, or only ``days``; ``before`` asks for the state before a version."""
        folders = self._day_folders(table, before)
        wanted = folders if days is None else {_NO_DAY if d is None else str(d) for d in days} & folders.keys()
        if not wanted:
            return self._empty(table)
        return self.spark.read.schema(self.schemas[table]).parquet(*[folders[d] for d in sorted(wanted)])

    def replace_days(self, table: str, rows: DataFrame, day: str, days: list, version: int) -> None:
        """Make ``rows`` the whole content of ``days`` (dates, or None for rows without one); other days aren't written.

        The list of day folders is written last, in one small file: until
        then readers see the old days, and a repeated call with the same
        ``version`` carries on where the first one stopped.
        """
        if version in self.committed(f"{table}_days"):
            return
        by_day = rows.withColumn("_day", F.col(day)).hint("rebalance", "_day")
        path = self.write(table, by_day, version, partition_by=["_day"])
        fs, p, _ = self._fs(path)
        written = [s.getPath().getName() for s in fs.listStatus(p) if s.isDirectory()]
        folders = self._day_folders(table, version)
        for d in days:
            folders.pop(_NO_DAY if d is None else str(d), None)
        folders |= {name.removeprefix("_day="): f"{path}/{name}" for name in written if name.startswith("_day=")}
        listed = self.spark.createDataFrame(sorted(folders.items()), "day string, folder string")
        self.write(f"{table}_days", listed.coalesce(1), version)

    def new_folder(self, table: str, version: int | None = None) -> str:
        """A new folder for a version of ``table`` (default: the next one), which counts once a write to it commits."""
        version = version or max(self.versions(table), default=0) + 1
        return f"{self.root}/{table}/v{version:06d}-{uuid.uuid4().hex[:8]}"

    def create_if_absent(self, table: str, schema: T.StructType | None = None) -> None:
        """Declare ``table``'s layout unless it is already known.

        A declared table without a committed version reads as empty, so no
        job is spent writing empty first versions.
        """
        self.schemas.setdefault(table, schema or self.schemas[table])

    # -- catalog exposure ----------------------------------------------------
    def register_catalog(self, database: str, tables: list[str]) -> None:
        """Create ``database`` and point one catalog table per name at its current version.

        A new database is placed under the store's root, so registering never
        writes outside the warehouse folder.
        """
        self.spark.sql(
            f"CREATE DATABASE IF NOT EXISTS `{database}` LOCATION '{self.root}/_catalog/{database}.db'"
        )
        for table in tables:
            path = self.current_path(table)
            if path is None:
                continue
            name = f"`{database}`.`{table}`"
            if self.spark.catalog.tableExists(f"{database}.{table}"):
                self.spark.sql(f"ALTER TABLE {name} SET LOCATION '{path}'")
                self.spark.sql(f"REFRESH TABLE {name}")
            else:
                cols = ""
                if table in self.schemas:
                    cols = "(" + ", ".join(
                        f"`{f.name}` {f.dataType.simpleString()}" for f in self.schemas[table].fields
                    ) + ") "
                self.spark.sql(
                    f"CREATE TABLE IF NOT EXISTS {name} {cols}USING parquet LOCATION '{path}'"
                )
