"""CSV folders: typed reads by header name and exports that keep text exactly.

Spark's CSV writer trims values by default; both trims are turned off so
padded names survive a round trip.  Reads bind columns by header name (the
header is read as strings, then each wanted column is selected by name and
cast), because an explicit schema alone binds by position.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pricewise.sources.store import TableStore

# Text that means "no value" in delivered CSV fields.
MISSING_TOKENS = ["", "NA", "N/A", "NULL", "null", "nan", "NaN", "None"]

_KEEP_TEXT = {
    "header": "true",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "quoteAll": "false",
    "escape": '"',
    "dateFormat": "yyyy-MM-dd",
}


# Readers can't split a gzip file, so each holds about 100 MB of text at most.
_GZIP = {"compression": "gzip", "maxRecordsPerFile": "1000000"}


def write_csv(df: DataFrame, path: str, gzip: bool = False) -> None:
    """Write ``df`` as a CSV folder at ``path`` (header line, text kept as is).

    The folder must not exist yet: an export never deletes files it did not
    make, so callers write each run to a new folder.  With ``gzip`` the files
    are ``.csv.gz``, which ``read_csv`` and most other readers take as they are.
    """
    df.write.mode("errorifexists").options(**_KEEP_TEXT, **(_GZIP if gzip else {})).csv(path)


def read_csv(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read a CSV folder with a header, binding ``schema``'s columns by name.

    Values are read as text and cast with ANSI rules, so a malformed value
    fails the read instead of becoming NULL.
    """
    raw = (
        spark.read.options(**_KEEP_TEXT)
        .option("inferSchema", "false")
        .option("mode", "FAILFAST")
        .csv(path)
    )
    cols = []
    for field in schema.fields:
        c = F.col(f"`{field.name}`")
        cols.append(c.cast(field.dataType).alias(field.name) if field.dataType != T.StringType() else c)
    return raw.select(*cols)


def export_csv(exports: TableStore, name: str, df: DataFrame) -> None:
    """Export ``df`` under ``name``, in place of what was exported there before.

    Each export is a numbered CSV folder and the newest finished one counts,
    so readers change over at once and earlier exports stay on disk.
    """
    write_csv(df, exports.new_folder(name))


def read_export(exports: TableStore, name: str, schema: T.StructType) -> DataFrame:
    """The newest finished export of ``name``."""
    path = exports.current_path(name)
    if path is None:
        raise FileNotFoundError(f"nothing was exported as {name!r} under {exports.root}")
    return read_csv(exports.spark, path, schema)
