"""Appending a delivery to a table that refuses repeated keys.

The whole batch is checked before anything is written: a key that occurs
twice in the batch or is already stored fails the append, the stored table
stays as it was, and the offending keys are reported (count plus a bounded
sample; the full list is returned by ``staging.append_conflicts``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from pricewise.operators.staging import append_conflicts
from pricewise.sources.store import TableStore


class DuplicateKeyError(ValueError):
    """Raised when an append would store a key twice."""

    def __init__(self, sample: list, total: int):
        self.sample = sample
        self.total = total
        shown = ", ".join(f"{r[0]} ({r[1]})" for r in sample)
        super().__init__(f"{total} keys would be stored twice, e.g. {shown}")


def append_batch(
    store: TableStore, table: str, batch: DataFrame, key: str = "fact_id", sample: int = 20
) -> DataFrame:
    """Append ``batch`` to ``table`` as a new version, or raise ``DuplicateKeyError``."""
    stored = store.read(table)
    conflicts = append_conflicts(stored, batch, key)
    bad = conflicts.orderBy(key).limit(sample).collect()
    if bad:
        raise DuplicateKeyError([(r[key], r["reason"]) for r in bad], conflicts.count())
    store.write(table, stored.unionByName(batch.select(*stored.columns)))
    return store.read(table)
