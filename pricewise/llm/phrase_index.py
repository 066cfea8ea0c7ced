"""Find test passages in training text with a positional inverted index.

The index has one row per block of documents: the block's distinct words
(hashed), and for each word the sorted places where it stands.  Every block
answers all phrases by itself, starting from the phrase's rarest word.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricewise.llm import texts

INDEX_SCHEMA = "rows array<long>, first array<int>, words binary, begins binary, places binary"


def _word_hashes(data: np.ndarray, at: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    starts, ends, first = texts.word_spans(data, at, texts.NOT_ALPHANUMERIC)
    return texts.span_hashes(texts.LOWER[data], starts, ends), first


def build_index(docs: DataFrame, key: str = "row") -> DataFrame:
    """Postings of every word of ``docs`` (an integer ``key`` and ``text``), a row per block of documents."""

    def build(batches):
        for batch, data, at in texts.blocks(batches, limit=2 * texts.BLOCK_BYTES, rows=1 << 16):
            words, first = _word_hashes(data, at)
            places = np.argsort(words, kind="stable").astype(np.int32)
            ordered = words[places]
            begins = np.flatnonzero(np.append(True, ordered[1:] != ordered[:-1])) if len(ordered) else np.zeros(0, np.int64)
            yield pa.RecordBatch.from_pydict(
                {
                    "rows": pa.array([batch.column(0).to_pylist()], pa.list_(pa.int64())),
                    "first": pa.array([first.astype(np.int32)], pa.list_(pa.int32())),
                    "words": [ordered[begins].tobytes()],
                    "begins": [np.append(begins, len(ordered)).astype(np.int32).tobytes()],
                    "places": [places.tobytes()],
                }
            )

    return docs.select(key, "text").mapInArrow(build, INDEX_SCHEMA)


class Phrases:
    """Windows of ``width`` successive words of test items; a shorter item is one window."""

    def __init__(self, items: list[tuple], width: int):
        self.items = [str(i) for i, _ in items]
        data, at = texts.buffers(pa.array([t for _, t in items], pa.string()))
        words, first = _word_hashes(data, at)
        self.words, ids = np.unique(words, return_inverse=True)
        rows, owner = [], []
        for item, (a, b) in enumerate(zip(first[:-1], first[1:])):
            for start in range(a, max(a + (b > a), b - width + 1)):
                window = ids[start : min(start + width, b)]
                rows.append(np.pad(window, (0, width - len(window)), constant_values=-1))
                owner.append(item)
        self.windows = np.array(rows, np.int64).reshape(-1, width)
        self.owner = np.array(owner, np.int64)


def _near(lists: list[np.ndarray], reach: int) -> np.ndarray:
    """Places in the first list around which every other list has a place at most ``reach`` away."""
    found = lists[0]
    for other in lists[1:]:
        if not len(found):
            break
        after = np.minimum(np.searchsorted(other, found - reach), len(other) - 1)
        found = found[np.abs(other[after] - found) <= reach]
    return found


def _search(block: dict, phrases: Phrases, slack: int):
    """(document number, item number, first word or -1 for a loose match, end) of each match in a block."""
    words, begins, places = np.frombuffer(block["words"], np.uint64), np.frombuffer(block["begins"], np.int32), np.frombuffer(block["places"], np.int32)
    first = np.asarray(block["first"])
    if not len(words) or not len(phrases.windows):
        return
    at = np.minimum(np.searchsorted(words, phrases.words), len(words) - 1)
    count = np.where(words[at] == phrases.words, begins[at + 1] - begins[at], 0)
    per_window = np.where(phrases.windows >= 0, count[phrases.windows], np.iinfo(np.int32).max)
    for w in np.flatnonzero(per_window.min(axis=1) > 0):
        window = phrases.windows[w]
        size = int((window >= 0).sum())
        order = np.argsort(per_window[w][:size], kind="stable")
        lists = [places[begins[at[window[k]]] : begins[at[window[k]] + 1]] for k in order]
        start = lists[0] - order[0]
        for k, other in zip(order[1:], lists[1:]):
            if not len(start):
                break
            want = start + k
            start = start[other[np.minimum(np.searchsorted(other, want), len(other) - 1)] == want]
        if len(start):
            doc = np.searchsorted(first, start, "right") - 1
            inside = (start >= 0) & (start + size <= first[np.minimum(doc + 1, len(first) - 1)])
            yield from ((int(d), int(phrases.owner[w]), int(s), int(s) + size) for d, s in zip(doc[inside], start[inside]))
        loose = _near(lists, size + slack)
        for d in np.unique(np.searchsorted(first, loose, "right") - 1):
            low, high = first[d], first[d + 1]
            if len(_near([x[np.searchsorted(x, low) : np.searchsorted(x, high)] for x in lists], size + slack)) if all(np.searchsorted(x, low) < np.searchsorted(x, high) for x in lists) else False:
                yield int(d), int(phrases.owner[w]), -1, -1


def _merged(spans: list[tuple[int, int]]) -> list[tuple[int, int]]:
    out: list[tuple[int, int]] = []
    for a, b in sorted(spans):
        if out and a <= out[-1][1]:
            out[-1] = (out[-1][0], max(b, out[-1][1]))
        else:
            out.append((a, b))
    return out


def find_test_passages(docs: DataFrame, items: DataFrame, width: int = 10, slack: int = 5, items_per_pass: int = 20_000) -> DataFrame:
    """Which documents repeat ``width`` successive words of a test item, and where.

    ``docs`` has ``doc_id`` and ``text``, ``items`` has ``item_id`` and
    ``text``.  Words are lower-cased runs of letters, digits and non-ASCII
    characters.  An item of fewer words, but not none, must occur whole.
    Items are sent to the index in passes of ``items_per_pass``, so neither
    the driver nor a task ever holds more of them.

    Returns a row per document: ``doc_id``, ``n_words``, ``n_hit`` (words
    inside any occurrence), ``n_items``, ``items_sha256`` (of the sorted,
    comma-joined item ids), ``contaminated``, ``near_items`` (items of which
    all words of a window stand close together, in any order) and ``spans``
    (word ranges of the occurrences).  Null and empty texts have no words and
    match nothing, as documents and as items.
    """
    spark = docs.sparkSession
    # A key that is the same in every pass; equal rows share it and their result.
    keyed = docs.select(F.xxhash64("doc_id", "text").alias("row"), "doc_id", "text")
    index = build_index(keyed)
    schema = "row long, n_words long, item string, near boolean, spans array<struct<a:int,b:int>>"

    def searcher(phrases, totals: bool):
        def search(batches):
            for batch in batches:
                for i in range(batch.num_rows):
                    block = batch.slice(i, 1).to_pylist()[0]
                    exact, near = {}, set()
                    for d, item, a, b in _search(block, phrases.value, slack):
                        if a < 0:
                            near.add((d, item))
                        else:
                            exact.setdefault((d, item), []).append((a - block["first"][d], b - block["first"][d]))
                    rows = [{"row": r, "n_words": b - a} for r, a, b in zip(block["rows"], block["first"], block["first"][1:])] if totals else []
                    for d, item in near | exact.keys():
                        spans = [{"a": a, "b": b} for a, b in _merged(exact.get((d, item), []))]
                        rows.append({"row": block["rows"][d], "item": phrases.value.items[item], "near": (d, item) in near, "spans": spans})
                    yield pa.RecordBatch.from_pylist(rows, out)

        out = pa.schema([("row", pa.int64()), ("n_words", pa.int64()), ("item", pa.string()), ("near", pa.bool_()), ("spans", pa.list_(pa.struct([("a", pa.int32()), ("b", pa.int32())])))])
        return search

    found, held, totals = None, [], True
    wanted = items.select("item_id", "text").where("text is not null and item_id is not null").toLocalIterator()
    while held is not None:
        item = next(wanted, None)
        if item is not None:
            held.append(tuple(item))
        if item is None or len(held) == items_per_pass:
            if held or totals:
                part = index.mapInArrow(searcher(spark.sparkContext.broadcast(Phrases(held, width)), totals), schema)
                found, totals = (part if found is None else found.unionAll(part)), False
            held = [] if item is not None else None

    spans = F.array_sort(F.flatten(F.collect_set("spans")))
    covered = F.aggregate(
        "spans",
        F.struct(F.lit(0).alias("upto"), F.lit(0).cast("long").alias("n")),
        lambda s, x: F.struct(F.greatest(s.upto, x.b).alias("upto"), (s.n + F.greatest(F.lit(0), x.b - F.greatest(s.upto, x.a))).alias("n")),
        lambda s: s.n,
    )
    exact_items = F.array_sort(F.collect_set(F.when(F.size("spans") > 0, F.col("item"))))
    by_row = found.groupBy("row").agg(
        F.max("n_words").alias("n_words"), spans.alias("spans"), exact_items.alias("items"), F.count_distinct(F.when(F.col("near"), F.col("item"))).alias("near_items")
    )
    return keyed.select("row", "doc_id").join(by_row, "row").select(
        "doc_id",
        "n_words",
        covered.alias("n_hit"),
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        (F.size("items") > 0).alias("contaminated"),
        "near_items",
        "spans",
    )
