"""Links between documents whose word shingles overlap, found with adaptive prefixes.

Every document's distinct shingles are put in one global order, rare ones
first.  If two sets have a Jaccard similarity of at least ``t``, then for any
``l`` their prefixes of ``size - overlap + l`` shingles have ``l`` shingles in
common.  Each document picks its own ``l`` by estimated cost: a longer prefix
costs more postings, but lets fewer candidates through, because they must
share more of it.  Before its whole sets are compared, a pair is held to the
smaller of its two ``l``, except for the first comparisons with a pivot (below),
which need one common shingle.

Copies are never expanded into pairs.  Equal sets are one node.  Every
shingle's documents are first compared with one or two of them (pivots);
after that only documents of different components can still add a link that
matters, and only those are paired.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricewise.llm import texts
from pricewise.llm.components import connected_components
from pricewise.session import run_folder

COUNT_BITS = 22
COUNT_SLICES = 64
LONGEST_NEED = 12
_ROW_BITS = 12
_TOKEN_BITS = 64 - _ROW_BITS
# Ranked shingles start with their frequency (eighths of a power of two), so all
# that may stand in more than about 1,000 documents lie above this value.
_FREQUENT = 8 * 10 << (_TOKEN_BITS - 8)


def _sets(batches: Iterator[pa.RecordBatch], width: int, text: str = "text"):
    """Per block of rows: the batch, all distinct shingles sorted by row and the bounds of each row's."""
    for batch, data, at in texts.blocks(batches, text, rows=1 << _ROW_BITS):
        data = texts.LOWER[data]
        starts, ends, first = texts.word_spans(data, at, texts.WHITE_SPACE)
        hashes, row = texts.shingle_hashes(texts.span_hashes(data, starts, ends), first, width)
        packed = np.unique((row.astype(np.uint64) << np.uint64(_TOKEN_BITS)) | (hashes >> np.uint64(_ROW_BITS)))
        bounds = np.searchsorted(packed, np.arange(batch.num_rows, dtype=np.uint64) << np.uint64(_TOKEN_BITS))
        yield batch, packed & np.uint64(2**_TOKEN_BITS - 1), np.append(bounds, len(packed))


def shingle_frequency(docs: DataFrame, width: int) -> np.ndarray:
    """Number of documents per shingle bucket, over all documents, as eighths of a power of two.

    The table has a fixed size (4 MB).  It only orders shingles and estimates
    costs; results do not depend on how exact it is.
    """
    size = 1 << COUNT_BITS
    part = size // COUNT_SLICES

    def count(batches):
        total, waiting, held = np.zeros(size, np.int64), [], 0
        for _, tokens, _ in _sets(batches, width):
            waiting.append((tokens >> np.uint64(_TOKEN_BITS - COUNT_BITS)).astype(np.int64))
            held += len(tokens)
            if held > size:
                total += np.bincount(np.concatenate(waiting), minlength=size)
                waiting, held = [], 0
        if waiting:
            total += np.bincount(np.concatenate(waiting), minlength=size)
        if total.any():
            kind = np.uint16 if total.max() < 2**16 else np.uint32 if total.max() < 2**32 else np.int64
            yield pa.RecordBatch.from_arrays(
                [pa.array(range(COUNT_SLICES), pa.int32()), texts.binary_slices(total.astype(kind), np.arange(0, size + 1, part))],
                ["slice", "counts"],
            )

    def add(batches):
        totals: dict[int, np.ndarray] = {}
        for batch in batches:
            for at, counts in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                kind = {2: np.uint16, 4: np.uint32, 8: np.int64}[len(counts) // part]
                totals[at] = totals.get(at, 0) + np.frombuffer(counts, kind).astype(np.int64)
        for at, total in totals.items():
            level = np.round(8 * np.log2(np.maximum(total, 1))).clip(0, 255).astype(np.uint8)
            yield pa.RecordBatch.from_arrays([pa.array([at], pa.int32()), pa.array([level.tobytes()], pa.binary())], ["slice", "counts"])

    schema = "slice int, counts binary"
    merged = docs.select("text").mapInArrow(count, schema).repartition(COUNT_SLICES, "slice").mapInArrow(add, schema)
    levels = np.zeros(size, np.uint8)
    for at, level in merged.collect():
        levels[at * part : (at + 1) * part] = np.frombuffer(level, np.uint8)
    return levels


def _signatures(docs: DataFrame, width: int, percent: int) -> DataFrame:
    """Per document: set size, a 128-bit key of the set, and the prefix that its ``need`` asks for."""
    levels = docs.sparkSession.sparkContext.broadcast(shingle_frequency(docs, width))

    def sign(batches):
        for batch, tokens, bounds in _sets(batches, width):
            n = np.diff(bounds)
            level = levels.value[tokens >> np.uint64(_TOKEN_BITS - COUNT_BITS)]
            row = np.repeat(np.arange(len(n), dtype=np.uint64), n)
            keys = []
            for salt in (0x5851F42D4C957F2D, 0x14057B7EF767814F):
                total = np.append(np.uint64(0), np.cumsum(texts.mixed(tokens ^ np.uint64(salt))))
                keys.append((total[bounds[1:]] - total[bounds[:-1]]).view(np.int64))
            # Rare first; ties by the token itself, the same way in every document.
            ranked = np.sort((row << np.uint64(_TOKEN_BITS)) | (level.astype(np.uint64) << np.uint64(_TOKEN_BITS - 8)) | (tokens & np.uint64(2 ** (_TOKEN_BITS - 8) - 1)))
            ranked &= np.uint64(2**_TOKEN_BITS - 1)
            frequency = np.append(0, np.cumsum(2.0 ** ((ranked >> np.uint64(_TOKEN_BITS - 8)).astype(float) / 8)))
            overlap = -(-percent * n // 100)
            shortest = n - overlap
            best, need = np.full(len(n), np.inf), np.ones(len(n), np.int64)
            for l in range(1, LONGEST_NEED + 1):
                postings = frequency[np.minimum(bounds[:-1] + shortest + l, bounds[1:])] - frequency[bounds[:-1]]
                cost = postings * (1 + np.maximum(n, 16) / 16 / l)
                better = (cost < best) & (l <= overlap)
                best, need = np.where(better, cost, best), np.where(better, l, need)
            length = np.where(n > 0, np.minimum(shortest + need, n), 0)
            position = np.arange(len(ranked)) - np.repeat(bounds[:-1], n)
            kept = ranked[position < np.repeat(length, n)].astype(np.int64)
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column(0),
                    pa.array(n.astype(np.int64)),
                    pa.array(keys[0]),
                    pa.array(keys[1]),
                    pa.array(need.astype(np.int32)),
                    texts.list_slices(kept, np.append(0, np.cumsum(length))),
                ],
                ["doc_id", "n", "key_a", "key_b", "need", "prefix"],
            )

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(
        sign, f"doc_id {kind}, n long, key_a long, key_b long, need int, prefix array<long>"
    )


def _verified(pairs: DataFrame, docs: DataFrame, width: int, percent: int) -> DataFrame:
    """The pairs (a, b) whose whole shingle sets are similar enough."""

    def compare(batches):
        for batch in batches:
            sides = []
            for name in ("text_a", "text_b"):
                sides.append([t for _, tokens, bounds in _sets([batch], width, name) for t in np.split(tokens, bounds[1:-1])])
            shared = np.array([len(np.intersect1d(a, b, assume_unique=True)) for a, b in zip(*sides)], np.int64)
            union = np.array([len(a) + len(b) for a, b in zip(*sides)], np.int64) - shared
            close = pa.array(100 * shared >= percent * union)
            yield batch.select(["a", "b"]).filter(close)

    found = docs.where("doc_id is not null").select("doc_id", "text")
    one, other = (found.select(F.col("doc_id").alias(x), F.col("text").alias(f"text_{x}")) for x in "ab")
    kind = docs.schema["doc_id"].dataType.simpleString()
    return pairs.join(one, "a").join(other, "b").select("a", "b", "text_a", "text_b").mapInArrow(compare, f"a {kind}, b {kind}")


def _stored(df: DataFrame, name: str) -> DataFrame:
    """Write a table once and go on from the files, whose size Spark knows when it plans the next join."""
    path = run_folder(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def _may_match(x: str, y: str, percent: int):
    """Both places of a common shingle are early enough for a first match of sets of these two sizes."""
    overlap = F.ceil(percent * (F.col(f"{x}.n") + F.col(f"{y}.n")) / (100 + percent) - 1e-9)
    return (
        (F.col(f"{x}.place") <= F.col(f"{x}.n") - overlap)
        & (F.col(f"{y}.place") <= F.col(f"{y}.n") - overlap)
        & (100 * F.least(f"{x}.n", f"{y}.n") >= percent * F.greatest(f"{x}.n", f"{y}.n"))
    )


def jaccard_components(docs: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """Group documents connected by links of at least ``percent`` / 100 Jaccard similarity.

    ``docs`` has ``doc_id`` and ``text``; other columns are ignored.  Texts
    are lower-cased (A-Z) and split at ASCII white space; a text's set holds
    its distinct runs of ``width`` words, or its whole sequence if it has fewer.

    Returns a row per document: ``doc_id``, ``n_shingles`` and
    ``component_id``, the smallest doc_id that links reach.  Null, empty and
    blank texts have an empty set and stand alone.  Rows that share a doc_id
    are one node.  A row without a doc_id gets a null component and no links.
    """
    signed = _stored(_signatures(docs, width, percent), "shingle-prefixes")
    linkable = signed.where("n > 0 and doc_id is not null")
    first = linkable.groupBy("key_a", "key_b", "n").agg(F.min("doc_id").alias("node"))
    copies = _stored(linkable.select("doc_id", "key_a", "key_b", "n").join(first, ["key_a", "key_b", "n"]).select("doc_id", "node"), "shingle-copies")

    # Shingles of one document link nothing.  Only rare ones are looked at
    # together; a frequent one could fill a task.
    sets = (
        linkable.join(copies.where("doc_id = node").select("doc_id").distinct(), "doc_id", "left_semi")
        .dropDuplicates(["doc_id", "key_a", "key_b"])
        .select("doc_id", F.col("n").cast("int").alias("n"), "prefix")
    )
    placed = lambda df: df.select("doc_id", "n", F.posexplode("prefix").alias("place", "token"))
    rare = placed(sets).where(F.col("token") < _FREQUENT).withColumn("documents", F.expr("count(*) over (partition by token)"))
    frequent = placed(sets.where(F.try_element_at("prefix", F.lit(-1)) >= _FREQUENT)).where(F.col("token") >= _FREQUENT)
    postings = _stored(rare.where("documents > 1").drop("documents").unionAll(frequent), "shingle-postings")

    # Two pivots for each shingle, of the documents with the fewest rarer
    # shingles before it: those are closest to what their copies share.
    member = F.struct("doc_id", "n", "place")
    pivots = postings.groupBy("token").agg(
        *(F.min_by(member, F.struct("place", F.xxhash64("doc_id", F.lit(k)))).alias(f"p{k}") for k in range(2))
    )
    near = (
        postings.alias("x")
        .join(pivots.select("token", F.explode(F.array_distinct(F.array("p0", "p1"))).alias("y")).select("token", "y.*").alias("y"), "token")
        .where(F.col("x.doc_id") != F.col("y.doc_id"))
        .where(_may_match("x", "y", percent))
        .select(F.col("x.doc_id").alias("a"), F.col("y.doc_id").alias("b"))
        .distinct()
    )
    links = _stored(_verified(_stored(near, "pivot-pairs"), docs, width, percent), "pivot-links")
    groups = _stored(connected_components(links), "pivot-groups")

    # What is left: pairs that share a shingle but no component.  A shingle's
    # largest component is never paired with itself.
    labelled = (
        postings.join(groups.withColumnRenamed("node", "doc_id"), "doc_id", "left")
        .withColumn("component", F.coalesce("component", "doc_id"))
        .select("doc_id", "n", "place", "token", "component")
    )
    several = F.expr("min(component) over (partition by token) <> max(component) over (partition by token)")
    frequent = labelled.where(F.col("token") >= _FREQUENT)
    split = frequent.groupBy("token").agg(F.min("component").alias("low"), F.max("component").alias("high")).where("low <> high").select("token")
    grouped = _stored(
        labelled.where(F.col("token") < _FREQUENT)
        .withColumn("several", several)
        .where("several")
        .drop("several")
        .unionByName(frequent.join(split, "token")),
        "open-postings",
    )
    largest = grouped.groupBy("token", "component").count().groupBy("token").agg(F.max_by("component", F.struct("count", "component")).alias("most"))
    outside = grouped.join(largest, "token").where("component <> most")
    open_pairs = (
        outside.alias("x")
        .join(grouped.join(largest, "token").alias("y"), "token")
        .where("x.component <> y.component and (y.component = y.most or x.doc_id < y.doc_id)")
        .where(_may_match("x", "y", percent))
        .select(F.least("x.doc_id", "y.doc_id").alias("a"), F.greatest("x.doc_id", "y.doc_id").alias("b"))
        .distinct()
    )
    # Before whole sets are compared, the lengthened prefixes must share what they need.
    prefixes = linkable.select("doc_id", "need", "prefix")
    one, other = (prefixes.select(F.col("doc_id").alias(x), F.col("need").alias(f"need_{x}"), F.col("prefix").alias(f"prefix_{x}")) for x in "ab")
    open_pairs = (
        _stored(open_pairs, "open-candidates")
        .join(one, "a")
        .join(other, "b")
        .where(F.size(F.array_intersect("prefix_a", "prefix_b")) >= F.least("need_a", "need_b"))
        .select("a", "b")
        .distinct()
    )
    more = _stored(_verified(_stored(open_pairs, "open-pairs"), docs, width, percent), "open-links")

    joined = copies.where("doc_id <> node").select(F.col("doc_id").alias("a"), F.col("node").alias("b"))
    group_links = groups.select(F.col("node").alias("a"), F.col("component").alias("b"))
    final = connected_components(group_links.unionAll(more).unionAll(joined))
    return (
        signed.select("doc_id", F.col("n").alias("n_shingles"))
        .join(final.withColumnRenamed("node", "doc_id"), "doc_id", "left")
        .select("doc_id", "n_shingles", F.coalesce("component", "doc_id").alias("component_id"))
    )
