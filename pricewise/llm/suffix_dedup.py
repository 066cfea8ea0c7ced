"""Remove long byte strings that an earlier document already has, with suffix arrays per shard.

Texts are cut into overlapping segments so that equal strings of ``length``
bytes always meet in one shard: a string belongs to the smallest hash among
its short grams, and a segment holds all neighbouring strings with the same
one.  The texts are first stored in packed blocks.  Then only the deciding
hashes are shuffled, and each block learns which of its own stand in two
documents; no other segment can repeat, so no other travels.  Equal segments of
a block travel once, with a packed list of their places that is only opened
again beside the block.  Several shards travel together and are solved in
turn.  Each sorts the suffixes of its distinct segments
by induced sorting, finds where neighbours in that order have ``length`` bytes
in common, and so learns each string's earliest document.
"""

from __future__ import annotations

import hashlib
from functools import lru_cache

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricewise.llm import texts
from pricewise.session import run_folder

GRAM = 16
SHARD_BYTES = 6 << 20
SHARDS_SENT = 8  # shards that travel together, so that rows between blocks and shards stay few and large
HASHED_BYTES = 32 << 20  # text whose deciding hashes are compared in one group
PIECE_BYTES = 1 << 16  # text that is cut into segments at once, small enough for the processor's cache
_END, _GAP, _SHIFT = 0, 1, 2  # symbols below the bytes of UTF-8, which end at 0xF4


def _place(order: np.ndarray, at: np.ndarray, suffixes: np.ndarray, symbols: np.ndarray, step: int) -> None:
    """Put suffixes into their symbols' buckets in turn, moving each bucket's free place by ``step``."""
    by = np.argsort(symbols, kind="stable")
    ordered = symbols[by]
    count = np.bincount(ordered, minlength=256)
    rank = np.arange(len(by)) - np.repeat(np.cumsum(count) - count, count)
    order[at[ordered] + step * rank] = suffixes[by]
    at += step * count


def _induced(s: np.ndarray, smaller: np.ndarray, seeds: np.ndarray) -> np.ndarray:
    """Order of all suffixes, induced from the order of the leftmost-smaller ones (``seeds``)."""
    count = np.bincount(s, minlength=256)
    ends = np.cumsum(count)
    order = np.full(len(s), -1, np.int64)
    _place(order, ends - 1, seeds[::-1], s[seeds[::-1]], -1)
    seeded = np.bincount(s[seeds], minlength=256)
    heads = ends - count
    for c in np.flatnonzero(count):
        done = ends[c] - count[c]
        while True:  # larger suffixes of this bucket may bring more of the same bucket
            upto = heads[c]
            if done == upto:
                break
            before = order[done:upto] - 1
            before = before[before >= 0]
            before = before[~smaller[before]]
            done = upto
            _place(order, heads, before, s[before], 1)
        before = order[ends[c] - seeded[c] : ends[c]] - 1
        before = before[before >= 0]
        before = before[~smaller[before]]
        _place(order, heads, before, s[before], 1)
    larger_ends = heads.copy()
    tails = ends - 1
    for c in np.flatnonzero(count)[::-1]:
        done = ends[c]
        while True:
            upto = tails[c] + 1
            if done == upto:
                break
            before = order[upto:done][::-1] - 1
            before = before[before >= 0]
            before = before[smaller[before]]
            done = upto
            _place(order, tails, before, s[before], -1)
        before = order[ends[c] - count[c] : larger_ends[c]][::-1] - 1
        before = before[before >= 0]
        before = before[smaller[before]]
        _place(order, tails, before, s[before], -1)
    order[0] = len(s) - 1  # the end mark has no suffix after it that could place it
    return order


def suffix_array(s: np.ndarray, depth: int) -> np.ndarray:
    """Suffixes of ``s`` ordered by their first ``depth`` symbols at least.

    ``s`` holds bytes and ends in its only 0.  Suffixes smaller than the one
    after them, whose left neighbour is not, are the leftmost-smaller ones.
    Their substrings are sorted by a first induction and named; pairs of
    names are then ordered recursively, each step doubling the reach.
    """
    rise = np.append(np.sign(np.diff(s.astype(np.int16))), 1)
    decides = np.where(rise != 0, np.arange(len(s)), len(s) - 1)
    smaller = rise[np.minimum.accumulate(decides[::-1])[::-1]] > 0
    left = np.flatnonzero(smaller[1:] & ~smaller[:-1]) + 1
    if len(left) < 2:
        return _induced(s, smaller, left)
    order = _induced(s, smaller, left)
    number = np.full(len(s), -1, np.int64)
    number[left] = np.arange(len(left))
    ranked = number[order]
    ranked = ranked[ranked >= 0]
    stops = np.append(left[1:] + 1, len(s))
    content = texts.span_hashes(s, left, stops)[ranked]
    names = np.empty(len(left), np.int64)
    names[ranked] = np.append(0, np.cumsum(content[1:] != content[:-1])) + 1
    reach = 1
    while 2 * reach <= 2 * depth and names.max() < len(left):
        pair = names * (len(left) + 2)
        pair[:-reach] += names[reach:]
        names = np.unique(pair, return_inverse=True)[1] + 1
        reach *= 2
    return _induced(s, smaller, left[np.argsort(names, kind="stable")])


def _joined(data: np.ndarray, starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The bytes of all spans, one after another."""
    shift = np.repeat(starts - (np.cumsum(sizes) - sizes), sizes)
    return data[np.arange(len(shift)) + shift]


def _cut(data: np.ndarray, at: np.ndarray, length: int):
    windows = len(data) - length + 1
    if windows < 1:
        return (np.zeros(0, np.int64),) * 4 + (np.zeros(0, np.uint64),)
    grams = np.arange(len(data) - GRAM + 1)
    least = texts.span_hashes(data, grams, grams + GRAM)
    span, width = 1, length - GRAM + 1
    while 2 * span <= width:
        least, span = np.minimum(least[:-span], least[span:]), 2 * span
    least = np.minimum(least[:windows], least[width - span :][:windows])
    row = np.repeat(np.arange(len(at) - 1), np.diff(at))
    inside = row[:windows] == row[length - 1 :]
    fresh = np.append(True, (least[1:] != least[:-1]) | (row[1:windows] != row[: windows - 1])) & inside
    first = np.flatnonzero(fresh)
    last = np.flatnonzero(inside & np.append(fresh[1:] | ~inside[1:], True))
    return row[first], first - at[row[first]], last - first + length, first, least[first]


def _segments(data: np.ndarray, at: np.ndarray, length: int):
    """Row, start in its text, size, start in the block and deciding hash of each segment."""
    found, row = [_cut(data[:0], at[:1], length)], 0
    while row < len(at) - 1:
        end = max(row + 1, int(np.searchsorted(at, at[row] + PIECE_BYTES, "right")) - 1)
        rows, starts, sizes, places, keys = _cut(data[at[row] : at[end]], at[row : end + 1] - at[row], length)
        found.append((rows + row, starts, sizes, places + at[row], keys))
        row = end
    return tuple(map(np.concatenate, zip(*found)))


def _grouped_keys(keys: np.ndarray, groups: int):
    """A segment for each different hash, ordered by group, the groups' bounds, and each segment's number in that order."""
    _, first, which = np.unique(keys, return_index=True, return_inverse=True)
    group = (texts.mixed(keys[first]) % np.uint64(groups)).astype(np.int64)
    by = np.lexsort((first, group))
    number = np.empty(len(by), np.int64)
    number[by] = np.arange(len(by))
    return first[by], np.searchsorted(group[by], np.arange(groups + 1)), number[which]


def _in_two_documents(keys: np.ndarray, low: np.ndarray, high: np.ndarray) -> np.ndarray:
    """Whether each entry's hash stands in two documents, given its smallest and largest one per block."""
    by = np.argsort(keys, kind="stable")
    fresh = np.append(True, keys[by][1:] != keys[by][:-1])
    edge = np.flatnonzero(fresh)
    shared = np.empty(len(by), bool)
    shared[by] = (np.minimum.reduceat(low[by], edge) != np.maximum.reduceat(high[by], edge))[np.cumsum(fresh) - 1]
    return shared


def _distinct(data: np.ndarray, starts: np.ndarray, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First place of each different segment, in the order of the text, and the number of each segment among them."""
    _, first, which = np.unique(texts.span_hashes(data, starts, starts + sizes), return_index=True, return_inverse=True)
    by = np.argsort(first)
    number = np.empty(len(by), np.int64)
    number[by] = np.arange(len(by))
    return first[by], number[which]


def _repeated(data: np.ndarray, sizes: np.ndarray, low: np.ndarray, high: np.ndarray, length: int):
    """(segment, from, to, owner) of runs of strings whose earliest document, the owner, is not the segment's last.

    ``low`` and ``high`` are the smallest and largest document that has the segment.
    """
    begins = np.cumsum(sizes) - sizes
    _, first, which = np.unique(texts.span_hashes(data, begins, begins + sizes), return_index=True, return_inverse=True)
    earliest = np.full(len(first), np.iinfo(np.int64).max)
    np.minimum.at(earliest, which, low)
    own = sizes[first]
    places = np.cumsum(own + 1) - own - 1
    text = np.full(int((own + 1).sum()) + 1, _GAP, np.uint8)
    text[-1] = _END
    segment = np.repeat(np.arange(len(own)), own)
    target = np.arange(len(segment)) + segment
    text[target] = _joined(data, begins[first], own) + _SHIFT

    order = suffix_array(text, length)
    whole = np.zeros(len(text), bool)
    whole[target] = np.repeat(places + own, own) - target >= length
    order = order[whole[order]]
    # In text order: does the common prefix with the suffix sorted before reach the length?
    window = np.zeros(len(text), np.uint64)
    at = np.flatnonzero(whole)
    window[at] = texts.span_hashes(text, at, at + length)
    before = np.zeros(len(text), np.int64)
    before[order[1:]] = order[:-1]
    reaches = window == window[before]
    heads = np.flatnonzero(np.append(True, ~reaches[order[1:]]))
    owner = np.zeros(len(text), np.int64)
    owner[target] = earliest[segment]
    least = np.minimum.reduceat(owner[order], heads)
    owner[order] = np.repeat(least, np.diff(np.append(heads, len(order))))

    # Back to every segment: runs of strings with the same owner.
    strings = sizes - length + 1
    entry = np.repeat(np.arange(len(sizes)), strings)
    offset = np.arange(len(entry)) - np.repeat(np.cumsum(strings) - strings, strings)
    owners = owner[places[which[entry]] + offset]
    late = owners < high[entry]
    joined = np.append(False, (owners[1:] == owners[:-1]) & (entry[1:] == entry[:-1]))
    head = np.flatnonzero(late & ~joined)
    tail = np.flatnonzero(late & ~np.append(joined[1:], False))
    return entry[head], offset[head], offset[tail] + length, owners[head]


def _placed(docs: np.ndarray, starts: np.ndarray, numbers: np.ndarray, runs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """From and to of the runs (segment, from, to, owner) at each place of their segments in a later document."""
    low, high = np.searchsorted(runs[0], numbers), np.searchsorted(runs[0], numbers, "right")
    count = high - low
    place = np.repeat(np.arange(len(numbers)), count)
    run = np.arange(len(place)) + np.repeat(low - (np.cumsum(count) - count), count)
    late = runs[3][run] < docs[place]
    place, run = place[late], run[late]
    return starts[place] + runs[1][run], starts[place] + runs[2][run]


_compressor = lru_cache(lambda level: zstandard.ZstdCompressor(level=level))


def _pack(values: np.ndarray, level: int = 3) -> bytes:
    return _compressor(level).compress(np.ascontiguousarray(values).tobytes())


def _unpack(packed: bytes, kind) -> np.ndarray:
    return np.frombuffer(zstandard.ZstdDecompressor().decompress(packed), kind)


def _opened(docs: bytes, starts: bytes, numbers: bytes):
    numbers = _unpack(numbers, np.int32)
    return _unpack(docs, np.int64), _unpack(starts, np.int32).astype(np.int64), numbers + np.arange(len(numbers))


def _batch(rows: list[tuple], schema: pa.Schema) -> pa.RecordBatch:
    columns = list(zip(*rows)) or [()] * len(schema)
    return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, schema)], schema=schema)


def _by_key(batches) -> dict[int, list]:
    """A task's rows by their first column."""
    held: dict[int, list] = {}
    for batch in batches:
        for key, *rest in zip(*(c.to_pylist() for c in batch.columns)):
            held.setdefault(key, []).append(rest)
    return held


def _schema(**kinds: pa.DataType) -> pa.Schema:
    return pa.schema(list(kinds.items()))


def _stored_blocks(docs: DataFrame) -> DataFrame:
    """Write the texts in packed blocks of about 4 MB: ``block``, ``ids``, ``bounds`` (of each text), ``size`` and ``bytes``."""
    schema = _schema(block=pa.int64(), ids=pa.list_(pa.int64()), bounds=pa.list_(pa.int64()), size=pa.int64(), bytes=pa.binary())

    def gather(batches):
        block = TaskContext.get().partitionId() << 32
        for batch, data, at in texts.blocks(batches, limit=(4 << 20) - 1):
            yield _batch([(block, batch.column(0).to_pylist(), at.tolist(), len(data), _pack(data))], schema)
            block += 1

    path = run_folder(docs.sparkSession, "text-blocks")
    packed = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(
        gather, "block long, ids array<long>, bounds array<long>, size long, bytes binary"
    )
    packed.write.parquet(path)
    return docs.sparkSession.read.schema(packed.schema).parquet(path)


def _known_segments(ids: pa.Array, data: np.ndarray, at: np.ndarray, length: int):
    """Document, size, start in the block and deciding hash of the segments of rows that have an id."""
    row, _, size, place, key = _segments(data, at, length)
    has_id = ids.is_valid().to_numpy(zero_copy_only=False)[row]
    return ids.fill_null(0).to_numpy()[row][has_id], size[has_id], place[has_id], key[has_id]


def _blocks(batches):
    """Each stored block as its batch of one row, ids, text bytes and their bounds."""
    for batch in batches:
        for i in range(batch.num_rows):
            one = batch.slice(i, 1)
            yield one, one.column(1)[0].values, _unpack(one.column(3)[0].as_py(), np.uint8), one.column(2)[0].values.to_numpy()


def remove_repeats(docs: DataFrame, length: int = 50) -> DataFrame:
    """Remove every byte of a string of ``length`` bytes that also starts in a document with a smaller id.

    Texts are UTF-8 bytes; a null is empty; strings never cross documents and
    are judged on the input.  Repeats inside one document stay.  Rows that
    share a doc_id are one document that nothing is removed from on account
    of each other; rows without a doc_id are kept whole and remove nothing.

    Returns a row per input row: ``doc_id``, ``n_bytes``, ``n_removed``,
    ``n_spans`` (runs removed), ``kept_sha256`` and ``kept`` (the bytes left).
    """
    blocks = _stored_blocks(docs)
    total = blocks.agg(F.sum("size")).first()[0] or 0
    partitions = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    groups = max(partitions, -(-total // HASHED_BYTES))
    bundles = max(partitions, -(-4 * total // (SHARD_BYTES * SHARDS_SENT)))
    shards = max(1, -(-4 * total // (SHARD_BYTES * bundles)))  # of each bundle
    texts_of = blocks.select("block", "ids", "bounds", "bytes")

    def hashes(batches):
        schema = _schema(group=pa.int64(), block=pa.int64(), keys=pa.binary(), low=pa.binary(), more=pa.binary())
        for one, ids, data, at in _blocks(batches):
            docs, _, _, key = _known_segments(ids, data, at, length)
            first, edges, number = _grouped_keys(key, groups)
            low, high = docs[first], docs[first]
            np.minimum.at(low, number, docs)
            np.maximum.at(high, number, docs)
            # 32 bits tell a group's hashes apart well enough; equal ones only send a segment too many.
            parts = (key[first] >> np.uint64(32)).astype(np.uint32), low, high - low
            rows = [(int(k), one.column(0)[0].as_py(), *(_pack(p[edges[k] : edges[k + 1]]) for p in parts)) for k in np.flatnonzero(np.diff(edges))]
            yield _batch(rows, schema)

    def compare(batches):
        schema = _schema(block=pa.int64(), group=pa.int64(), shared=pa.binary())
        held = _by_key(batches)
        for group in list(held):
            names, *parts = zip(*held.pop(group))
            keys, low, more = ([_unpack(x, t) for x in part] for part, t in zip(parts, (np.uint32, np.int64, np.int64)))
            bounds = np.cumsum([0, *map(len, keys)])
            low = np.concatenate(low)
            shared = _in_two_documents(np.concatenate(keys), low, low + np.concatenate(more))
            yield _batch([(name, group, _pack(shared[a:b])) for name, a, b in zip(names, bounds, bounds[1:])], schema)

    shared = (
        texts_of.mapInArrow(hashes, "group long, block long, keys binary, low binary, more binary")
        .repartition(groups, "group")
        .mapInArrow(compare, "block long, group long, shared binary")
        .groupBy(F.col("block").alias("_block"))
        .agg(F.collect_list(F.struct("group", "shared")).alias("_shared"))
    )

    def send(batches):
        names = "bundle", "block", "bytes", "sizes", "shards", "docs", "starts", "numbers"
        schema = _schema(**dict(zip(names, [pa.int64(), pa.int64(), *[pa.binary()] * 6])))
        for one, ids, data, at in _blocks(batches):
            if not one.column(4)[0].is_valid:
                continue
            flags = sorted((x["group"], x["shared"]) for x in one.column(4)[0].as_py())
            docs, size, place, key = _known_segments(ids, data, at, length)
            repeats = np.concatenate([_unpack(x, bool) for _, x in flags])[_grouped_keys(key, groups)[2]]
            docs, size, place, key = docs[repeats], size[repeats], place[repeats], key[repeats]
            first, which = _distinct(data, place, size)
            bundle, shard = np.divmod((texts.mixed(key[first]) % np.uint64(bundles * shards)).astype(np.int64), shards)
            by, places = np.argsort(bundle, kind="stable"), np.argsort(bundle[which], kind="stable")
            edges, place_edges = (np.searchsorted(x, np.arange(bundles + 1)) for x in (bundle[by], bundle[which][places]))
            number = np.empty(len(by), np.int64)
            number[by] = np.arange(len(by)) - edges[bundle[by]]
            rows = []
            for k in np.flatnonzero(np.diff(edges)):
                own = by[edges[k] : edges[k + 1]]
                x, y = first[own], places[place_edges[k] : place_edges[k + 1]]
                # Numbers that mostly count up pack better as their distance from the count.
                parts = size[x].astype(np.int32), shard[own].astype(np.uint16), docs[y], place[y].astype(np.int32), (number[which[y]] - np.arange(len(y))).astype(np.int32)
                rows.append((int(k), one.column(0)[0].as_py(), _pack(_joined(data, place[x], size[x]), 6), *map(_pack, parts)))
            yield _batch(rows, schema)

    def solve(batches):
        schema = _schema(block=pa.int64(), docs=pa.binary(), starts=pa.binary(), numbers=pa.binary(), runs=pa.binary())
        held = _by_key(batches)
        for bundle in list(held):
            parts = held.pop(bundle)
            data = np.concatenate([_unpack(x[1], np.uint8) for x in parts])
            sizes = [_unpack(x[2], np.int32).astype(np.int64) for x in parts]
            shard = np.concatenate([_unpack(x[3], np.uint16) for x in parts])
            bounds = np.cumsum([0, *map(len, sizes)])
            low, high = np.full(bounds[-1], np.iinfo(np.int64).max), np.full(bounds[-1], np.iinfo(np.int64).min)
            for x, a in zip(parts, bounds):
                ids, _, numbers = _opened(*x[4:])
                np.minimum.at(low, a + numbers, ids)
                np.maximum.at(high, a + numbers, ids)
            sizes = np.concatenate(sizes)
            begins = np.cumsum(sizes) - sizes
            found = []
            for k in np.unique(shard):
                own = np.flatnonzero(shard == k)
                segment, *runs = _repeated(_joined(data, begins[own], sizes[own]), sizes[own], low[own], high[own], length)
                found.append((own[segment], *runs))
            found = [np.concatenate(x) for x in zip(*found)]
            by = np.argsort(found[0], kind="stable")
            found = [x[by] for x in found]
            cuts = np.searchsorted(found[0], bounds)
            for x, base, a, b in zip(parts, bounds, cuts, cuts[1:]):
                if a < b:
                    yield _batch([(x[0], *x[4:], _pack(np.stack([found[0][a:b] - base, *(f[a:b] for f in found[1:])])))], schema)

    runs = (
        texts_of.join(shared, F.col("block") == F.col("_block"), "left")
        .select(*texts_of.columns, "_shared")
        .mapInArrow(send, "bundle long, block long, bytes binary, sizes binary, shards binary, docs binary, starts binary, numbers binary")
        .repartition(bundles, "bundle")
        .mapInArrow(solve, "block long, docs binary, starts binary, numbers binary, runs binary")
        .groupBy(F.col("block").alias("_block"))
        .agg(F.collect_list(F.struct("docs", "starts", "numbers", "runs")).alias("_runs"))
    )

    def drop(batches):
        schema = _schema(doc_id=pa.int64(), n_bytes=pa.int64(), n_removed=pa.int64(), n_spans=pa.int64(), kept_sha256=pa.string(), kept=pa.binary())
        for one, ids, data, at in _blocks(batches):
            gone = np.zeros(len(data) + 1, np.int32)
            for part in one.column(4)[0].as_py() or ():
                spans = _placed(*_opened(part["docs"], part["starts"], part["numbers"]), _unpack(part["runs"], np.int64).reshape(4, -1))
                np.add.at(gone, spans[0], 1)
                np.add.at(gone, spans[1], -1)
            gone = np.cumsum(gone[:-1]) > 0
            rows = []
            for name, a, b in zip(ids.to_pylist(), at[:-1], at[1:]):
                removed = gone[a:b]
                kept = data[a:b][~removed].tobytes()
                count = int((removed & ~np.append(False, removed[:-1])).sum()) if len(removed) else 0
                rows.append((name, int(b - a), int(removed.sum()), count, hashlib.sha256(kept).hexdigest(), kept))
            yield _batch(rows, schema)

    kind = docs.schema["doc_id"].dataType
    return (
        texts_of.join(runs, F.col("block") == F.col("_block"), "left")
        .select(*texts_of.columns, "_runs")
        .mapInArrow(drop, "doc_id long, n_bytes long, n_removed long, n_spans long, kept_sha256 string, kept binary")
        .withColumn("doc_id", F.col("doc_id").cast(kind))
    )
