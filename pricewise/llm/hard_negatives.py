"""Hard negatives: the rows of other labels that score just below an anchor's positives.

All rows are laid along a Hilbert curve, label by label, and stored as Parquet
row groups ("blocks") of rows that lie close together.  A zone map holds the
smallest and largest value of every dimension in each block.  From these, the
sum of the best and of the worst products bounds the score of any row of a
block with an anchor, so an anchor opens only blocks that can hold a row of
its search windows, the most promising first.

Tasks share out the anchors and read blocks from the shared folder one at a
time.  What a task holds depends on the size of a block and on the number of
anchors in a group, never on the size of the table.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.dataset as ds
import pyarrow.parquet as pq
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pricewise.llm.files import attempt_name, storage

BLOCK_ROWS = 4096
GROUP_ANCHORS = 128
ZONES_AT_ONCE = 4096
# The curve runs through the dimensions with the widest spread, in 16 levels each.
CURVE_AXES = 15
CURVE_BITS = 4
# Products of whole numbers below this size add up without error.
_LARGEST = 1 << 20

_ROWS = "vec_id long, label int, vector binary"
_RESULT = "anchor_id long, positive_id long, rank int, negative_id long, positive_score long, negative_score long"


def curve_places(levels: np.ndarray, bits: int) -> np.ndarray:
    """Places of grid points (a row each, ``bits`` bits per axis) along a Hilbert curve.

    Neighbouring places are neighbouring points.
    """
    x = levels.T.astype(np.int64)
    for bit in range(bits - 1, 0, -1):
        low = (1 << bit) - 1
        for axis in x:
            turned = (axis >> bit & 1).astype(bool)
            swap = np.where(turned, 0, (x[0] ^ axis) & low)
            x[0] ^= np.where(turned, low, swap)
            axis ^= swap
    x = np.bitwise_xor.accumulate(x, axis=0)
    flips = np.zeros(x.shape[1], np.int64)
    for bit in range(bits - 1, 0, -1):
        flips ^= np.where(x[-1] >> bit & 1, (1 << bit) - 1, 0)
    x ^= flips
    place = np.zeros(x.shape[1], np.int64)
    for bit in range(bits - 1, -1, -1):
        for axis in x:
            place = place << 1 | axis >> bit & 1
    return place


def _matrix(column: pa.Array, width: int) -> np.ndarray:
    """Binary vectors as rows of whole numbers."""
    return np.frombuffer(b"".join(column.to_pylist()), np.int32).reshape(-1, width)


def _binary(matrix: np.ndarray) -> pa.Array:
    return pa.array([row.tobytes() for row in matrix.astype(np.int32)], pa.binary())


def whole_vectors(rows: DataFrame, scale: int, width: int) -> DataFrame:
    """``vec_id, label, vector`` with each component times ``scale``, rounded down, as 32-bit whole numbers."""

    def convert(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes = pc.fill_null(pc.list_value_length(batch.column(2)), 0).to_numpy()
            values = np.zeros((len(sizes), width))
            values[np.arange(width) < sizes[:, None]] = batch.column(2).flatten().cast(pa.float64()).to_numpy(zero_copy_only=False)
            with np.errstate(invalid="ignore", over="ignore"):
                values = np.floor(scale * values)
                good = (np.abs(values) < _LARGEST).all(axis=1) & batch.column(2).is_valid().to_numpy(zero_copy_only=False)
            kept = batch.filter(pa.array(good))
            yield pa.RecordBatch.from_arrays([kept.column(0), kept.column(1), _binary(values[good])], ["vec_id", "label", "vector"])

    named = rows.select(F.col("vec_id").cast("long"), F.col("label").cast("int"), "embedding")
    return named.where("vec_id IS NOT NULL AND label IS NOT NULL").mapInArrow(convert, _ROWS)


def _widest(vectors: DataFrame, width: int) -> list[tuple[int, float, float]]:
    """The dimensions with the largest spread, with their means and deviations."""

    def sums(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        n, total, squares = 0, np.zeros(width), np.zeros(width)
        for batch in batches:
            x = _matrix(batch.column(0), width).astype(np.float64)
            n, total, squares = n + len(x), total + x.sum(0), squares + (x * x).sum(0)
        yield pa.RecordBatch.from_pydict({"axis": np.arange(width, dtype=np.int32), "n": np.full(width, n), "total": total, "squares": squares})

    parts = vectors.select("vector").mapInArrow(sums, "axis int, n long, total double, squares double")
    mean = F.sum("total") / F.sum("n")
    spread = F.sqrt(F.greatest(F.sum("squares") / F.sum("n") - mean * mean, F.lit(0.0)))
    found = parts.groupBy("axis").agg(mean.alias("mean"), spread.alias("spread"))
    return [(r[0], r[1], r[2] or 1.0) for r in found.orderBy(F.desc("spread"), "axis").limit(CURVE_AXES).collect()]


def _on_curve(vectors: DataFrame, width: int) -> DataFrame:
    """``vectors`` with their ``place`` along the curve."""
    axes, mean, spread = (np.array(x) for x in zip(*_widest(vectors, width)))

    def place(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = (_matrix(batch.column(2), width)[:, axes] - mean) / spread
            top = (1 << CURVE_BITS) - 1
            levels = np.clip(np.floor(x * (top + 1) / 4 + (top + 1) / 2), 0, top)
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(curve_places(levels.astype(np.int64), CURVE_BITS))], [*batch.schema.names, "place"])

    return vectors.mapInArrow(place, _ROWS + ", place long")


def _write_blocks(placed: DataFrame, folder: str, width: int) -> None:
    """Store the rows in ``folder``/blocks and the zone map, a row per block, in ``folder``/zones."""

    def write(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        filesystem, root = storage(f"{folder}/blocks")
        filesystem.create_dir(root, recursive=True)
        name, writer, zones = attempt_name(".parquet"), None, []
        waiting: list[pa.RecordBatch] = []

        def put() -> None:
            nonlocal writer, waiting
            # Within a block rows go by id, which decides between equal scores.
            block = pa.Table.from_batches(waiting).select(["vec_id", "label", "vector"]).sort_by("vec_id")
            writer = writer or pq.ParquetWriter(f"{root}/{name}", block.schema, filesystem=filesystem)
            writer.write_table(block, row_group_size=block.num_rows)
            x = _matrix(block["vector"], width)
            zones.append((name, len(zones), block["label"][0].as_py(), x.min(0).tobytes(), x.max(0).tobytes()))
            waiting = []

        held, label = 0, None
        for batch in batches:
            labels = batch.column(1).to_numpy()
            cuts = [0, *(np.flatnonzero(np.diff(labels)) + 1).tolist(), len(labels)]
            for a, b in zip(cuts, cuts[1:]):
                while a < b:
                    if waiting and (held == BLOCK_ROWS or labels[a] != label):
                        put()
                        held = 0
                    size = min(b - a, BLOCK_ROWS - held)
                    waiting.append(batch.slice(a, size))
                    held, label, a = held + size, labels[a], a + size
        if waiting:
            put()
        if writer:
            writer.close()
            yield pa.RecordBatch.from_pydict(dict(zip(["file", "part", "label", "low", "high"], map(list, zip(*zones)))), pa.schema([("file", pa.string()), ("part", pa.int32()), ("label", pa.int32()), ("low", pa.binary()), ("high", pa.binary())]))

    order = ["label", "place", "vec_id"]
    ranged = placed.repartitionByRange(*order).sortWithinPartitions(*order)
    ranged.mapInArrow(write, "file string, part int, label int, low binary, high binary").write.parquet(f"{folder}/zones")


class _Search:
    """The best rows of each window of some anchors, found block by block.

    ``high`` and ``low`` have a row per anchor and a column per window; a
    window takes the ``keep`` highest scores between its two limits.
    """

    def __init__(self, ids: np.ndarray, vectors: np.ndarray, high: np.ndarray, low: np.ndarray, keep: int):
        self.ids, self.vectors, self.high, self.low, self.keep = ids, vectors, high, low, keep
        self.scores = np.full((*high.shape, keep), -np.inf)
        self.found = np.full((*high.shape, keep), np.iinfo(np.int64).max)

    def run(self, folder: str, width: int, allowed) -> None:
        """Search all blocks whose label ``allowed`` admits for an anchor (a matrix of anchors and zones)."""
        filesystem, root = storage(folder)
        above, below = np.maximum(self.vectors, 0), np.minimum(self.vectors, 0)
        for zones in ds.dataset(f"{root}/zones", filesystem=filesystem, format="parquet").to_batches(batch_size=ZONES_AT_ONCE):
            if not zones.num_rows:
                continue
            name = zones.schema.get_field_index
            least, most = _matrix(zones.column(name("low")), width).T, _matrix(zones.column(name("high")), width).T
            upper, lower = above @ most + below @ least, above @ least + below @ most
            upper[~allowed(zones.column(name("label")).to_numpy())] = -np.inf
            files, parts = zones.column(name("file")).to_pylist(), zones.column(name("part")).to_pylist()
            for z in np.argsort(-upper.max(axis=0)).tolist():
                # An equal score may still win by its id.
                reached = np.maximum(self.low, self.scores[:, :, -1])
                open_for = ((upper[:, z, None] >= reached) & (lower[:, z, None] <= self.high) & (upper[:, z, None] > -np.inf)).any(axis=1)
                if open_for.any():
                    with pq.ParquetFile(filesystem.open_input_file(f"{root}/blocks/{files[z]}")) as file:
                        block = file.read_row_group(parts[z], columns=["vec_id", "vector"])
                    self._take(np.flatnonzero(open_for), block["vec_id"].to_numpy(), _matrix(block["vector"], width))

    def _take(self, rows: np.ndarray, ids: np.ndarray, vectors: np.ndarray) -> None:
        scores = self.vectors[rows] @ vectors.T.astype(np.float64)
        scores[self.ids[rows, None] == ids] = -np.inf
        order = np.argsort(-scores, axis=1, kind="stable")
        scores = np.take_along_axis(scores, order, 1)
        for w in range(self.high.shape[1]):
            at = (scores > self.high[rows, w, None]).sum(axis=1)[:, None] + np.arange(self.keep)
            inside = at < len(ids)
            at = np.minimum(at, len(ids) - 1)
            new = np.take_along_axis(scores, at, 1)
            new = np.where(inside & (new >= self.low[rows, w, None]), new, -np.inf)
            both = np.concatenate([self.scores[rows, w], new], axis=1)
            both_ids = np.concatenate([self.found[rows, w], ids[np.take_along_axis(order, at, 1)]], axis=1)
            best = np.lexsort((both_ids, -both), axis=1)[:, : self.keep]
            self.scores[rows, w], self.found[rows, w] = np.take_along_axis(both, best, 1), np.take_along_axis(both_ids, best, 1)


def mine_hard_negatives(
    rows: DataFrame,
    folder: str,
    anchor: Column,
    positives: int = 5,
    negatives: int = 3,
    low_percent: int = 50,
    high_percent: int = 95,
    scale: int = 256,
) -> DataFrame:
    """Negatives of every anchor and positive: ``anchor_id, positive_id, rank, negative_id, positive_score, negative_score``.

    ``rows`` has ``vec_id``, ``label`` and ``embedding``; ``anchor`` tells
    from ``vec_id`` and ``label`` which rows are anchors.  Scores are inner
    products of the components times ``scale``, rounded down.  An anchor's
    positives are the ``positives`` best rows of its label, its negatives the
    ``negatives`` best rows of other labels that score between the two
    percentages of the positive's score.  Equal scores go by the smaller id.

    Rows with a null in any column, a null or non-finite component or one of
    2**20 / ``scale`` and more take no part.  Shorter vectors end in zeros.
    Rows that share an id are rows of their own, but an anchor never meets its
    own id.  Blocks are written to ``folder``, which all executors share.
    """
    spark = rows.sparkSession
    width = rows.agg(F.max(F.size("embedding"))).first()[0]
    vectors = whole_vectors(rows, scale, max(width or 0, 1)).checkpoint()
    width, n_anchors = max(width or 0, 1), vectors.where(anchor).count()
    if not n_anchors:
        return spark.createDataFrame([], _RESULT)
    placed = _on_curve(vectors, width)
    _write_blocks(placed, folder, width)

    def search(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, GROUP_ANCHORS):
                group = batch.slice(start, GROUP_ANCHORS)
                ids, labels, x = group.column(0).to_numpy(), group.column(1).to_numpy(), _matrix(group.column(2), width).astype(np.float64)
                top = np.full((len(ids), 1), np.inf)
                near = _Search(ids, x, top, -top, positives)
                near.run(folder, width, lambda other: labels[:, None] == other)
                score = near.scores[:, 0]
                real = score > -np.inf
                whole = np.where(real, score, 0).astype(np.int64)
                high = np.where(real, whole * high_percent // 100, -np.inf)
                low = np.where(real, -(-whole * low_percent // 100), np.inf)
                hard = _Search(ids, x, high, low, negatives)
                hard.run(folder, width, lambda other: labels[:, None] != other)
                a, p, r = np.nonzero(hard.scores > -np.inf)
                out = [ids[a], near.found[a, 0, p], (r + 1).astype(np.int32), hard.found[a, p, r], whole[a, p], hard.scores[a, p, r].astype(np.int64)]
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in out], [c.split(" ")[0] for c in _RESULT.split(", ")])

    tasks = -(-n_anchors // GROUP_ANCHORS)
    shared_out = placed.where(anchor).repartitionByRange(tasks, "label", "place", "vec_id")
    return shared_out.select("vec_id", "label", "vector").mapInArrow(search, _RESULT)
