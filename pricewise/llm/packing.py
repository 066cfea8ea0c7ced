"""Pack token streams into training windows without reordering, by dynamic programming."""

from __future__ import annotations

import zlib
from collections import deque

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame

from pricewise.llm import texts
from pricewise.llm.tokens import encoder

# Documents are planned together up to so many text bytes; each plan's last
# window may stay short.
PLAN_BYTES = 2 << 20
SENTENCE_ENDS = (".</w>", "!</w>", "?</w>")


def window_cuts(places: np.ndarray, costs: np.ndarray, window: int, shortest_free: int) -> np.ndarray:
    """Cheapest cuts of a stream into windows: a subset of ``places`` with both ends.

    ``places`` ascend from 0 to the stream's length in steps of at most
    ``window``; cutting at ``places[i]`` costs ``costs[i]`` tokens on top of
    the padding.  A window is padded to ``window``, except one whose length is
    a power of two of at least ``shortest_free``.
    """
    exact = []
    length = shortest_free
    while length < window:
        at = np.searchsorted(places, places - length)
        exact.append(np.where((places >= length) & (places[np.minimum(at, len(places) - 1)] == places - length), at, -1))
        length *= 2
    free = np.stack(exact).max(axis=0).tolist() if exact else [-1] * len(places)
    place, cost = places.tolist(), costs.tolist()
    total, come_from = [0.0] * len(place), [0] * len(place)
    # Ends of the previous window that may still be best, by total + place.
    queue: deque[tuple[float, int]] = deque([(0.0, 0)])
    for j in range(1, len(place)):
        here = place[j]
        while place[queue[0][1]] < here - window:
            queue.popleft()
        value, i = queue[0]
        best = value + window - here
        k = free[j]
        if k >= 0 and total[k] < best:
            best, i = total[k], k
        best += cost[j]
        total[j], come_from[j] = best, i
        value = best + here
        while queue and queue[-1][0] >= value:
            queue.pop()
        queue.append((value, j))
    cuts, j = [], len(place) - 1
    while j:
        cuts.append(place[j])
        j = come_from[j]
    return np.array([0, *reversed(cuts)])


def _candidates(ids: np.ndarray, doc_ends: np.ndarray, ends: np.ndarray, window: int, sentence: float, inside: float):
    """Places where a window may end, and what a cut there costs."""
    after = np.flatnonzero(np.isin(ids, ends)) + 1
    places = np.unique(np.concatenate([[0], after, doc_ends]))
    gaps = np.diff(places)
    long = np.flatnonzero(gaps > window)
    forced = [np.arange(places[i] + window, places[i + 1], window) for i in long]
    costs = np.full(len(places), sentence)
    costs[np.searchsorted(places, np.append(0, doc_ends))] = 0
    if forced:
        added = np.concatenate(forced)
        places, costs = np.concatenate([places, added]), np.concatenate([costs, np.full(len(added), inside)])
        order = np.argsort(places)
        places, costs = places[order], costs[order]
    return places, costs


def pack_documents(
    docs: DataFrame,
    tokenizer: str,
    end_id: int,
    window: int = 2048,
    sentence_cost: float = 4,
    inside_cost: float = 64,
    shortest_free: int = 256,
    text: str = "text",
) -> DataFrame:
    """Cut the documents' token stream into windows of at most ``window`` tokens.

    Documents keep their order by ``doc_id`` inside each input partition;
    nothing is shuffled.  Windows end at document ends, at sentence ends (each
    counts as ``sentence_cost`` padding tokens) or, where a sentence is longer
    than a window, inside it (``inside_cost``).  The choice with the least
    padding and cutting in total is taken.

    Returns a row per piece of a document: ``doc_id``, ``start`` and
    ``length`` in the document's ids, ``ids_crc32``, ``doc_tokens``,
    ``sequence_id``, ``offset`` in that sequence and the ``ids``.  Null and
    empty texts hold the end id alone.  Null and repeated doc_ids are kept as
    they are.
    """

    def pack(batches):
        with encoder(tokenizer) as encode:
            yield from windows(batches, encode)

    def windows(batches, encode):
        ends = np.array([i for t in SENTENCE_ENDS if (i := encode.tokenizer.token_to_id(t)) is not None], np.uint32)
        last = int(end_id).to_bytes(4, "little")
        sequence = TaskContext.get().partitionId() << 33
        for batch, _, _ in texts.blocks(batches, text, PLAN_BYTES, rows=1 << 20):
            coded = [x + last for x in encode.encode(batch.column(1).to_pylist())]
            sizes = np.array([len(x) // 4 for x in coded])
            raw = b"".join(coded)
            ids = np.frombuffer(raw, "<u4")
            doc_ends = np.cumsum(sizes)
            cuts = window_cuts(*_candidates(ids, doc_ends, ends, window, sentence_cost, inside_cost), window, shortest_free)
            bounds = np.unique(np.concatenate([cuts, doc_ends]))
            starts, stops = bounds[:-1], bounds[1:]
            doc = np.searchsorted(doc_ends, starts, "right")
            at = np.searchsorted(cuts, starts, "right") - 1
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column(0).take(pa.array(doc)),
                    pa.array(starts - (doc_ends - sizes)[doc]),
                    pa.array(stops - starts),
                    pa.array([zlib.crc32(raw[4 * a : 4 * b]) for a, b in zip(starts.tolist(), stops.tolist())], pa.int64()),
                    pa.array(sizes[doc]),
                    pa.array(sequence + at),
                    pa.array(starts - cuts[at]),
                    texts.list_slices(ids.view(np.int32), bounds),
                ],
                ["doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset", "ids"],
            )
            sequence += len(cuts) - 1

    kind = docs.schema["doc_id"].dataType.simpleString()
    return (
        docs.select("doc_id", text)
        .sortWithinPartitions("doc_id", text)
        .mapInArrow(
            pack,
            f"doc_id {kind}, start long, length long, ids_crc32 long, doc_tokens long, sequence_id long, offset long, ids array<int>",
        )
    )
