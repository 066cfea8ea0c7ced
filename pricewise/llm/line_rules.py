"""Quality rules on words and lines, with line frequencies counted across a host's documents."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricewise.llm import texts
from pricewise.llm.jaccard_join import _stored

SYMBOLS = np.isin(np.arange(256), np.frombuffer(b"#*$%&|<>", np.uint8))
_NEWLINE = 0x0A
_HASH_BITS = 52


def _per_row(flags: np.ndarray, at: np.ndarray) -> np.ndarray:
    return np.diff(np.append(0, np.cumsum(flags, dtype=np.int64))[at])


def _packed(row: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Row (12 bits) and hash (52 bits) in one sortable value."""
    return (row.astype(np.uint64) << np.uint64(_HASH_BITS)) | (hashes >> np.uint64(64 - _HASH_BITS))


def _measure(batch: pa.RecordBatch, data: np.ndarray, at: np.ndarray) -> pa.RecordBatch:
    n = batch.num_rows
    starts, ends, first = texts.word_spans(data, at, texts.WHITE_SPACE)
    words = np.diff(first)
    row = np.repeat(np.arange(n), words)

    # Words inside three-word windows that the text has more than once.
    hashes, owner = texts.shingle_hashes(texts.span_hashes(data, starts, ends), first, 3)
    _, which, times = np.unique(_packed(owner, hashes), return_inverse=True, return_counts=True)
    rank = np.arange(len(owner)) - np.searchsorted(owner, owner)
    repeated = (first[owner] + rank)[times[which] > 1]
    covered = np.zeros(len(starts) + 3, bool)
    for k in range(3):
        covered[repeated + k] = True

    # Lines that hold a word: bounds in bytes and in words.
    cut = np.flatnonzero(data == _NEWLINE)
    line_starts = np.unique(np.concatenate([at[:-1], cut + 1]))
    line_starts = line_starts[line_starts < len(data)]
    line_ends = np.append(line_starts[1:], len(data))
    line_ends = line_ends - (data[line_ends - 1] == _NEWLINE) if len(data) else line_ends
    word_from, word_to = np.searchsorted(starts, line_starts), np.searchsorted(starts, line_ends)
    worded = word_to > word_from
    line_starts, line_ends, word_from, word_to = (x[worded] for x in (line_starts, line_ends, word_from, word_to))
    line_row = row[word_from] if len(word_from) else np.zeros(0, np.int64)
    exact = np.unique(_packed(line_row, texts.span_hashes(data, line_starts, line_ends)))
    distinct = np.bincount((exact >> np.uint64(_HASH_BITS)).astype(np.int64), minlength=n)

    # A normalised line is its lower-cased words; spacing does not count.
    folded = texts.span_hashes(texts.LOWER[data], starts, ends)
    up, down = texts._powers(1 << max(16, int(len(starts)).bit_length()))
    total = np.append(np.uint64(0), np.cumsum(folded * up[: len(folded)]))
    lines = texts.mixed((total[word_to] - total[word_from]) * down[word_from]).view(np.int64)
    bounds = np.searchsorted(line_row, np.arange(n + 1))
    whole = texts.span_hashes(data, at[:-1], at[1:]).view(np.int64)
    return pa.RecordBatch.from_arrays(
        [
            batch.column(0),
            batch.column(1),
            pa.array(words),
            pa.array(_per_row(((data & 0xC0) != 0x80) & ~texts.WHITE_SPACE[data], at)),
            pa.array(_per_row(SYMBOLS[data], at)),
            pa.array(np.diff(bounds) - distinct),
            pa.array(_per_row(covered[: len(starts)], first)),
            pa.array(whole),
            texts.list_slices(lines, bounds),
            texts.list_slices((word_to - word_from).astype(np.int32), bounds),
        ],
        ["doc_id", "host", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "content", "lines", "line_words"],
    )


def judge_documents(
    docs: DataFrame,
    host: str = "source",
    most_documents_percent: int = 5,
    least_left_percent: int = 20,
    least_words: int = 50,
    most_repeated_percent: int = 50,
) -> DataFrame:
    """Measure every document and decide which to keep.

    A line (its lower-cased words) is boilerplate if more than
    ``most_documents_percent`` percent of the host's other texts have it too.
    The limit is the same share for hosts of any size; exact copies of a text
    count once, and texts without words do not.  A document of whose words less
    than ``least_left_percent`` percent stand in other lines is depleted and
    rejected, as is one with fewer than
    ``least_words`` words or with more than ``most_repeated_percent`` percent
    of its words in three-word runs that it repeats.

    Returns a row per input row: ``doc_id``, ``n_words``, ``word_chars``,
    ``n_symbols``, ``n_dup_lines``, ``n_repeat_words``, ``base_failed``,
    ``kept`` and ``n_boilerplate_words``.  A null text has no words.  Null
    hosts are one host.
    """

    def measure(batches):
        for block in texts.blocks(batches):
            yield _measure(*block)

    kind = docs.schema["doc_id"].dataType.simpleString()
    measured = _stored(
        docs.select("doc_id", F.coalesce(F.col(host).cast("string"), F.lit("")).alias("host"), "text").mapInArrow(
            measure,
            f"doc_id {kind}, host string, n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
            "content long, lines array<long>, line_words array<int>",
        ).withColumn("row", F.monotonically_increasing_id()),
        "document-lines",
    )
    # Many hosts or one: each has one row here.
    sizes = measured.where(F.size("lines") > 0).select("host", "content").distinct().groupBy("host").agg(F.count("*").alias("texts"))
    common = (
        measured.select("host", "content", F.explode(F.array_distinct("lines")).alias("line"))
        .distinct()
        .groupBy("host", "line")
        .count()
        .where("count > 1")
        .join(sizes, "host")
        .where(100 * (F.col("count") - 1) > most_documents_percent * (F.col("texts") - 1))
        .select("host", "line")
    )
    boilerplate = (
        measured.select("row", "host", F.explode(F.arrays_zip("lines", "line_words")).alias("l"))
        .select("row", "host", F.col("l.lines").alias("line"), F.col("l.line_words").alias("words"))
        .join(common, ["host", "line"])
        .groupBy("row")
        .agg(F.sum("words").alias("n_boilerplate_words"))
    )
    failed = (F.col("n_words") < least_words) | (100 * F.col("n_repeat_words") > most_repeated_percent * F.col("n_words"))
    depleted = 100 * (F.col("n_words") - F.col("n_boilerplate_words")) < least_left_percent * F.col("n_words")
    return (
        measured.drop("lines", "line_words", "content", "host")
        .join(boilerplate, "row", "left")
        .withColumn("n_boilerplate_words", F.coalesce("n_boilerplate_words", F.lit(0)))
        .select(
            "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
            failed.alias("base_failed"), (~failed & ~depleted).alias("kept"), "n_boilerplate_words",
        )
    )
