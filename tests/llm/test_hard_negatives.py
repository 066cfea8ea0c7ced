"""Hard negatives against a plain search over all pairs of rows that the test makes up."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from pricewise.llm import hard_negatives
from pricewise.llm.hard_negatives import curve_places, mine_hard_negatives
from pricewise.session import run_folder

SCHEMA = "vec_id long, label int, embedding array<float>, place string"


@pytest.mark.parametrize("axes, bits", [(2, 3), (3, 2), (5, 2)])
def test_curve_goes_from_neighbour_to_neighbour(axes, bits):
    grid = np.stack(np.meshgrid(*[np.arange(1 << bits)] * axes, indexing="ij"), -1).reshape(-1, axes)
    places = curve_places(grid, bits)
    assert sorted(places) == list(range(len(grid)))
    assert (np.abs(np.diff(grid[np.argsort(places)], axis=0)).sum(1) == 1).all()


def _plain(rows, positives=5, negatives=3):
    usable = []
    for i, label, vector, _ in rows:
        if label is not None and vector is not None and all(x is not None and np.isfinite(x) for x in vector):
            x = np.floor(256 * np.array(vector, np.float32).astype(float)).astype(int)
            usable.append((i, label, np.pad(x, (0, 6 - len(x)))))
    out = []
    for a, label, x in usable:
        if a % 4:
            continue
        scored = sorted((-int(x @ y), i, other) for i, other, y in usable if i != a)
        for p, i, _ in [s for s in scored if s[2] == label][:positives]:
            fits = [s for s in scored if s[2] != label and 50 * -p <= 100 * -s[0] <= 95 * -p][:negatives]
            out += [(a, i, k, n, -p, -s) for k, (s, n, _) in enumerate(fits, 1)]
    return sorted(out)


def _rows():
    draw = np.random.default_rng(5)
    centres = draw.normal(size=(4, 6))
    rows = [(i, int(draw.integers(3)), (centres[i % 4] + draw.normal(size=6) / 3).tolist(), "x") for i in range(300)]
    rows += [(300 + i, i % 3, rows[7][2], None) for i in range(60)]  # equal vectors
    rows += [(400, None, [1.0] * 6, None), (404, 1, None, None), (408, 1, [1.0, None, 1.0, 1.0, 1.0, 1.0], None)]
    return rows + [(412, 1, [float("nan")] * 6, None), (416, 2, [0.5, 2.0], None), (420, 2, [], None)]


def test_equals_plain_search(spark, monkeypatch):
    # Small blocks, so that zone maps decide over many of them.
    monkeypatch.setattr(hard_negatives, "BLOCK_ROWS", 16)
    rows = _rows()
    df = spark.createDataFrame(rows, SCHEMA).repartition(3)
    got = mine_hard_negatives(df, run_folder(spark, "vectors"), F.col("vec_id") % 4 == 0)
    assert sorted(map(tuple, got.collect())) == _plain(rows)


def test_no_rows_and_no_anchors(spark):
    df = spark.createDataFrame(_rows(), SCHEMA)
    for few in (df.limit(0), df.where("vec_id = 1")):
        assert mine_hard_negatives(few, run_folder(spark, "vectors"), F.col("vec_id") % 4 == 0).collect() == []
