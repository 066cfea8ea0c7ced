"""Spelling variants against a comparison of all pairs of words that the test makes up."""

from __future__ import annotations

import random

from pricewise.llm.spelling_variants import spelling_variants, word_counts


def _near(a: str, b: str) -> bool:
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    short, long = sorted((a, b), key=len)
    return len(long) == len(short) + 1 and any(long[:i] + long[i + 1 :] == short for i in range(len(long)))


def _plain(counts: dict[str, int]) -> set[tuple]:
    near = {w: [v for v in counts if _near(w, v)] for w in counts}
    form = {}
    for w, others in near.items():
        best = min(others, key=lambda v: (-counts[v], v), default=None)
        form[w] = best if best and counts[best] >= 5 * counts[w] else None

    def root(w):
        return root(form[w]) if form[w] else w

    return {(w, form[w], root(w), counts[w], len(near[w]), counts.get(form[w])) for w in counts}


def test_equals_comparison_of_all_pairs(spark):
    draw = random.Random(3)
    # Few letters, so that many words are near each other and letters repeat.
    words = {"".join(draw.choice("abé") for _ in range(draw.randint(1, 6))) for _ in range(250)}
    counts = {w: draw.choice([1, 2, 5, 10, 25, 50, 250, 1250, 6250]) for w in sorted(words)}
    got = spelling_variants(spark.createDataFrame(list(counts.items()), "word string, n long"))
    assert {tuple(r) for r in got.collect()} == _plain(counts)


def test_counts_and_empty_tables(spark):
    words = spark.createDataFrame([("harbour", 1)] * 5 + [("harbor", 2)] * 4 + [("dock", 3)] * 9 + [(None, 4)] * 9, "word string, n int")
    counted = word_counts(words)
    assert [tuple(r) for r in counted.collect()] == [("harbour", 5)]
    assert [tuple(r) for r in spelling_variants(counted).collect()] == [("harbour", None, "harbour", 5, 0, None)]
    assert spelling_variants(counted.limit(0)).collect() == []
