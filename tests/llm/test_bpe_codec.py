"""The codec against the tokenizers library, text by text."""

from __future__ import annotations

import os
import random

import numpy as np
import pytest
from tokenizers import Tokenizer

from pricewise.llm.bpe_codec import WordCodec, round_trips

# Odd texts, made up for the test: marks, capitals outside ASCII, added tokens, control characters, long runs.
ODD = [
    None,
    "",
    "  \n ",
    "Don't 'TIS ''s 12 É ΟΔΟΣ İstanbul Å ﬁ",
    "a <|endoftext|>b<|startoftext|>'ll <|endoftext",
    "a\x1cb \x1f c\x85d\xa0e​f\x00",
    "a" * 999 + " " + "hahaha" * 300 + " " + "\U0001f602" * 40,
]


@pytest.fixture(scope="module")
def path():
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def _texts(number: int) -> list[str]:
    draw = random.Random(11)
    alphabets = ["aao", "etaoinshr '", "".join(map(chr, [*range(0x20, 0x250), *range(0x370, 0x400)]))]
    return ["".join(draw.choice(alphabets[k % 3]) for _ in range(draw.randint(1, 60))) for k in range(number)]


def test_ids_and_texts_equal_the_library(spark, path):
    library, texts = Tokenizer.from_file(path), ODD + _texts(6000)
    rows = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, ids string")
    for row in round_trips(rows.repartition(3), path).collect():
        ids = library.encode(texts[row.doc_id] or "", add_special_tokens=False).ids
        assert np.frombuffer(row.ids, "<u4").tolist() == ids and row.n_tokens == len(ids), texts[row.doc_id]
        assert row.decoded == library.decode(ids, skip_special_tokens=False)


def test_memory_limit_changes_nothing(path):
    texts = _texts(300)
    small, large = WordCodec(path, remembered=0), WordCodec(path)
    assert [small.encode([t])[0] for t in texts] == large.encode(texts)


def test_other_vocabularies_are_refused():
    with pytest.raises(ValueError):
        WordCodec(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


def test_empty_table(spark, path):
    assert round_trips(spark.createDataFrame([], "doc_id long, text string"), path).collect() == []
