"""Corpus operators against brute force, round trips and held-out labels, on small invented texts."""

from __future__ import annotations

import gzip
import hashlib
import itertools
import os
import random
import re

import numpy as np
import pytest
from pyarrow import fs
from pyspark.sql import Row
from pyspark.sql import functions as F

from pricewise.llm import jaccard_join, packing, personal_data, suffix_dedup, warc
from pricewise.llm.jaccard_join import jaccard_components
from pricewise.llm.line_rules import judge_documents
from pricewise.llm.phrase_index import find_test_passages
from pricewise.llm.quality_model import score_quality
from pricewise.llm.token_store import PerfectHash, find, read_ids, write_store
from pricewise.llm.tokens import Encoder
from pricewise.llm.toxicity_model import drop_toxic, score_toxicity
from pricewise.session import run_folder

WORDS = "river stone cloud market engine violet harbour winter copper signal meadow lantern orbit thunder velvet".split()


def _text(seed: int, words: int) -> str:
    draw = random.Random(seed)
    return " ".join(draw.choice(WORDS) + str(draw.randrange(40)) for _ in range(words))


def _frame(spark, texts):
    """Documents with extra columns whose names the operators use themselves."""
    rows = [(i, t, "en", "host", 0, 1) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, row int, spans int").repartition(3)


@pytest.fixture(scope="module")
def odd_texts():
    base = _text(1, 300)
    near = base.replace(base.split()[150], "changed")
    return [None, "", " \n\t", "one", "one", "two words", base, base, near, _text(2, 60), _text(2, 60) + " more", "é" * 70, "a" * 200, "a" * 120, _text(3, 20_000)]


def _empty(spark):
    return _frame(spark, ["x"]).limit(0)


@pytest.mark.parametrize("frequent", [jaccard_join._FREQUENT, 0])
def test_components_match_all_pairs(spark, odd_texts, monkeypatch, frequent):
    monkeypatch.setattr(jaccard_join, "_FREQUENT", frequent)
    texts = odd_texts + [" ".join(_text(1, 300).split()[k:]) for k in range(1, 40, 3)]
    sets = []
    for t in texts:
        w = (t or "").lower().split()
        sets.append({tuple(w[i : i + 5]) for i in range(max(len(w) - 4, 1 if w else 0))})
    parent = list(range(len(texts)))
    for a, b in itertools.combinations(range(len(texts)), 2):
        if sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
            old, new = sorted((parent[a], parent[b]), reverse=True)
            parent = [new if p == old else p for p in parent]
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in jaccard_components(_frame(spark, texts)).collect()}
    assert got == {i: (len(s), parent[i]) for i, s in enumerate(sets)}
    assert jaccard_components(_empty(spark)).count() == 0


def test_suffix_array_and_removed_repeats(spark, odd_texts):
    draw = np.random.default_rng(5)
    for letters in (1, 2, 5):
        s = np.append(draw.integers(2, 2 + letters, 700), 0).astype(np.uint8)
        assert suffix_dedup.suffix_array(s, 700).tolist() == sorted(range(701), key=lambda i: s.tobytes()[i:])
    seen, expected = set(), {}
    for i, t in enumerate(odd_texts):
        raw = (t or "").encode()
        windows = [raw[p : p + 50] for p in range(len(raw) - 49)]
        gone = {q for p, w in enumerate(windows) if w in seen for q in range(p, p + 50)}
        seen.update(windows)
        expected[i] = bytes(b for p, b in enumerate(raw) if p not in gone)
    got = {r.doc_id: bytes(r.kept) for r in suffix_dedup.remove_repeats(_frame(spark, odd_texts)).collect()}
    assert got == expected
    assert suffix_dedup.remove_repeats(_empty(spark)).count() == 0


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_words_encode_like_whole_texts(name):
    """Texts of made-up odd pieces: spaces, marks, letters that change when normalised."""
    draw = random.Random(3)
    pieces = [" ", "  ", "\n", "\t", "a", "É", "\u0958", "e\u0301", "\u0301", "'s", "x.", "%%", "7", "ß", "İ", "Σ", "中", "\u00a0", "</w>", "Ġ", "<|endoftext|>", "😀", "word"]
    texts = ["".join(draw.choices(pieces, k=draw.randint(0, 30))) for _ in range(5000)]
    encoder = Encoder(os.path.join(os.environ["TOKENIZER_DIR"], name), remembered=3000)
    for i in range(0, len(texts), 250):
        part = texts[i : i + 250]
        whole = encoder.tokenizer.encode_batch(part, add_special_tokens=False)
        assert encoder.encode(part) == [np.array(x.ids, "<u4").tobytes() for x in whole]


def test_token_store_round_trip(spark, odd_texts):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    texts = odd_texts + ["two  spaces\n next", "it's here,  now!! 3.5", " leading and trailing "]
    folder = run_folder(spark, "store")
    write_store(_frame(spark, texts), folder, path, end_id=2)
    keys = spark.range(len(texts) + 50).selectExpr("id as doc_id", "0L as copy")
    assert find(spark, folder, keys).count() == len(texts)
    got = {r.doc_id: r for r in read_ids(spark, folder, keys).collect()}
    start = 0
    for i, t in enumerate(texts):
        ids = [*Tokenizer.from_file(path).encode(t or "", add_special_tokens=False).ids, 2] if len(t or "") < 5000 else np.frombuffer(got[i].ids, "<u4").tolist()
        assert np.frombuffer(got[i].ids, "<u4").tolist() == ids and got[i].start == start
        start += len(ids)
    empty = run_folder(spark, "store")
    write_store(_empty(spark), empty, path, end_id=2)
    assert read_ids(spark, empty, keys).count() == 0


def test_perfect_hash_is_minimal():
    keys = np.random.default_rng(1).integers(0, 2**63, 5000, dtype=np.uint64)
    assert sorted(PerfectHash.build(keys).find(keys)) == list(range(5000))


def test_packing_covers_every_id_once(spark, odd_texts):
    pieces = packing.pack_documents(_frame(spark, odd_texts), os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), end_id=1).collect()
    for part, place in (("doc_id", "start"), ("sequence_id", "offset")):
        for _, group in itertools.groupby(sorted(pieces, key=lambda p: (p[part], p[place])), key=lambda p: p[part]):
            at = 0
            for p in group:
                assert p[place] == at and p.length == len(p.ids)
                at += p.length
            assert part == "doc_id" and at == p.doc_tokens or part == "sequence_id" and at <= 2048


def test_window_cuts_are_the_cheapest():
    draw = random.Random(4)
    for _ in range(30):
        places = np.array(sorted({0, *itertools.accumulate(draw.randrange(1, 9) for _ in range(12))}))
        costs = np.array([draw.randrange(3) for _ in places], float)
        best = [0.0] + [np.inf] * (len(places) - 1)
        price = lambda size: 0 if size >= 4 and size & (size - 1) == 0 else 16 - size
        for j in range(1, len(places)):
            best[j] = costs[j] + min(best[i] + price(places[j] - places[i]) for i in range(j) if places[j] - places[i] <= 16)
        cuts = packing.window_cuts(places, costs, 16, 4)
        total = sum(price(b - a) for a, b in zip(cuts, cuts[1:])) + sum(costs[np.searchsorted(places, cuts[1:])])
        assert total == best[-1]


def test_archives_read_alike_in_any_split(spark):
    # Made-up pages: repeated, empty and null payloads, and bytes that look like the start of a member.
    pages = [(1, "http://a/", "<p>x</p>"), (2, None, "<p>x</p>"), (3, "http://b/\n", None), (4, "http://c/", ""), (5, "http://d/", "\x1f\x08" * 99), (6, "u", _text(9, 9000))]
    folder = run_folder(spark, "archives")
    archives = warc.write_archives(spark.createDataFrame(pages, "page_id long, url string, html string").coalesce(1), folder)
    row = archives.where("size > 0").first()
    store, path = warc.storage(f"{folder}/archives")
    with store.open_input_file(f"{path}/{row.path}") as file:
        assert isinstance(store, fs.FileSystem)
        whole = list(warc.records_in(file, 0, row.size))
        for step in (1, 7, 100, 1000):
            assert [r for at in range(0, row.size, step) for r in warc.records_in(file, at, at + step)] == whole
    got = {r.page_id: r for r in warc.read_archives(spark, folder, archives, split_bytes=500).collect()}
    assert {i: (r.record_type, r.refers_to) for i, r in got.items()} == {1: ("revisit", 2), 2: ("response", None), 3: ("revisit", 4), 4: ("response", None), 5: ("response", None), 6: ("response", None)}
    assert bytes(got[6].payload).decode() == pages[5][2]


def test_archives_of_other_writers_are_read_by_many_tasks(spark):
    folder = run_folder(spark, "foreign-archives")
    # Made-up records as other tools write them.
    page = b"HTTP/1.1 200 OK\r\nServer: x\r\n\r\n<p>hello</p>"
    records = [
        b"WARC/1.0\r\nWARC-Type: warcinfo\r\nWARC-Record-ID: <urn:uuid:1>\r\nContent-Length: 5\r\n\r\na: b\n",
        b"WARC/1.0\r\nWARC-Type: request\r\nContent-Length: none\r\n\r\nGET / HTTP/1.1",
        b"WARC/1.0\r\nwarc-type:response\r\nWARC-Record-ID: <urn:uuid:3>\r\nContent-Length: %d\r\n\r\n%s" % (len(page), page),
    ] * 40
    data = b"".join(gzip.compress(r + b"\r\n\r\n") for r in records)
    store, path = warc.storage(f"{folder}/archives")
    store.create_dir(path, recursive=True)
    with store.open_output_stream(f"{path}/other.warc.gz", compression=None) as out:
        out.write(data)
    archives = spark.createDataFrame([("other.warc.gz", len(data))], "path string, size long")
    got = warc.read_archives(spark, folder, archives, split_bytes=1000)
    rows = got.withColumn("task", F.spark_partition_id()).collect()
    assert len(rows) == 40 and len({r.task for r in rows}) > 3
    assert {(r.page_id, r.record_id, r.payload_bytes, bytes(r.payload)) for r in rows} == {(None, "<urn:uuid:3>", 12, b"<p>hello</p>")}


def test_models_separate_unseen_texts(spark):
    # Invented texts: bad ones are full of marks, toxic ones hold an invented insult.
    bad = lambda i: i % 3 == 0
    texts = [_text(i, 80).replace(" ", "## ") if bad(i) else _text(i, 80) + (" zorgface" if i % 2 else "") for i in range(400)]
    docs = _frame(spark, [*texts, None, ""])
    labels = spark.createDataFrame([(i, int(not bad(i)), int("zorgface" in texts[i])) for i in range(300)], "doc_id long, quality int, toxic int")
    quality = {r.doc_id: r.score for r in score_quality(docs, labels).collect()}
    toxic = {r.doc_id: r.score for r in score_toxicity(docs, labels).collect()}
    assert len(quality) == len(toxic) == 402 and toxic[400] == toxic[401] and quality[400] == quality[401]
    assert np.mean([(quality[i] >= 0.5) != bad(i) for i in range(300, 400)]) > 0.97
    assert np.mean([(toxic[i] >= 0.3) == ("zorgface" in texts[i]) for i in range(300, 400)]) > 0.97
    assert drop_toxic(docs, labels).columns == docs.columns
    assert score_quality(docs, labels.limit(0)).count() == score_toxicity(docs, labels.limit(0)).count() == 402


def test_lines_of_many_documents_do_not_count(spark):
    footer = " ".join(["subscribe"] + [f"footer{k}" for k in range(70)])
    texts = [f"{footer}\n{_text(i, 5)}" for i in range(8)] + [_text(99, 70)] * 9 + [None, ""]
    got = {r.doc_id: r for r in judge_documents(_frame(spark, texts)).collect()}
    assert [got[i].kept for i in range(19)] == [False] * 8 + [True] * 9 + [False] * 2
    assert got[0].n_boilerplate_words == 71 and got[18].n_words == 0


def test_passages_match_brute_force(spark, odd_texts):
    words = lambda t: re.findall("[^\x00-\x2f\x3a-\x60\x7b-\x7f]+", (t or "").lower())
    items = [" ".join(_text(1, 300).split()[20:45]), "two words", None, "", _text(77, 30)]
    benchmark = spark.createDataFrame(list(enumerate(items)), "item_id long, text string")
    for per_pass in (2, 100):
        for r in find_test_passages(_frame(spark, odd_texts), benchmark, items_per_pass=per_pass).collect():
            doc, hit, names = words(odd_texts[r.doc_id]), set(), set()
            for i, item in enumerate(map(words, items)):
                for at in range(max(len(item) - 9, 1 if item else 0)):
                    w = item[at : at + 10]
                    for p in range(len(doc) - len(w) + 1):
                        if doc[p : p + len(w)] == w:
                            hit |= set(range(p, p + len(w)))
                            names.add(str(i))
            assert (r.n_words, r.n_hit, r.n_items) == (len(doc), len(hit), len(names))
            assert r.items_sha256 == hashlib.sha256(",".join(sorted(names)).encode()).hexdigest()


def test_personal_data_is_found_and_masked(spark):
    # Invented contact details; the card number is a well-known test number.
    text = "é mail bo.b@ex-ample.co.uk, call +1 (555) 010-9999 or 10.0.0.255 not 10.0.0.256; card 4111 1111 1111 1111 not 4111 1111 1111 1112"
    docs = _frame(spark, [text, None, "", "1 " * 20_000, "a" * 50_000, "7" * 50_000])
    found = personal_data.find_personal_data(docs).withColumn("written", personal_data.written_spans("base"))
    spans = {r.doc_id: r.written for r in found.collect()}
    values = [(s.split(":")[0], text[int(s.split(":")[1]) : int(s.split(":")[2])]) for s in spans[0].split(",")]
    assert values == [("email", "bo.b@ex-ample.co.uk"), ("phone", "+1 (555) 010-9999"), ("ip", "10.0.0.255"), ("card", "4111 1111 1111 1111")]
    assert all(spans[i] == "" for i in range(1, 6))
    clean = {r.doc_id: r.text for r in personal_data.redact(docs).collect()}
    assert clean[0].startswith("é mail [EMAIL], call [PHONE] or [IP] not") and clean[1] is None and clean[4] == "a" * 50_000


def test_personal_data_outside_the_rules_is_masked(spark):
    # Invented contact details and numbers: most in the exact forms, some in looser ones, some that are nothing.
    draw = random.Random(8)
    digits = lambda n: "".join(draw.choice("0123456789") for _ in range(n))
    texts = []
    for i in range(240):
        texts.append(f"write to {draw.choice(WORDS)}{i}@{draw.choice(WORDS)}.example.com or call +1 ({digits(3)}) {digits(3)}-{digits(4)} soon")
        texts.append(f"part {digits(3)}-{digits(4)} of lot x{digits(11)} came on 2024-03-{10 + i % 20} 10 from {digits(17)}")
    loose = ["call 1 (555) 010-9999 soon", "write to violet (at) harbour (dot) com soon"]
    clean = {r.doc_id: r.text for r in personal_data.redact(_frame(spark, texts + loose)).collect()}
    assert [clean[480], clean[481]] == ["call [PHONE] soon", "write to [EMAIL] soon"]
    assert all(clean[i] == texts[i] for i in range(1, 480, 2) if "[CARD]" not in clean[i])


def test_frequent_right_spans_do_not_lower_the_threshold():
    levels = [Row(level=95, right=9900.0, n=9900), Row(level=40, right=10.0, n=60), Row(level=5, right=0.0, n=40)]
    assert personal_data._threshold(levels, 0.98) == 0.95


def test_phone_numbers_may_be_spread_out(spark):
    number = "+4" + "".join(f"    {d}" for d in "91512345")  # made up
    found = _frame(spark, [f"call {number} now"]).select(personal_data._all(F.col("text"), personal_data.RULES).alias("base")).first().base
    assert [(s.kind, s.value) for s in found] == [(personal_data.KINDS.index("phone"), number)]


def test_a_passage_of_many_documents_travels_once_per_block(spark):
    passage = _text(5, 60)
    texts = [f"{_text(100 + i, 12)} {passage} {_text(900 + i, 12)}" for i in range(200)]
    data = np.frombuffer("".join(texts).encode(), np.uint8)
    at = np.cumsum([0, *map(len, texts)])
    _, _, size, place, _ = suffix_dedup._segments(data, at, 50)
    first, which = suffix_dedup._distinct(data, place, size)
    pieces = [data[a : a + n].tobytes() for a, n in zip(place, size)]
    assert [pieces[i] for i in first] == list(dict.fromkeys(pieces)) and [pieces[i] for i in first[which]] == pieces
    seen, expected = set(), {}
    for i, t in enumerate(texts):
        windows = [t[p : p + 50] for p in range(len(t) - 49)]
        gone = {q for p, w in enumerate(windows) if w in seen for q in range(p, p + 50)}
        seen.update(windows)
        expected[i] = "".join(c for p, c in enumerate(t) if p not in gone)
    assert {r.doc_id: bytes(r.kept).decode() for r in suffix_dedup.remove_repeats(_frame(spark, texts)).collect()} == expected


@pytest.mark.parametrize("size", [200, 2000])
def test_line_limit_grows_with_the_host(spark, size):
    rare, frequent = _text(1, 60), _text(2, 60)
    first = lambda i: rare if i % 100 < 3 else frequent if i % 100 < 13 else _text(i, 60)
    got = judge_documents(_frame(spark, [f"{first(i)}\nend{i}" for i in range(size)])).collect()
    assert {r.doc_id for r in got if not r.kept} == {i for i in range(size) if 3 <= i % 100 < 13}


def test_repeats_among_rows_that_share_or_lack_an_id(spark):
    passage = _text(7, 80)
    rows = [(1, passage), (1, passage), (None, passage), (2, f"{passage} end"), (3, None)]
    got = suffix_dedup.remove_repeats(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((r.doc_id or 0, bytes(r.kept).decode(), r.n_spans) for r in got) == sorted(
        [(0, passage, 0), (1, passage, 0), (1, passage, 0), (2, " end", 1), (3, "", 0)]
    )


def test_shards_that_travel_together_find_the_same_repeats(spark, monkeypatch):
    # Texts made up for the test; tiny shards make several of them share a bundle.
    passages = [" ".join(f"w{i * j % 97}" for j in range(1, 40)) for i in range(1, 30)]
    texts = [passages[i % 29] + f" own {i} " + passages[i * 7 % 29] for i in range(60)]
    whole = {r.doc_id: bytes(r.kept) for r in suffix_dedup.remove_repeats(_frame(spark, texts)).collect()}
    monkeypatch.setattr(suffix_dedup, "SHARD_BYTES", 256)
    monkeypatch.setattr(suffix_dedup, "SHARDS_SENT", 50)
    assert {r.doc_id: bytes(r.kept) for r in suffix_dedup.remove_repeats(_frame(spark, texts)).collect()} == whole


def test_personal_data_is_learned_from_every_known_candidate(spark, monkeypatch):
    # Addresses made up for the test.
    texts = [" ".join(f"user{i}x{j}@mail.example" for j in range(300)) for i in range(70)]
    counts, keep = [], personal_data._stored

    def stored(df, name):
        table = keep(df, name)
        counts.append(table.count())
        return table

    monkeypatch.setattr(personal_data, "_stored", stored)
    personal_data.find_personal_data(_frame(spark, texts))
    assert counts[1] == 70 * 300
