"""Byte-pair encoding by guess and check, and the way back from ids to text.

Merging pairs step by step is the slow part of byte-pair encoding.  Here a
word is first cut greedily into the longest tokens of the vocabulary.  Such a
cut equals the merged one exactly when no merge would ever reach over a border
between two of its tokens, and that depends on the two tokens alone.  All
borders of a block of new words are tested at once with numpy; only words with
a border that fails are merged step by step.

Texts are cut at white space first, which no token contains, and a task
remembers the ids of the pieces that it has seen, up to a fixed size.
"""

from __future__ import annotations

import hashlib
import json
from collections.abc import Iterator
from functools import lru_cache
from unicodedata import normalize

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame

from pricewise.llm.texts import blocks

_END = "</w>"
# White space as Unicode defines it; str.split() also cuts at the four separators below the space.
_PIECE = regex.compile(r"[^\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]+")
_NORMAL_FORM = ["NFC", "Replace", "Lowercase"]
# Bytes that a remembered piece takes besides its letters and ids.
_PIECE_BYTES = 160


def _byte_letters() -> dict[int, str]:
    """The letter that stands for each byte: printable Latin-1 as it is, all others from U+0100 on in byte order."""
    shown = [b for b in range(256) if 0x21 <= b <= 0x7E or 0xA1 <= b <= 0xFF and b != 0xAD]
    hidden = [b for b in range(256) if b not in shown]
    return {b: chr(b) for b in shown} | {b: chr(256 + k) for k, b in enumerate(hidden)}


class WordCodec:
    """Ids of texts, and texts of ids, as a ``tokenizers`` file defines them.

    The file must hold a byte-level BPE model with word ends that normalises
    to lower-case NFC, and no decoder; another kind raises a ``ValueError``.
    Strings of added tokens in a text become their ids.  The pieces that are
    remembered take about ``remembered`` bytes, or those of one call.
    """

    def __init__(self, path: str, remembered: int = 48 << 20):
        with open(path, encoding="utf-8") as file:
            spec = json.load(file)
        model, steps = spec["model"], (spec.get("normalizer") or {}).get("normalizers", [])
        if model.get("end_of_word_suffix") != _END or spec.get("decoder") or [s["type"] for s in steps] != _NORMAL_FORM:
            raise ValueError(f"{path} is no lower-case byte-pair vocabulary with word ends")
        self.words = regex.compile(spec["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"])
        self.added = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.marks = regex.compile("(" + "|".join(map(regex.escape, self.added)) + ")") if self.added else None

        vocabulary, letters = model["vocab"], _byte_letters()
        self.tokens = [""] * (1 + max([*vocabulary.values(), *self.added.values()]))
        for token, i in [*vocabulary.items(), *self.added.items()]:
            self.tokens[i] = token
        # The one-letter tokens of each byte inside a word and at its end.
        self.inside = np.array([vocabulary[letters[b]] for b in range(256)])
        self.at_end = np.array([vocabulary[letters[b] + _END] for b in range(256)])
        self._grow_tree(vocabulary)

        merges = [m.split(" ") if isinstance(m, str) else m for m in model["merges"]]
        pairs = np.array([[vocabulary[a], vocabulary[b]] for a, b in merges])
        made = np.array([vocabulary[a + b] for a, b in merges])
        if len(np.unique(made)) != len(made):
            raise ValueError(f"{path} makes a token in several ways")
        # When each token is made (-1: it is a single letter), and of which two.
        self.time, self.left, self.right = np.full((3, len(self.tokens)), -1)
        self.time[made] = np.arange(len(made))
        self.left[made], self.right[made] = pairs.T
        keys = pairs[:, 0] * len(self.tokens) + pairs[:, 1]
        self.merge_order = np.argsort(keys)
        self.merge_keys, self.made = keys[self.merge_order], made

        self.limit = remembered
        self.forget()

    def _grow_tree(self, vocabulary: dict[str, int]) -> None:
        """The tokens as a tree of their letters: sorted keys (node and letter) with the node that follows."""
        nodes: dict[int, int] = {}
        self.found = np.full(1 + sum(len(t.removesuffix(_END)) for t in vocabulary), -1)
        for token, i in vocabulary.items():
            plain, node = token.removesuffix(_END), 0
            for letter in (*plain[:-1], plain[-1] + token[len(plain) :]):
                node = nodes.setdefault(node * len(self.tokens) + vocabulary[letter], len(nodes) + 1)
            self.found[node] = i
        keys = np.fromiter(nodes.keys(), np.int64, len(nodes))
        order = np.argsort(keys)
        self.tree_keys, self.tree_nodes = keys[order], np.fromiter(nodes.values(), np.int64, len(nodes))[order]

    def guessed(self, letters: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The longest tokens from left to right, and the word of each; ``ends`` are the words' ends in ``letters``.

        All words go one letter further at a time; a word that can't starts
        its next token behind the longest one that it has passed.
        """
        word, at, end = np.arange(len(ends)), np.append(0, ends[:-1]), ends
        node, token, after = np.zeros((3, len(ends)), np.int64)
        out = []
        while len(word):
            key = node * len(self.tokens) + letters[np.minimum(at, len(letters) - 1)]
            i = np.minimum(np.searchsorted(self.tree_keys, key), len(self.tree_keys) - 1)
            on = (self.tree_keys[i] == key) & (at < end)
            node = np.where(on, self.tree_nodes[i], 0)
            at = np.where(on, at + 1, after)
            longer = on & (self.found[node] >= 0)
            token, after = np.where(longer, self.found[node], token), np.where(longer, at, after)
            out.append((word[~on], token[~on]))
            if (over := ~on & (after == end)).any():
                word, at, end, node, token, after = (x[~over] for x in (word, at, end, node, token, after))
        owner, tokens = (np.concatenate(x) for x in zip(*out)) if out else (word, token)
        order = np.argsort(owner, kind="stable")
        return tokens[order], owner[order]

    def _times(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """When each pair of tokens merges; the number of merges if it never does."""
        key = a * len(self.tokens) + b
        at = np.minimum(np.searchsorted(self.merge_keys, key), len(self.merge_keys) - 1)
        return np.where(self.merge_keys[at] == key, self.merge_order[at], len(self.made))

    def borders_hold(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """For each pair of neighbouring tokens, whether no merge reaches over their border.

        Undoes the merges of both tokens from the last one back.  In between,
        the two parts that touch the border would merge if that merge came
        before the one just undone.  Of equal merges the left one comes first.
        """
        good, rows = np.ones(len(a), bool), np.arange(len(a))
        before = np.full(len(a), len(self.made))
        while len(rows):
            crossed = self._times(a, b) < before
            good[rows[crossed]] = False
            go = ~crossed & ((self.time[a] >= 0) | (self.time[b] >= 0))
            rows, a, b = rows[go], a[go], b[go]
            undo_left = self.time[a] > self.time[b]
            before = np.where(undo_left, self.time[a], self.time[b] + 1)
            a, b = np.where(undo_left, self.right[a], a), np.where(undo_left, b, self.left[b])
        return good

    def merged(self, ids: np.ndarray, owner: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """One-letter tokens of words merged pair by pair in their order, and the word of each.

        Each round merges the earliest pair of every word wherever it stands,
        so a word takes as many rounds as it has different merges.
        """
        done = []
        while len(ids):
            first = np.flatnonzero(np.diff(owner, prepend=-1))
            time = np.full(len(ids), len(self.made))
            time[:-1] = np.where(owner[1:] == owner[:-1], self._times(ids[:-1], ids[1:]), len(self.made))
            earliest = np.repeat(np.minimum.reduceat(time, first), np.diff(first, append=len(ids)))
            over = earliest == len(self.made)
            at = np.flatnonzero((time == earliest) & ~over)
            # Of overlapping pairs (a letter three times) every second one merges.
            starts = np.diff(at, prepend=-2) != 1
            run = np.maximum.accumulate(np.where(starts, np.arange(len(at)), 0))
            at = at[(np.arange(len(at)) - run) % 2 == 0]
            ids[at] = self.made[time[at]]
            done.append((owner[over], ids[over]))
            over[at + 1] = True
            ids, owner = ids[~over], owner[~over]
        owner, ids = (np.concatenate(x) for x in zip(*done)) if done else (owner, ids)
        order = np.argsort(owner, kind="stable")
        return ids[order], owner[order]

    def encode_words(self, words: list[str]) -> list[bytes]:
        """Little-endian ids of words (none empty) as the word pattern finds them."""
        raw = [w.encode() for w in words]
        data, sizes = np.frombuffer(b"".join(raw), np.uint8), np.fromiter(map(len, raw), np.int64, len(raw))
        ends = np.cumsum(sizes)
        letters = self.inside[data]
        letters[ends - 1] = self.at_end[data[ends - 1]]

        tokens, owner = self.guessed(letters, ends)
        inside = np.flatnonzero(owner[1:] == owner[:-1])
        pairs, back = np.unique(tokens[inside] * len(self.tokens) + tokens[inside + 1], return_inverse=True)
        failed = np.zeros(len(words), bool)
        failed[owner[inside[~self.borders_hold(*np.divmod(pairs, len(self.tokens)))[back]]]] = True

        letter_owner = np.repeat(np.arange(len(words)), sizes)
        again = failed[letter_owner]
        merged, merged_owner = self.merged(letters[again], letter_owner[again])
        tokens, owner = np.append(tokens[~failed[owner]], merged), np.append(owner[~failed[owner]], merged_owner)
        order = np.argsort(owner, kind="stable")
        raw_ids = tokens[order].astype("<u4").tobytes()
        cuts = (4 * np.cumsum(np.bincount(owner, minlength=len(words)))).tolist()
        return [raw_ids[a:b] for a, b in zip([0, *cuts], cuts)]

    def _cut(self, piece: str) -> list[str | int]:
        """A piece between white space as lower-case words and ids of added tokens."""
        if self.marks and "<" in piece and self.marks.search(piece):
            parts = [p for p in self.marks.split(piece) if p]
            return [x for p in parts for x in ([self.added[p]] if p in self.added else self._cut(p))]
        # Lower case goes letter by letter: a sigma at the end is like any other.
        plain = piece.lower() if piece.isascii() else normalize("NFC", piece).replace("Σ", "σ").lower()
        return [plain] if plain.isalpha() else self.words.findall(plain)

    def _learn(self, pieces: set[str]) -> dict[str, bytes]:
        """Ids of new pieces."""
        cut = [self._cut(p) for p in pieces]
        words = list({w for ws in cut for w in ws if isinstance(w, str)})
        ids: dict[str | int, bytes] = dict(zip(words, self.encode_words(words)))
        ids |= {i: np.array([i], "<u4").tobytes() for i in self.added.values()}
        return {p: ids[ws[0]] if len(ws) == 1 else b"".join([ids[w] for w in ws]) for p, ws in zip(pieces, cut)}

    def encode(self, texts: list[str | None], plain: bool = False) -> list[bytes]:
        """Little-endian 32-bit ids of each text (null: none); ``plain`` texts hold none of U+001C to U+001F."""
        parts = [(t.split() if plain else _PIECE.findall(t)) if t else [] for t in texts]
        pieces = set().union(*parts)
        if self.size > self.limit:
            self.forget()
        new = self._learn({p for p in pieces if p not in self.known})
        self.known |= new
        self.size += sum(len(p) + len(i) + _PIECE_BYTES for p, i in new.items())
        known = self.known.__getitem__
        return [b"".join(map(known, p)) for p in parts]

    def decode(self, ids: bytes) -> str:
        """The tokens of little-endian 32-bit ids, with a space between them."""
        return " ".join(map(self.tokens.__getitem__, np.frombuffer(ids, "<u4").tolist()))

    def forget(self) -> None:
        """Free the remembered pieces."""
        self.known: dict[str, bytes] = {}
        self.size = 0


@lru_cache(1)
def _codec(path: str) -> WordCodec:
    return WordCodec(path)


def round_trips(docs: DataFrame, tokenizer: str) -> DataFrame:
    """Encode every text and decode its ids: ``doc_id, ids, decoded, n_tokens, ids_sha256, decoded_sha256``.

    ``docs`` has ``doc_id`` and ``text``; other columns are ignored.  A null
    text is an empty one, which has no ids.  Repeated rows each give a row.
    No row is moved: each task encodes the rows that it reads.
    """

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = _codec(tokenizer)
        try:
            for rows, data, _ in blocks(batches):
                plain = not ((data >= 0x1C) & (data <= 0x1F)).any()
                ids = codec.encode(rows.column(1).to_pylist(), plain)
                decoded = [codec.decode(i) for i in ids]
                columns = {
                    "doc_id": rows.column(0),
                    "ids": pa.array(ids, pa.binary()),
                    "decoded": pa.array(decoded, pa.string()),
                    "n_tokens": pa.array([len(i) // 4 for i in ids], pa.int64()),
                    "ids_sha256": pa.array([hashlib.sha256(i).hexdigest() for i in ids]),
                    "decoded_sha256": pa.array([hashlib.sha256(d.encode()).hexdigest() for d in decoded]),
                }
                yield pa.RecordBatch.from_pydict(columns)
        finally:
            codec.forget()

    key = docs.schema["doc_id"].dataType.simpleString()
    schema = f"doc_id {key}, ids binary, decoded string, n_tokens long, ids_sha256 string, decoded_sha256 string"
    return docs.select("doc_id", "text").mapInArrow(encode, schema)
