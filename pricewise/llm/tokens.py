"""Token ids of whole texts, encoding every distinct word once per worker."""

from __future__ import annotations

import gc
import json
import os
import re
from collections.abc import Iterator
from contextlib import contextmanager
from functools import lru_cache
from unicodedata import normalize

import numpy as np

# A token never reaches over a space that a visible character follows, so the
# text between two such spaces can be encoded on its own.
_SPACE_BEFORE_SPACE = re.compile(r" (?=\s|$)")
_BEFORE_WORD = re.compile(r" (?=\S)")
# str.split() takes these for white space, tokenizers don't.
_SEPARATOR = re.compile("[\x1c-\x1f]")
# Marks after a letter are tokens of their own (an apostrophe may start an ending).
_MARKS = "".join(c for c in map(chr, range(0x21, 0x7F)) if not c.isalnum() and c != "'")
_TOGETHER = 64


def _is_letter(c: str) -> bool:
    """Still a letter after normalising, which turns a few letters into a letter and a mark."""
    return c.isalpha() and (c.isascii() or normalize("NFC", c).lower().isalpha())


class Encoder:
    """Encodes texts to little-endian 32-bit ids with a ``tokenizers`` file.

    Equal to encoding each whole text without special tokens; strings of
    special tokens in a text are ordinary text.  The memory of words is
    emptied when it holds ``remembered`` of them.
    """

    def __init__(self, path: str, remembered: int = 600_000):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer, models

        self.tokenizer = Tokenizer.from_file(path)
        model = json.loads(self.tokenizer.to_str())["model"]
        if model.pop("type") == "BPE":
            # Words come here once, so the model's own memory of words only costs time.
            model["merges"] = [tuple(x) for x in model["merges"]]
            self.tokenizer.model = models.BPE(cache_capacity=0, **{k: v for k, v in model.items() if v is not None})
        self.tokenizer.encode_special_tokens = True
        self.remembered = remembered
        self.words: dict[str, bytes] = {}
        # Which tokens end a word, or else which ones start with the space before it.
        vocabulary = self.tokenizer.get_vocab()
        self.closing = any(t.endswith("</w>") for t in vocabulary)
        self.edge = np.zeros(max(vocabulary.values()) + 1, bool)
        self.edge[[i for t, i in vocabulary.items() if (t.endswith("</w>") if self.closing else t.startswith("Ġ"))]] = True

    def _plain(self, texts: list[str]) -> list[bytes]:
        found = self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        return [np.array(x.ids, "<u4").tobytes() for x in found]

    def _after_space(self, words: list[str]) -> list[bytes]:
        """Ids of each word behind a space; many words are encoded in one text, which takes half the time."""
        groups = [words[i : i + _TOGETHER] for i in range(0, len(words), _TOGETHER)]
        out: list[bytes] = []
        for group, found in zip(groups, self.tokenizer.encode_batch_fast([" " + " ".join(g) for g in groups], add_special_tokens=False)):
            ids = np.array(found.ids, "<u4")
            edges = np.flatnonzero(self.edge[ids])
            bounds = np.append(0, edges + 1) if self.closing else np.append(edges, len(ids))
            if len(edges) != len(group) or bounds[0] != 0 or bounds[-1] != len(ids):
                out += self._plain([" " + w for w in group])  # a word had several edges, or none
                continue
            raw, at = ids.tobytes(), (4 * bounds).tolist()
            out += [raw[a:b] for a, b in zip(at, at[1:])]
        return out

    def _learn(self, words: set[str]) -> None:
        """Remember the ids of words that follow a space."""
        if len(self.words) + len(words) > self.remembered:
            self.words.clear()
        plain = [w for w in words if w.isalpha()]
        whole, cut = set(), []
        for w in words.difference(plain):
            stem = w.rstrip(_MARKS)
            if stem != w and _is_letter(stem[-1:]):
                cut.append((w, stem, w[len(stem) :]))
                whole.add(stem)
            else:
                whole.add(w)
        # Where tokens mark the ends of words, only words of letters are sure to have one end.
        mixed = []
        for w in whole.difference(plain):
            if w not in self.words:
                (mixed if self.closing and not w.isalpha() else plain).append(w)
        self.words.update(zip(mixed, self._plain([" " + w for w in mixed])))
        self.words.update(zip(plain, self._after_space(plain)))
        marks = list({m for _, _, m in cut})
        ids = dict(zip(marks, self._plain(marks)))
        for w, stem, m in cut:
            self.words[w] = self.words[stem] + ids[m]

    def encode(self, texts: list[str | None]) -> list[bytes]:
        """Ids of each text; a null is an empty text."""
        if self.closing:
            # White space is no part of a token here, so a text's first word is like any other.
            plain = [b""] * len(texts)
            rest = [(t.split() if not _SEPARATOR.search(t) else _BEFORE_WORD.split(" " + t)) if t else [] for t in texts]
        else:
            parts = [(_BEFORE_WORD.split(t) if _SPACE_BEFORE_SPACE.search(t) else t.split(" ")) if t else [""] for t in texts]
            plain, rest = self._plain([p[0] for p in parts]), [p[1:] for p in parts]
        words = set().union(*rest)
        # Taking the dictionary's keys from the set would walk through all of them.
        missing = {w for w in words if w not in self.words}
        if missing:
            self._learn(missing if len(self.words) + len(missing) <= self.remembered else words)
        known = self.words.__getitem__
        return [first + b"".join(map(known, r)) for first, r in zip(plain, rest)]


@lru_cache(1)
def _loaded(path: str) -> Encoder:
    return Encoder(path)


@contextmanager
def encoder(path: str) -> Iterator[Encoder]:
    """The worker's encoder for a tokenizer file; its words are forgotten when the task is done with it."""
    found = _loaded(path)
    # Encoding makes many small objects and no cycles; looking for some takes a quarter of its time.
    collects = gc.isenabled()
    gc.disable()
    try:
        yield found
    finally:
        found.words = {}
        if collects:
            gc.enable()
