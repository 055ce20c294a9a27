"""Fast use of a tokenizer: each distinct word is encoded once by a process, and looked up from then on."""

from __future__ import annotations

import re
from array import array
from itertools import chain
from typing import ClassVar

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from rankstats.llm.words import BETWEEN_SPACES, SAME_CASE, SPACES, find_words, hash_found

#: Distinct words between white space that a process remembers, and parts of such words.
CACHED_WORDS = 1_500_000
CACHED_PARTS = 600_000
#: Letters that have one lower-case form and never combine with a neighbour, then ASCII marks. The apostrophe isn't
#: among the marks, as it can belong to a word.
WORD_AND_MARKS = re.compile(r"([A-Za-zÀ-ÖØ-öø-ÿ]+)([!-&(-/:-@\[-`{-~]*)")
PLAIN_LETTERS = "abcdefghijklmnopqrstuvwxyz" + "".join(chr(c) for c in range(0xDF, 0x100) if c != 0xF7)
PLAIN_WORD = re.compile(f"[{PLAIN_LETTERS}]+")
#: Words on which a tokenizer is tried before it is trusted to treat others alike.
PROBES = ["a", "the", "internationalisation", "qzxjk", "aaaaaaaaaa", "größenverhältnis", "déjà", *PLAIN_LETTERS]
MARKS = [",", ".", "),", "--", "?!", ":", ";", "...", '"', "]", "/"]


def read_tokenizer(path: str) -> str:
    """The text of a tokenizer file, for tasks that can't see the file."""
    with open(path, encoding="utf-8") as file:
        return file.read()


class TokenCache:
    """Ids of texts by any tokenizer.

    With most tokenizers that drop white space, a text's ids are those of its words in a row, and most words occur
    again and again. With some the ids of a word are also those of its letters, in lower case, and then those of
    its marks. Each of this is tried on a few words first; where it doesn't hold, words or texts are encoded whole.
    The cache is emptied when it is full.
    """

    kept: ClassVar[dict[int, TokenCache]] = {}

    @classmethod
    def of(cls, spec: str) -> TokenCache:
        """The process's cache for a tokenizer, which later tasks find filled."""
        name = hash(spec)
        if name not in cls.kept:
            cls.kept = {name: cls(spec)}
        return cls.kept[name]

    def __init__(self, spec: str):
        self.tokenizer = Tokenizer.from_str(spec)
        encoded = self.raw(PROBES)
        spaced = "".join(word + " \t\n \r"[i % 5] for i, word in enumerate(PROBES))
        self.by_word = self.raw([spaced, " " + spaced]) == [list(chain.from_iterable(encoded))] * 2
        upper = [w.upper() for w in PROBES if w.upper().lower() == w and len(w.upper()) == len(w)]
        self.folds = self.raw(upper) == self.raw([w.lower() for w in upper])
        pairs = [(w, m) for w in PROBES[:7] for m in MARKS]
        self.in_parts = self.raw([w + m for w, m in pairs]) == [a + b for a, b in zip(*map(self.raw, zip(*pairs, strict=True)), strict=True)]
        # The rules for cutting a text only spell such words in the vocabulary's letters, if these words are any
        # guide. Then the vocabulary's part is enough for them, which takes a third of the time.
        cutter = self.tokenizer.pre_tokenizer
        self.spelling = {ord(c): next((piece for piece, _ in cutter.pre_tokenize_str(c)), c) if cutter else c for c in PLAIN_LETTERS}
        self.plain = [self.vocabulary_ids(w) for w in PROBES] == encoded
        self.values = BETWEEN_SPACES if self.folds else SAME_CASE
        self.parts: dict[str, bytes] = {"": b""}
        self.empty()

    def vocabulary_ids(self, word: str) -> list[int]:
        return [token.id for token in self.tokenizer.model.tokenize(word.translate(self.spelling))]

    def raw(self, texts: list[str]) -> list[list[int]]:
        return [x.ids for x in self.tokenizer.encode_batch_fast(list(texts), add_special_tokens=False)]

    def empty(self) -> None:
        # Hashes of the known words in order, the number of each, and where the ids of each number lie.
        self.hashes, self.numbers = np.empty(0, np.uint64), np.empty(0, np.int64)
        self.flat, self.ends = np.zeros(1 << 16, np.uint32), np.zeros(1, np.int64)

    def part_ids(self, parts: list[str]) -> list[bytes]:
        """The ids of each part of a word."""
        if len(self.parts) > CACHED_PARTS:
            self.parts = {"": b""}
        new = [w for w in dict.fromkeys(parts) if w not in self.parts]
        if self.plain:
            self.parts.update((w, array("I", self.vocabulary_ids(w)).tobytes()) for w in new if PLAIN_WORD.fullmatch(w))
            new = [w for w in new if w not in self.parts]
        self.parts.update((w, array("I", ids).tobytes()) for w, ids in zip(new, self.raw(new), strict=True))
        return list(map(self.parts.__getitem__, parts))

    def learn(self, hashes: np.ndarray, words: list[str]) -> None:
        """Remember the ids of ``words``, whose ``hashes`` are in order."""
        if self.in_parts:
            cut = [(m[1].lower() if self.folds else m[1], m[2]) if (m := WORD_AND_MARKS.fullmatch(w)) else (w, "") for w in words]
            found = self.part_ids(list(chain.from_iterable(cut)))
            ids = [a + b for a, b in zip(found[::2], found[1::2], strict=True)]
        else:
            ids = self.part_ids(words)
        known, begin = len(self.ends) - 1, int(self.ends[-1])
        ends = begin + np.cumsum(np.fromiter(map(len, ids), np.int64, len(ids)) // 4)
        while ends[-1] > len(self.flat):
            self.flat = np.concatenate([self.flat, np.zeros_like(self.flat)])
        self.flat[begin : ends[-1]] = np.frombuffer(b"".join(ids), np.uint32)
        self.ends = np.concatenate([self.ends, ends])
        places = np.searchsorted(self.hashes, hashes)
        self.hashes = np.insert(self.hashes, places, hashes)
        self.numbers = np.insert(self.numbers, places, np.arange(known, known + len(ids)))

    def encode(self, texts: pa.Array) -> list[np.ndarray]:
        """The ids of each text, without special tokens; none for a null."""
        if not self.by_word:
            return [np.array(ids, np.uint32) for ids in self.raw([t or "" for t in texts.to_pylist()])]
        if len(self.hashes) > CACHED_WORDS:
            self.empty()
        data, starts, per_text = find_words(texts, self.values)
        wanted, firsts, owners = np.unique(hash_found(data, starts, self.values), return_index=True, return_inverse=True)
        places = np.searchsorted(self.hashes, wanted)
        known = np.append(self.hashes, np.uint64(0))[places] == wanted
        new = np.flatnonzero(~known | (places == len(self.hashes)))
        if len(new):
            stops = np.append(starts, len(data))[firsts[new] + 1]
            raw = data.tobytes()
            spans = zip(starts[firsts[new]].tolist(), stops.tolist(), strict=True)
            self.learn(wanted[new], [raw[a:b].rstrip(SPACES).decode() for a, b in spans])
            places = np.searchsorted(self.hashes, wanted)
        return np.split(*self.gather(self.numbers[places][owners] if len(wanted) else owners, per_text))

    def gather(self, words: np.ndarray, per_text: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The ids of numbered words in a row, and where each text but the first begins among them."""
        ends = self.ends[words + 1]
        lengths = ends - self.ends[words]
        upto = np.cumsum(np.append(0, lengths))
        # Within a word places rise by one; at its start they jump to where its ids lie.
        ids = self.flat[np.arange(upto[-1]) + np.repeat(ends - upto[1:], lengths)]
        return ids, upto[np.cumsum(per_text)[:-1]]
