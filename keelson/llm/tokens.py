"""Encoding whole texts with the tokenizers library, one distinct piece at a time.

A byte-level pre-tokenizer always starts a new piece at a single space between
two other characters.  Texts are therefore cut there, and every distinct piece is
encoded by the library once per worker; the ids of a text are the ids of its
pieces end to end, exactly as the library gives them for the whole text.

A tokenizer that drops white space encodes every word by itself, and punctuation
behind a letter or digit apart from it, so there the pieces are words without their
closing punctuation.
"""

from __future__ import annotations

import os
import re
from array import array
from functools import lru_cache

import numpy as np
from tokenizers import Tokenizer

#: Characters of remembered pieces after which a worker starts its memory anew.
MEMORY_CHARS = 4_000_000
JOINED = 64

_TOUCHING_SPACE = re.compile(r"\s\s")
_LONE_SPACE = re.compile(r"(?<=\S) (?=\S)")


class PieceEncoder:
    """Encodes texts to little-endian unsigned 32-bit ids with a byte-level tokenizer file."""

    def __init__(self, path: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        size = self.tokenizer.get_vocab_size()
        self.opens = np.array([(self.tokenizer.id_to_token(i) or "").startswith("\u0120") for i in range(size)])
        self.first: dict[str, bytes] = {}
        self.later: dict[str, bytes] = {}
        self.chars = 0

    def _ids(self, texts: list[str]) -> list[np.ndarray]:
        return [np.array(e.ids, dtype="<u4") for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def _learn(self, heads: list[str], pieces: list[str]) -> None:
        """Remember the ids of pieces that open a text and of pieces that follow a space."""
        self.chars += sum(map(len, heads)) + sum(map(len, pieces))
        self.first.update((p, ids.tobytes()) for p, ids in zip(heads, self._ids(heads)))
        odd = [p for p in pieces if " " in p]
        self.later.update((p, ids.tobytes()) for p, ids in zip(odd, self._ids([" " + p for p in odd])))
        plain = [p for p in pieces if " " not in p]
        # Several pieces go in one call; only the first token of each begins with a space.
        groups = [plain[i:i + JOINED] for i in range(0, len(plain), JOINED)]
        for group, ids in zip(groups, self._ids([" " + " ".join(g) for g in groups])):
            cuts = (np.flatnonzero(self.opens[ids]) * 4).tolist()
            raw = ids.tobytes()
            self.later.update((p, raw[a:b]) for p, a, b in zip(group, cuts, [*cuts[1:], len(raw)], strict=True))

    def encode(self, texts: list[str]) -> list[bytes]:
        """Ids of every text as bytes; an empty text has none."""
        if self.chars > MEMORY_CHARS:
            self.first, self.later, self.chars = {}, {}, 0
        cut = [
            _LONE_SPACE.split(t) if _TOUCHING_SPACE.search(t) or t[:1].isspace() or t[-1:].isspace() else t.split(" ")
            for t in texts
        ]
        heads = [pieces.pop(0) for pieces in cut]
        self._learn(list(set(heads).difference(self.first)), list(set().union(*cut).difference(self.later)))
        ids = self.later.__getitem__
        return [self.first[head] + b"".join(map(ids, pieces)) for head, pieces in zip(heads, cut)]


@lru_cache(maxsize=2)
def piece_encoder(path: str) -> PieceEncoder:
    """The worker's encoder for a tokenizer file; its memory outlives a task."""
    return PieceEncoder(path)


#: Punctuation that a word tokenizer splits from the letter or digit before it.
_CLOSING = ".,;:!?\")]}%$&#*"
# Information separators: str.split() treats them as white space, the tokenizer does not.
_SEPARATORS = re.compile("[\x1c-\x1f]")


class WordEncoder:
    """Encodes texts to little-endian unsigned 32-bit ids with a tokenizer that folds case and drops white space."""

    def __init__(self, path: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.words: dict[str, bytes] = {}
        self.parts: dict[str, bytes] = {}
        self.chars = 0

    def _learn(self, words: list[str]) -> None:
        # Lists of plain strings throughout: hundreds of thousands of tuples would keep the garbage collector busy.
        stems = [w.rstrip(_CLOSING) for w in words]
        # The capital dotted I ends in a mark when folded, which is no letter.
        stems = [s if s[-1:].lower().isalnum() else w for s, w in zip(stems, words)]
        tails = [w[len(s):] for s, w in zip(stems, words)]
        stems = [s.lower() if s.isascii() else s for s in stems]
        new = list(set(stems).union(tails).difference(self.parts))
        encoded = self.tokenizer.encode_batch_fast(new, add_special_tokens=False)
        self.parts.update(zip(new, [array("I", e.ids).tobytes() for e in encoded]))
        ids = self.parts.__getitem__
        self.words.update(zip(words, [a + b for a, b in zip(map(ids, stems), map(ids, tails))]))
        self.chars += sum(map(len, words))

    def encode(self, texts: list[str]) -> list[bytes]:
        """Ids of every text as bytes; an empty text has none."""
        if self.chars > MEMORY_CHARS:
            self.words, self.parts, self.chars = {}, {}, 0
        cut = [t.split(" ") if _SEPARATORS.search(t) else t.split() for t in texts]
        self._learn(list(set().union(*cut).difference(self.words)))
        return [b"".join(map(self.words.__getitem__, words)) for words in cut]


@lru_cache(maxsize=2)
def word_encoder(path: str) -> WordEncoder:
    """The worker's encoder for a tokenizer file; its memory outlives a task."""
    return WordEncoder(path)
