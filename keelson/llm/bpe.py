"""Byte-pair encoding and decoding in batched numpy merge rounds.

The symbols of many distinct words lie in one flat array.  Each round looks up all
neighbouring pairs in the sorted table of merges by binary search, and every word
merges its lowest-ranked pair, until no word has a pair left.  Words a worker has
seen before are remembered.

The reader takes tokenizer files whose words end in a suffix, that fold case and
drop white space, as described by ``word_pieces``.
"""

from __future__ import annotations

import hashlib
import json
import unicodedata
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame

from keelson.llm.flat import text_slices

MEMORY_CHARS = 4_000_000

_PIECE = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d|\p{L}+|\p{N}|[^\s\p{L}\p{N}]+")
# Information separators: str.split() treats them as white space, the tokenizer does not.
_SEPARATORS = "\x1c\x1d\x1e\x1f"
_WHITE = regex.compile(r"[\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]+")


def byte_characters() -> list[str]:
    """The printable character that stands for each byte in byte-level vocabularies."""
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = iter(range(256, 512))
    return [chr(b) if b in printable else chr(next(others)) for b in range(256)]


class BpeCodec:
    """Encodes texts to ids and ids back to text with a vocabulary and its merges."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as file:
            content = json.load(file)
        model = content["model"]
        vocabulary, suffix = model["vocab"], model["end_of_word_suffix"] or ""
        self.special = {t["content"]: t["id"] for t in content["added_tokens"]}
        self.split_special = regex.compile("(" + "|".join(map(regex.escape, self.special)) + ")")
        characters = byte_characters()
        self.inner = np.array([vocabulary[c] for c in characters], dtype=np.int64)
        self.last = np.array([vocabulary[c + suffix] for c in characters], dtype=np.int64)
        pairs = [(vocabulary[a] << 32 | vocabulary[b], vocabulary[a + b]) for a, b in model["merges"]]
        keys = np.array([k for k, _ in pairs], dtype=np.int64)
        self.ranks = np.argsort(keys, kind="stable")
        self.keys, self.merged = keys[self.ranks], np.array([m for _, m in pairs], dtype=np.int64)[self.ranks]
        names = {i: t for t, i in vocabulary.items()} | {i: t for t, i in self.special.items()}
        self.names = [names.get(i, "").encode() for i in range(max(names) + 1)]
        self.known: dict[str, bytes] = {}
        self.chars = 0

    def merge_words(self, words: list[bytes]) -> list[np.ndarray]:
        """Ids of every word (its UTF-8 bytes, none empty)."""
        sizes = np.array([len(w) for w in words])
        data = np.frombuffer(b"".join(words), dtype=np.uint8)
        symbols, ends = self.inner[data], np.cumsum(sizes) - 1
        symbols[ends] = self.last[data[ends]]
        owner = np.repeat(np.arange(len(words)), sizes)
        done: list[tuple[np.ndarray, np.ndarray]] = []
        none = len(self.keys)
        while len(symbols):
            pairs = symbols[:-1] << 32 | symbols[1:]
            at = np.minimum(np.searchsorted(self.keys, pairs), none - 1)
            known = (self.keys[at] == pairs) & (owner[:-1] == owner[1:])
            rank = np.append(np.where(known, self.ranks[at], none), none)
            first = np.flatnonzero(np.diff(owner, prepend=-1))
            lowest = np.repeat(np.minimum.reduceat(rank, first), np.diff(np.append(first, len(owner))))
            open_words = lowest < none
            done.append((owner[~open_words], symbols[~open_words]))
            chosen = (rank == lowest) & open_words
            # In a run like "aaa" chosen pairs overlap: every other one merges, from the left.
            places = np.flatnonzero(chosen)
            run = np.flatnonzero(np.diff(places, prepend=-2) != 1)
            step = np.arange(len(places)) - np.repeat(run, np.diff(np.append(run, len(places))))
            places = places[step % 2 == 0]
            symbols = symbols.copy()
            symbols[places] = self.merged[at[places]]
            open_words[places + 1] = False
            symbols, owner = symbols[open_words], owner[open_words]
        owner, symbols = (np.concatenate(x) for x in zip(*done))
        symbols = symbols[np.argsort(owner, kind="stable")]
        return np.split(symbols, np.cumsum(np.bincount(owner, minlength=len(words)))[:-1])

    def word_pieces(self, word: str) -> list[str]:
        """The pieces of a word without white space, composed and folded to lower case."""
        # Letter by letter, a capital sigma becomes the same small one everywhere.
        return _PIECE.findall(unicodedata.normalize("NFC", word).replace("Σ", "σ").lower())

    def _learn(self, words: list[str]) -> None:
        parts = [[p for s in self.split_special.split(w) for p in ([s] if s in self.special else self.word_pieces(s))] for w in words]
        pieces = list({p for own in parts for p in own if p not in self.special})
        ids = dict(zip(pieces, (x.astype("<u4").tobytes() for x in self.merge_words([p.encode() for p in pieces])))) if pieces else {}
        ids |= {t: np.array([i], dtype="<u4").tobytes() for t, i in self.special.items()}
        self.known.update((w, b"".join(map(ids.__getitem__, own))) for w, own in zip(words, parts))
        self.chars += sum(map(len, words))

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        """Ids of every whole text."""
        if self.chars > MEMORY_CHARS:
            self.known, self.chars = {}, 0
        cut = [_WHITE.split(t) if any(c in t for c in _SEPARATORS) else t.split() for t in texts]
        self._learn(list(set().union(*cut).difference(self.known)))
        return [np.frombuffer(b"".join(map(self.known.__getitem__, words)), dtype="<u4") for words in cut]

    def decode(self, ids: np.ndarray) -> bytes:
        """The tokens' names with a space between them, in UTF-8."""
        return b" ".join(map(self.names.__getitem__, ids.tolist()))


@lru_cache(maxsize=2)
def codec(path: str) -> BpeCodec:
    """The worker's codec for a tokenizer file."""
    return BpeCodec(path)


def encoding_digests(docs: DataFrame, tokenizer: str) -> DataFrame:
    """``doc_id, n_tokens, ids_sha256, decoded_sha256`` of every whole text (null: empty)."""

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = codec(tokenizer)
        for batch in batches:
            for part in text_slices(batch):
                ids = own.encode([t or "" for t in part.column("text").to_pylist()])
                yield pa.RecordBatch.from_arrays(
                    [
                        part.column("doc_id"), pa.array([len(x) for x in ids], pa.int64()),
                        pa.array([hashlib.sha256(x.tobytes()).hexdigest() for x in ids], pa.string()),
                        pa.array([hashlib.sha256(own.decode(x)).hexdigest() for x in ids], pa.string()),
                    ],
                    ["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"],
                )

    return docs.select("doc_id", "text").mapInArrow(digest, "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string")
