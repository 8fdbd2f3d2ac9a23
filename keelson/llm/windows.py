"""Packing a stream of documents into token windows that stay open for a while.

Every partition keeps a fixed number of part-filled windows.  A document goes into
the window it fits best; when it fits nowhere, its first tokens fill up the fullest
window, which leaves, and the rest is placed anew.  So only whole windows leave, few
documents are cut, and memory holds the open windows only.  The windows left open at
the end of each partition are merged group by group until one group is left; its last
tokens make sequences whose lengths are powers of two, which training does not pad.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keelson.llm.flat import text_slices
from keelson.llm.scratch import stored
from keelson.llm.tokens import word_encoder

CAPACITY = 2048
OPEN_WINDOWS = 32
#: Partitions whose open windows are merged by one task.
MERGED = 64

PIECE = ["doc_id", "start", "ids", "doc_tokens"]
SCHEMA = "lot long, sequence_id long, offset long, doc_id long, start long, ids binary, doc_tokens long, full boolean"


class OpenWindows:
    """At most ``keep`` part-filled windows of ``capacity`` tokens, and those that are full.

    A piece is (document id, tokens before it in its document, its tokens as 32-bit
    integers, tokens of the document).
    """

    def __init__(self, capacity: int = CAPACITY, keep: int = OPEN_WINDOWS):
        self.capacity, self.keep = capacity, keep
        self.room: list[int] = []
        self.windows: list[list[tuple]] = []
        self.full: list[list[tuple]] = []

    def _put(self, at: int, piece: tuple) -> None:
        self.windows[at].append(piece)
        self.room[at] -= len(piece[2]) // 4
        if not self.room[at]:
            self.full.append(self.windows.pop(at))
            self.room.pop(at)

    def add(self, piece: tuple) -> None:
        """Place a piece whole where it fits best, or cut it to fill the fullest window."""
        while piece:
            doc_id, start, ids, total = piece
            size = len(ids) // 4
            fits = [r for r in self.room if r >= size]
            if fits:
                return self._put(self.room.index(min(fits)), piece)
            if len(self.room) < self.keep:
                self.room.append(self.capacity)
                self.windows.append([])
                at = len(self.room) - 1
            else:
                at = self.room.index(min(self.room))
            head = min(self.room[at], size)
            self._put(at, (doc_id, start, ids[:4 * head], total))
            piece = (doc_id, start + head, ids[4 * head:], total) if head < size else None

    def close(self) -> None:
        """Turn what is left into whole windows and windows whose lengths are powers of two."""
        rest = [piece for window in self.windows for piece in window]
        left = sum(self.capacity - r for r in self.room)
        self.room, self.windows = [], []
        sizes = [self.capacity] * (left // self.capacity) + [1 << k for k in range(self.capacity.bit_length(), -1, -1) if left % self.capacity >> k & 1]
        for size in sizes:
            window = []
            while size:
                doc_id, start, ids, total = rest.pop(0)
                head = min(size, len(ids) // 4)
                window.append((doc_id, start, ids[:4 * head], total))
                if 4 * head < len(ids):
                    rest.insert(0, (doc_id, start + head, ids[4 * head:], total))
                size -= head
            self.full.append(window)

    def rows(self, first_id: int, windows: list[list[tuple]]) -> dict[str, list]:
        """The windows as columns, with sequence ids from ``first_id`` on."""
        columns: dict[str, list] = {c: [] for c in ("sequence_id", "offset", *PIECE)}
        for k, window in enumerate(windows):
            sizes = [len(p[2]) // 4 for p in window]
            columns["sequence_id"] += [first_id + k] * len(window)
            columns["offset"] += np.cumsum([0, *sizes[:-1]]).tolist()
            for name, values in zip(PIECE, zip(*window)):
                columns[name] += values
        return columns


def _filled(tokenizer: str, end_id: int, capacity: int, keep: int):
    """Encode and pack the documents of one partition as they arrive."""
    end = np.array([end_id], dtype="<u4").tobytes()
    kinds = [pa.int64()] * 5 + [pa.binary(), pa.int64(), pa.bool_()]
    names = ["lot", "sequence_id", "offset", *PIECE, "full"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own, lot, leaving = word_encoder(tokenizer), TaskContext.get().partitionId(), 0
        packer = OpenWindows(capacity, keep)

        def batch_of(windows: list[list[tuple]], full: bool) -> pa.RecordBatch:
            columns = packer.rows((lot << 32) + leaving, windows)
            n = len(columns["doc_id"])
            columns |= {"lot": [lot] * n, "full": [full] * n}
            return pa.RecordBatch.from_arrays([pa.array(columns[c], k) for c, k in zip(names, kinds)], names)

        for batch in batches:
            for part in text_slices(batch):
                ids = own.encode([t or "" for t in part.column("text").to_pylist()])
                for doc_id, tokens in zip(part.column("doc_id").to_pylist(), ids):
                    packer.add((doc_id, 0, tokens + end, len(tokens) // 4 + 1))
                yield batch_of(packer.full, True)
                leaving += len(packer.full)
                packer.full = []
        yield batch_of(packer.windows, False)

    return run


def _merged(capacity: int, keep: int, level: int, last: bool):
    """Pack the open windows of one group of partitions together."""

    def run(key: tuple[int], frame: pd.DataFrame) -> pd.DataFrame:
        packer = OpenWindows(capacity, keep)
        for piece in frame.sort_values(["lot", "sequence_id", "offset"])[PIECE].itertuples(index=False, name=None):
            packer.add(piece)
        if last:
            packer.close()
        first_id = (level << 56) + (key[0] << 32)
        parts = []
        for windows, full, start in ((packer.full, True, first_id), (packer.windows, False, first_id + len(packer.full))):
            parts.append(pd.DataFrame(packer.rows(start, windows)).assign(lot=key[0], full=full))
        return pd.concat(parts) if packer.windows else parts[0]

    return run


def pack_online(docs: DataFrame, tokenizer: str, end_id: int = 1, capacity: int = CAPACITY, keep: int = OPEN_WINDOWS) -> DataFrame:
    """Token sequences of ``docs`` (``doc_id, text``): one row per piece of a document.

    Columns ``doc_id, start, length, ids, doc_tokens, sequence_id, offset``; ``ids`` holds
    the piece's tokens as little-endian unsigned 32-bit integers, and every document
    ends with ``end_id``.  ``capacity`` has to be a power of two.  All sequences are full
    but the last few, whose lengths are powers of two.  A null text is empty and
    packs its end id only; repeated rows are packed as often as they occur; an empty table
    gives no rows; other columns are ignored.
    """
    state = stored(docs.select("doc_id", "text").mapInArrow(_filled(tokenizer, end_id, capacity, keep), SCHEMA), "windows")
    rounds, level = [state.where("full")], 0
    lots = (state.agg(F.max("lot")).first()[0] or 0) + 1
    while lots:
        lots, level = -(-lots // MERGED), level + 1
        group = F.floor(F.col("lot") / MERGED)
        merging = state.where("not full").groupBy(group).applyInPandas(_merged(capacity, keep, level, lots == 1), SCHEMA)
        state = stored(merging, "windows")
        rounds.append(state.where("full"))
        lots = 0 if lots == 1 else lots
    packed = rounds[0]
    for more in rounds[1:]:
        packed = packed.union(more)
    length = (F.octet_length("ids") / 4).cast("long")
    return packed.select("doc_id", "start", length.alias("length"), "ids", "doc_tokens", "sequence_id", "offset")
