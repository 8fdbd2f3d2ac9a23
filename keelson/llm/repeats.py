"""Exact repeated passages across a corpus, by column-wise suffix sorting.

Every byte window of a given length contains one lowest-hashing core of a third of
that length, and equal windows contain it at the same place.  Consecutive windows with
one core form a stretch.  Stretches that occur whole more than once, and cores
that occur in one stretch only, are settled by counting hashes.  The texts of the
remaining distinct stretches are lined up at their cores and sorted column by
column: each round inserts one symbol per text in front of the suffixes sorted so
far, which gives the next column of their Burrows-Wheeler transform, and carries
the common prefixes along.  The columns wait in a file that is read once, from the
last to the first, so memory holds a few numbers per text only.

A core that very many distinct stretches share, such as that of a common footer,
would put them all into one task.  Their windows are told apart one by one instead,
by core, place of the core and hash of the whole window, and counted; these keys
spread over all tasks.
"""

from __future__ import annotations

import hashlib
import tempfile
from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keelson.llm.flat import RangeHash, byte_codes, flat_utf8, text_slices
from keelson.llm.scratch import stored

LENGTH = 400
#: Texts sorted together: whole core groups up to about this many.  Windows of larger groups are counted.
COLLECTION = 40_000
FILE_BLOCK = 4096


def core_bytes(length: int) -> int:
    return length // 3


def lowest_places(values: np.ndarray, width: int) -> np.ndarray:
    """Leftmost place of the lowest value in every run of ``width`` values."""
    low, place, span = values, np.arange(len(values), dtype=np.int32), 1
    while span < width:
        step = min(span, width - span)
        left = low[:-step] <= low[step:]
        place = np.where(left, place[:-step], place[step:])
        low = np.where(left, low[:-step], low[step:])
        span += step
    return place


def _stretches(length: int):
    core = core_bytes(length)
    starts_per_core = length - core + 1

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch):
                data, offsets = flat_utf8(part.column("text"))
                if len(data) < length:
                    continue
                ranges = RangeHash(byte_codes(data))
                places = lowest_places(ranges.windows(core), starts_per_core)
                owner = np.repeat(np.arange(len(part)), np.diff(offsets))[:len(places)]
                inside = np.arange(len(places)) + length <= offsets[owner + 1]
                change = np.flatnonzero(np.diff(np.where(inside, places, -1), prepend=-1))
                ends = np.append(change[1:], len(places))
                a, b = change[inside[change]], ends[inside[change]]
                if not len(a):
                    continue
                at = places[a]
                yield pa.RecordBatch.from_arrays(
                    [
                        part.column("doc").take(pa.array(owner[a])), pa.array((a - offsets[owner[a]]).astype(np.int32)),
                        pa.array((b - a).astype(np.int32)), pa.array((at - a).astype(np.int32)),
                        pa.array(ranges.ranges(at, at + core).view(np.int64)), pa.array(ranges.ranges(a, b + length - 1).view(np.int64)),
                    ],
                    ["doc", "start", "n", "lead", "core", "body"],
                )

    return run


class ColumnFile:
    """Texts written as columns in blocks of rows, to be read one column at a time."""

    def __init__(self, columns: int):
        self.columns, self.file, self.blocks = columns, tempfile.TemporaryFile(), []

    def add(self, texts: list[bytes], shifts: np.ndarray) -> None:
        block = np.zeros((self.columns, len(texts)), dtype=np.uint8)
        for k, (text, shift) in enumerate(zip(texts, shifts)):
            block[shift:shift + len(text), k] = np.frombuffer(text, dtype=np.uint8)
        self.blocks.append((self.file.tell(), len(texts)))
        self.file.write(block.tobytes())

    def column(self, c: int) -> np.ndarray:
        parts = []
        for at, rows in self.blocks:
            self.file.seek(at + c * rows)
            parts.append(np.frombuffer(self.file.read(rows), dtype=np.uint8))
        return np.concatenate(parts)


def repeated_windows(texts: list[bytes], shifts: np.ndarray, groups: np.ndarray, length: int) -> np.ndarray:
    """Whether the window of ``length`` bytes at each column start recurs in its group.

    ``shifts`` gives the column where each text begins; texts of one group are next
    to each other.  The result has a row per text and a column per window start.
    """
    sizes = np.array([len(t) for t in texts])
    stops = shifts + sizes
    columns = int(stops.max())
    file = ColumnFile(columns)
    for a in range(0, len(texts), FILE_BLOCK):
        file.add(texts[a:a + FILE_BLOCK], shifts[a:a + FILE_BLOCK])
    found = np.zeros((len(texts), max(columns - length + 1, 0)), dtype=bool)
    order, common = np.arange(len(texts)), np.zeros(len(texts) + 1, dtype=np.int32)
    for c in range(columns - 1, -1, -1):
        # The symbols in front of the sorted suffixes; 0 stands for a text that has not begun or has ended.
        symbols = np.where((c < stops) & (c >= shifts), file.column(c).astype(np.int64) + 1, 0)[order]
        keys = groups[order] * 257 + symbols
        moved = np.argsort(keys, kind="stable")
        keys = keys[moved]
        same = (keys[1:] == keys[:-1]) & (symbols[moved[1:]] > 0)
        fresh = np.zeros_like(common)
        after = np.flatnonzero(same) + 1
        if len(after):
            # Suffixes that now follow each other share what all suffixes between them shared, and one symbol more.
            spans = np.stack([moved[after - 1] + 1, moved[after] + 1], axis=1).ravel()
            fresh[after] = np.minimum.reduceat(common, spans)[::2] + 1
        order, common = order[moved], fresh
        if c < found.shape[1]:
            long = common >= length
            found[order, c] = long[:-1] | long[1:]
    return found


def _sorted_columns(length: int):
    core_column = length - core_bytes(length)

    def settle(rows: list[tuple[int, int, int, bytes]]) -> pa.RecordBatch:
        cores, bodies, leads, texts = zip(*rows)
        shifts = core_column - np.array(leads)
        found = repeated_windows(list(texts), shifts, np.unique(np.array(cores), return_inverse=True)[1], length)
        spans = []
        for row, shift, text in zip(found, shifts, texts):
            edges = np.flatnonzero(np.diff(row[shift:shift + len(text) - length + 1].astype(np.int8), prepend=0, append=0))
            spans.append(edges.tolist())
        return pa.RecordBatch.from_arrays([pa.array(bodies, pa.int64()), pa.array(spans, pa.list_(pa.int32()))], ["body", "spans"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows: list[tuple[int, int, int, bytes]] = []
        for batch in batches:
            for row in zip(*(batch.column(c).to_pylist() for c in ("core", "body", "lead", "piece"))):
                if len(rows) >= COLLECTION and row[0] != rows[-1][0]:
                    yield settle(rows)
                    rows = []
                rows.append(row)
        if rows:
            yield settle(rows)

    return run


def _windows(length: int):
    """One row for every window of every stretch."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch, "piece"):
                pieces = part.column("piece").to_pylist()
                counts = np.array([len(p) - length + 1 for p in pieces])
                hashes = RangeHash(byte_codes(np.frombuffer(b"".join(pieces), dtype=np.uint8))).windows(length)
                owner = np.repeat(np.arange(len(pieces)), counts)
                row = np.arange(len(owner))
                at = row - np.repeat(np.cumsum(counts) - counts, counts)
                take = pa.array(owner)
                yield pa.RecordBatch.from_arrays(
                    [
                        part.column("core").take(take), pa.array((part.column("lead").to_numpy()[owner] - at).astype(np.int32)),
                        # Windows that reach into the next piece are passed over.
                        pa.array(hashes[row + owner * (length - 1)].view(np.int64)),
                        part.column("body").take(take), pa.array(at.astype(np.int32)),
                    ],
                    ["core", "place", "window", "body", "at"],
                )

    return run


def _counted_windows(pieces: DataFrame, length: int) -> DataFrame:
    """``body, spans`` of distinct stretches (``core, body, lead, piece``), by counting their windows."""
    key = ["core", "place", "window"]
    windows = stored(pieces.mapInArrow(_windows(length), "core long, place int, window long, body long, at int"), "windows")
    # A window stands once in a stretch at most, so a second row is another stretch.
    repeated = windows.groupBy(*key).agg(F.count("*").alias("n")).where("n > 1").drop("n")
    found = windows.join(repeated, key, "left_semi").groupBy("body").agg(F.collect_set("at").alias("at"))
    after = F.transform("at", lambda i: i + 1)
    edges = F.array_sort(F.concat(F.array_except("at", after), F.array_except(after, "at")))
    return found.select("body", edges.alias("spans"))


def repeated_spans(docs: DataFrame, length: int = LENGTH, collection: int = COLLECTION) -> DataFrame:
    """``doc, spans``: byte ranges of ``docs`` (``doc, text``) covered by windows that also start elsewhere.

    ``spans`` holds (start, window count) pairs; documents without any are absent.
    Cores shared by more than ``collection`` distinct stretches are settled by counting.
    """
    found = docs.mapInArrow(_stretches(length), "doc long, start int, n int, lead int, core long, body long")
    # A window that recurs has its core in two stretches at least.  Few cores do, so they are counted first and
    # only their stretches are written.
    again = stored(found.groupBy("core").agg(F.count("*").alias("n")).where("n > 1").select("core"), "repeated-cores")
    stretches = stored(found.join(again, "core", "left_semi").select("doc", "start", "n", "lead", "core", "body"), "stretches")
    bodies = stored(
        stretches.groupBy("core", "body").agg(
            F.count("*").alias("copies"), *(F.first(c).alias(c) for c in ("doc", "start", "n", "lead"))
        ), "bodies"
    )
    shared = stored(bodies.groupBy("core").agg(F.count("*").alias("variants")).where("variants > 1"), "shared-cores")
    whole = bodies.where("copies > 1").select("body", F.array(F.lit(0), F.col("n")).alias("spans"))

    def pieces(cores: DataFrame) -> DataFrame:
        # One small row per document finds its text where it stands, unless very many documents take part.
        wanted = bodies.join(cores, "core").groupBy(F.col("doc").alias("_doc")).agg(
            F.collect_list(F.struct("core", "body", "lead", "start", "n")).alias("cuts")
        )
        cuts = docs.join(stored(wanted, "wanted-stretches"), F.col("doc") == F.col("_doc")).select("text", F.explode("cuts").alias("cut"))
        piece = F.expr(f"substring(cast(text as binary), cut.start + 1, cut.n + {length - 1})")
        return cuts.select("cut.core", "cut.body", "cut.lead", piece.alias("piece"))

    small, large = shared.where(F.col("variants") <= collection), shared.where(F.col("variants") > collection)
    settled_parts = (
        pieces(small).repartition("core").sortWithinPartitions("core").mapInArrow(_sorted_columns(length), "body long, spans array<int>")
    )
    if not large.isEmpty():
        settled_parts = settled_parts.union(_counted_windows(pieces(large), length))
    partly = settled_parts.where(F.size("spans") > 0).join(whole.select("body"), "body", "left_anti")
    settled = stored(whole.union(partly).dropDuplicates(["body"]), "repeated-bodies").withColumnRenamed("body", "_body")
    pair = F.transform(
        F.sequence(F.lit(0), F.size("spans") - 2, F.lit(2)),
        lambda i: F.struct((F.col("start") + F.get("spans", i)).alias("start"), (F.get("spans", i + 1) - F.get("spans", i)).alias("n")),
    )
    return stored(
        stretches.select("doc", "start", "body").join(settled, F.col("body") == F.col("_body"))
        .groupBy("doc").agg(F.array_sort(F.flatten(F.collect_set(pair))).alias("spans")), "repeated-spans"
    )


def cut(text: bytes, spans: Iterable[dict], length: int) -> tuple[bytes, int]:
    """The text without the bytes its repeated windows cover, and the number of runs removed."""
    kept, at, runs = [], 0, 0
    for span in spans:
        start, stop = span["start"], span["start"] + span["n"] + length - 1
        if start > at or not runs:
            kept.append(text[at:start])
            runs += 1
        at = max(at, stop)
    return b"".join(kept) + text[at:], runs


#: Rows with one id and one text share a key; ids that repeat with other texts stay apart.
KEY = ("doc_id", "text")


def repeat_digests(docs: DataFrame, length: int = LENGTH) -> DataFrame:
    """``doc_id, n_bytes, n_removed, n_spans, kept_sha256`` after removing repeated passages.

    A byte goes when a string of ``length`` bytes around it also starts anywhere
    else, in this or another document.  A null text is empty.
    """

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for doc_id, text, spans in zip(*(batch.column(c).to_pylist() for c in ("doc_id", "text", "spans"))):
                data = (text or "").encode()
                kept, runs = cut(data, spans or (), length)
                rows.append((doc_id, len(data), len(data) - len(kept), runs, hashlib.sha256(kept).hexdigest()))
            if rows:
                names = ["doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256"]
                kinds = [pa.int64()] * 4 + [pa.string()]
                yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), kinds)], names)

    keyed = docs.select("doc_id", "text").withColumn("doc", F.xxhash64(*KEY))
    spans = repeated_spans(keyed.select("doc", "text"), length)
    return keyed.join(spans, "doc", "left").select("doc_id", "text", "spans").mapInArrow(
        digest, "doc_id long, n_bytes long, n_removed long, n_spans long, kept_sha256 string"
    )


def without_repeats(docs: DataFrame, length: int = LENGTH) -> DataFrame:
    """``docs`` with repeated passages cut from ``text`` (and ``n_chars``, if present, counted anew).

    A character of which only a part would stay goes too.  No row is dropped.
    """

    @F.pandas_udf("string")
    def remaining(texts: pd.Series, spans: pd.Series) -> pd.Series:
        return pd.Series([cut(t.encode(), s, length)[0].decode(errors="ignore") for t, s in zip(texts, spans)])

    # The text travels once, inside its row.
    keyed = docs.select(F.xxhash64(*KEY).alias("doc"), F.struct("*").alias("_row"))
    whole = F.col("_row").getField("text")
    spans = repeated_spans(keyed.select("doc", whole.alias("text")), length)
    text = F.when(F.col("spans").isNull(), whole).otherwise(remaining(F.coalesce(whole, F.lit("")), F.coalesce("spans", F.array())))
    columns = {"text": F.col("_text"), "n_chars": F.length("_text").cast("long")}
    return keyed.join(spans, "doc", "left").withColumn("_text", text).select(
        *(columns.get(c, F.col("_row").getField(c)).alias(c) for c in docs.columns)
    )
