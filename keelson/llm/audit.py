"""How a chain of document filters interacts: what each removes, alone and after the others.

Five filters judge every text: too short, too repetitive, too many capitals, odd
symbols, and a copy of a document with a lower id.  Finding copies must not shuffle every
text, so a counting Bloom sketch comes first: each text raises two counters, partial sketches
are summed segment by segment, and a text with a counter of one is surely unique.
Only the other texts are shuffled, to find the lowest id of each exactly.

The failed filters of a document make a mask of five bits.  Counts by mask add up, and
every figure of every filter order follows from them.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import permutations

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from keelson.llm.quality import words_of
from keelson.llm.scratch import stored

FILTERS = "ABCDE"
COPY = 1 << FILTERS.index("E")

CELLS_PER_TEXT = 16
SEGMENT = 1 << 16
#: The merged sketch takes a bit per cell: 32 MB at most.  Beyond some hundred million texts it
#: clears a smaller share of them, and more texts take part in the exact search.
MAX_CELLS = 1 << 28


def text_failures(text: Column) -> Column:
    """Mask of the filters that a text fails by itself: A, B, C and D as bits 1, 2, 4 and 8."""
    raw = F.coalesce(text, F.lit(""))

    def counted(words: Column) -> Column:
        n = F.size(words)
        return (n < 100).cast("int") + F.when(100 * F.size(F.array_distinct(words)) < 80 * n, 2).otherwise(0)

    words = F.element_at(F.transform(F.array(words_of(text)), counted), 1)
    capitals = 100 * F.regexp_count(raw, F.lit("[A-Z]")) > 10 * F.length(raw)
    return words + F.when(capitals, 4).otherwise(0) + F.when(raw.rlike(r"[#$%&*|]"), 8).otherwise(0)


def text_hash(text: Column) -> Column:
    return F.xxhash64(F.coalesce(text, F.lit("")))


def cells_of(hashes: np.ndarray, cells: int) -> np.ndarray:
    """The two counters of every text hash, as two rows."""
    bits = hashes.view(np.uint64)
    return np.stack([bits & np.uint64(cells - 1), bits >> np.uint64(32) & np.uint64(cells - 1)]).astype(np.int64)


def repeat_sketch(hashes: DataFrame, cells: int) -> np.ndarray:
    """A bit for every counter (``cells``, a power of two) that the ``hash`` column raises twice or more."""

    def partial(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            raised, counts = np.unique(cells_of(batch.column("hash").to_numpy(), cells), return_counts=True)
            segments, first = np.unique(raised // SEGMENT, return_index=True)
            parts = [np.split(x, first[1:]) for x in ((raised % SEGMENT).astype("<u2"), np.minimum(counts, 2).astype(np.uint8))]
            columns = [pa.array(segments), *(pa.array([p.tobytes() for p in x], pa.binary()) for x in parts)]
            yield pa.RecordBatch.from_arrays(columns, ["segment", "cells", "counts"])

    def merged(frame: pd.DataFrame) -> pd.DataFrame:
        total = np.zeros(SEGMENT, dtype=np.int64)
        for raised, counts in zip(frame["cells"], frame["counts"]):
            total[np.frombuffer(raised, dtype="<u2")] += np.frombuffer(counts, dtype=np.uint8)
        return pd.DataFrame({"segment": frame["segment"].iloc[:1], "bits": [np.packbits(total > 1).tobytes()]})

    partials = hashes.select("hash").mapInArrow(partial, "segment long, cells binary, counts binary")
    bits = np.zeros((max(cells // SEGMENT, 1), SEGMENT // 8), dtype=np.uint8)
    for row in partials.groupBy("segment").applyInPandas(merged, "segment long, bits binary").collect():
        bits[row.segment] = np.frombuffer(row.bits, dtype=np.uint8)
    return bits.ravel()


def maybe_repeated(sketch: Broadcast, cells: int, hashes: Column) -> Column:
    """False for texts that are surely unique."""

    @F.pandas_udf("boolean")
    def look_up(values: pd.Series) -> pd.Series:
        at = cells_of(values.to_numpy(), cells)
        return pd.Series((sketch.value[at >> 3] >> (7 - (at & 7)) & 1).all(axis=0))

    return look_up(hashes)


def filter_failures(docs: DataFrame) -> DataFrame:
    """``doc_id, part, mask`` for every row of ``docs`` (``doc_id, text, lang``).

    ``mask`` has a bit for each failed filter, A first; ``part`` is the language, or an
    empty string.  A null text is empty, and equals other empty texts.  Rows that
    repeat with one id are no copies of each other.  An empty table gives no rows.
    """
    texts = docs.select("doc_id", "text", F.coalesce("lang", F.lit("")).alias("part"))
    judged = stored(texts.select("doc_id", "part", text_failures(F.col("text")).alias("own"), text_hash(F.col("text")).alias("hash")), "filter-masks")
    cells = min(max(1 << (CELLS_PER_TEXT * judged.count()).bit_length(), SEGMENT), MAX_CELLS)
    sketch = docs.sparkSession.sparkContext.broadcast(repeat_sketch(judged, cells))

    possible = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).where(maybe_repeated(sketch, cells, text_hash(F.col("text"))))
    first = stored(
        possible.groupBy("text").agg(F.min("doc_id").alias("first_id")).select("first_id", text_hash(F.col("text")).alias("first_hash")), "first-ids"
    )
    # Every possible repeat that is not the first with its text is a copy.  Joining by the first one's own id, not
    # by text, keeps large groups of copies apart.
    repeats = maybe_repeated(sketch, cells, F.col("hash"))
    is_first = (F.col("doc_id") == F.col("first_id")) & (F.col("hash") == F.col("first_hash"))
    copy = F.when(F.col("first_id").isNull() & F.col("doc_id").isNotNull(), COPY).otherwise(0)
    return (
        judged.where(repeats).join(first, is_first, "left").select("doc_id", "part", (F.col("own") + copy).alias("mask"))
        .union(judged.where(~repeats).select("doc_id", "part", "own"))
    )


def filter_steps(spark: SparkSession) -> DataFrame:
    """Every order of the filters step by step: the bit of its filter and the bits of those before."""
    rows = []
    for order in permutations(FILTERS):
        bits = [1 << FILTERS.index(f) for f in order]
        rows += [("".join(order), k + 1, bit, sum(bits[:k])) for k, bit in enumerate(bits)]
    return spark.createDataFrame(rows, "filter_order string, step int, bit int, before int")


def filter_audit(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """What every filter does at every step of every filter order, by language of ``docs``.

    Columns ``part, filter_order, step`` and, as counts of documents, ``kept`` after the
    step, ``removed`` by it, ``redundant`` (failing its filter, but gone before),
    ``unique_fails`` (failing this filter only), ``good_lost`` and ``toxic_lost`` (removed
    here with that label) and ``shapley``, the filter's removals over all orders.
    ``labels`` (``doc_id, quality, toxic``) may lack documents, or repeat them: one row with
    the label is enough.  An empty table has no parts and gives no rows.
    """
    marked = labels.groupBy("doc_id").agg((F.max("quality") == 1).alias("good"), (F.max("toxic") == 1).alias("toxic"))
    label = lambda c: F.coalesce(F.col(c), F.lit(False)).alias(c)
    counts = stored(
        filter_failures(docs).join(marked, "doc_id", "left").groupBy("part", "mask", label("good"), label("toxic")).agg(F.count("*").alias("n")),
        "mask-counts",
    )
    # From here on there are at most 128 rows a part.
    steps = filter_steps(docs.sparkSession)
    fails, gone = F.col("mask").bitwiseAND(F.col("bit")) > 0, F.col("mask").bitwiseAND(F.col("before")) > 0
    count = lambda condition, name: F.sum(F.when(condition, F.col("n")).otherwise(0)).alias(name)
    found = (
        counts.withColumn("bit", F.explode(F.array(*(F.lit(1 << k) for k in range(len(FILTERS))))))
        .withColumn("before", F.explode(F.sequence(F.lit(0), F.lit((1 << len(FILTERS)) - 1))))
        .where(F.col("before").bitwiseAND(F.col("bit")) == 0)
        .groupBy("part", "bit", "before").agg(
            count(~gone & ~fails, "kept"), count(~gone & fails, "removed"), count(gone & fails, "redundant"),
            count(F.col("mask") == F.col("bit"), "unique_fails"),
            count(~gone & fails & F.col("good"), "good_lost"), count(~gone & fails & F.col("toxic"), "toxic_lost"),
        )
        .join(F.broadcast(steps), ["bit", "before"])
    )
    return found.withColumn("shapley", F.sum("removed").over(Window.partitionBy("part", "bit"))).select(
        "part", "filter_order", "step", "kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost", "shapley"
    )
