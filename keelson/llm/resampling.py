"""Drawing documents that resemble a target collection, by importance resampling.

Texts are described by hashed runs of one and two words.  The distinct words of a batch
make an Aho-Corasick dictionary; each stands between two delimiters and carries the
CRC-32 of its bytes and their number.  One scan of the batch emits these payloads in
text order, and the CRC of two neighbouring words follows from their payloads alone.
How much more often a bucket occurs in the target than in the corpus is its gain;
a document's weight is the mean gain of its features, and random noise of the Gumbel
distribution turns the highest scores into a draw without replacement.
"""

from __future__ import annotations

import math
import zlib
from collections.abc import Iterator
from operator import itemgetter

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from keelson.llm.flat import text_slices
from keelson.llm.scratch import stored

#: At most 65,536, since buckets are kept as 16-bit numbers.
BUCKETS = 10_000
MIN_WORDS = 20
DRAWN_PERCENT = 25
SEED = 7

#: Reflected generator polynomial of CRC-32.
_POLYNOMIAL = 0xEDB88320
_END = -1  # payload of the mark behind each document
_LETTERS = bytes(b if chr(b).isalnum() or b > 127 else 32 for b in range(128)) + bytes(range(128, 256))
_FOLD = _LETTERS.translate(bytes(range(65)) + bytes(range(97, 123)) + bytes(range(91, 256)))


def _zero_byte_tables() -> Iterator[np.ndarray]:
    """For 1, 2, 4, ... zero bytes: what each byte of a CRC turns into when they follow."""
    table = np.arange(256, dtype=np.uint32)
    for _ in range(8):
        table = np.where(table & 1, table >> 1 ^ np.uint32(_POLYNOMIAL), table >> 1).astype(np.uint32)
    step = np.stack([table, *(np.arange(256, dtype=np.uint32) << np.uint32(8 * (k - 1)) for k in (1, 2, 3))])
    while True:
        yield step
        step = _advance(step, step)


def _advance(table: np.ndarray, crc: np.ndarray) -> np.ndarray:
    return table[0][crc & 255] ^ table[1][crc >> 8 & 255] ^ table[2][crc >> 16 & 255] ^ table[3][crc >> 24]


_steps: list[np.ndarray] = []
_more_steps = _zero_byte_tables()


def joined_crc(first: np.ndarray, second: np.ndarray, length: np.ndarray) -> np.ndarray:
    """CRC-32 of two byte strings end to end, from both CRCs and the length of the second."""
    first = first.copy()
    for bit in range(int(length.max(initial=0)).bit_length()):
        if bit == len(_steps):
            _steps.append(next(_more_steps))
        longer = np.flatnonzero(length >> bit & 1)
        first[longer] = _advance(_steps[bit], first[longer])
    return first ^ second


def word_payloads(texts: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """CRC and byte length of every word of all texts, in order, and the texts' word offsets."""
    folded = [t.encode().translate(_FOLD) for t in texts]
    words = ahocorasick.Automaton()
    words.add_word(" \x01 ", _END)
    for word in set().union(*map(bytes.split, folded)):
        words.add_word(f" {word.decode('latin-1')} ", zlib.crc32(word) | len(word) << 32)
    words.make_automaton()
    # Neighbouring matches share the delimiter between them.
    scanned = (b" " + b" \x01 ".join([*folded, b""])).decode("latin-1")
    found = np.fromiter(map(itemgetter(1), words.iter(scanned)), dtype=np.int64)
    ends = np.flatnonzero(found == _END)
    found = np.delete(found, ends)
    return found.astype(np.uint32), found >> 32, np.concatenate(([0], ends - np.arange(len(ends))))


def feature_buckets(texts: list[str], buckets: int = BUCKETS) -> tuple[np.ndarray, np.ndarray]:
    """Buckets of all texts' runs of one and two words, text by text, and the texts' offsets in them."""
    crc, length, words = word_payloads(texts)
    runs = np.full((len(crc), 2), -1)
    runs[:, 0] = crc % buckets
    if len(crc) > 1:
        space = np.full(len(crc) - 1, zlib.crc32(b" "), dtype=np.uint32)
        opened = joined_crc(crc[:-1], space, np.ones(len(space), dtype=np.int64))
        runs[:-1, 1] = joined_crc(opened, crc[1:], length[1:]) % buckets
        # The last word of a text has no successor.
        runs[words[1:][np.diff(words) > 0] - 1, 1] = -1
    return runs[runs >= 0].astype(np.uint16), np.concatenate(([0], np.cumsum(np.maximum(2 * np.diff(words) - 1, 0))))


def text_features(docs: DataFrame, buckets: int = BUCKETS) -> DataFrame:
    """``doc_id, features`` of every text: its buckets as little-endian unsigned 16-bit integers."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch):
                found, offsets = feature_buckets([t or "" for t in part.column("text").to_pylist()], buckets)
                buffers = [None, pa.py_buffer((2 * offsets).astype(np.int32)), pa.py_buffer(found.astype("<u2"))]
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id"), pa.Array.from_buffers(pa.binary(), len(part), buffers)], ["doc_id", "features"]
                )

    return docs.select("doc_id", "text").mapInArrow(run, "doc_id long, features binary")


def _features_of(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    """All features of a batch end to end, and the rows' offsets in them."""
    column = batch.column("features")
    offsets = np.concatenate(([0], np.cumsum(pc.binary_length(column).to_numpy(zero_copy_only=False), dtype=np.int64))) // 2
    return np.frombuffer(b"".join(column.to_pylist()), dtype="<u2"), offsets


def bucket_counts(features: DataFrame, buckets: int = BUCKETS) -> np.ndarray:
    """How many features of all texts fall into each bucket."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(buckets, dtype=np.int64)
        for batch in batches:
            total += np.bincount(_features_of(batch)[0], minlength=buckets)
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(buckets)), pa.array(total)], ["bucket", "n"])

    counts = np.zeros(buckets, dtype=np.int64)
    # One row per bucket, however many texts there are.
    for row in features.select("features").mapInArrow(count, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n")).collect():
        counts[row.bucket] = row.n
    return counts


def bucket_gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Thousandfold logarithm of how much likelier each bucket is in the target, rounded down."""
    n, all_corpus, all_target = len(corpus), float(corpus.sum()), float(target.sum())
    ratio = lambda s, t: (t + 1.0) * (all_corpus + n) / ((s + 1.0) * (all_target + n))
    return np.array([math.floor(1000 * math.log(ratio(s, t))) for s, t in zip(corpus.tolist(), target.tolist())], dtype=np.int64)


def importance_scores(
    docs: DataFrame, target: DataFrame, percent: int = DRAWN_PERCENT, min_words: int = MIN_WORDS, seed: int = SEED, buckets: int = BUCKETS
) -> DataFrame:
    """``doc_id, n_features, weight, score, rank`` for every row of ``docs``, given ``target`` texts.

    Of the documents with at least ``min_words`` words, ``percent`` in a hundred are drawn
    by highest score; ``rank`` counts them from 1 and is null for all others.  Equal
    scores go by lower id.  A null text has no features and weight 0; a null id draws
    like the id "null".  An empty target pulls towards rare words only; an empty
    ``docs`` gives no rows.
    """
    # The dictionary scan is the costly part, so its result is kept for both counting and weighing.
    features = stored(text_features(docs, buckets), "features")
    aims = text_features(target.select(F.lit(None).cast("long").alias("doc_id"), "text"), buckets)
    gains = bucket_gains(bucket_counts(features, buckets), bucket_counts(aims, buckets))

    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found, offsets = _features_of(batch)
            sums, n = np.concatenate(([0], np.cumsum(gains[found]))), np.diff(offsets)
            weights = (sums[offsets[1:]] - sums[offsets[:-1]]) // np.maximum(n, 1)
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(n), pa.array(weights)], ["doc_id", "n_features", "weight"])

    weighed = features.mapInArrow(weigh, "doc_id long, n_features long, weight long")
    drawn_by = F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit("null")))
    uniform = (F.conv(F.substring(F.sha2(drawn_by, 256), 1, 8), 16, 10).cast("double") + 0.5) / 4294967296
    noise = F.floor(-1000 * F.log(-F.log(uniform)))
    scored = stored(weighed.withColumn("score", F.col("weight") + noise), "scores")

    # Scores are whole numbers within some ten thousands, so their counts stay a small table.
    able = F.col("n_features") >= 2 * min_words - 1
    counts = scored.where(able).groupBy("score").agg(F.count("*").alias("n"))
    higher = F.coalesce(F.sum("n").over(Window.orderBy(F.desc("score")).rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    drawn = F.floor(F.sum("n").over(Window.partitionBy()) * percent / 100)
    reached = stored(counts.select(F.col("score").alias("_score"), higher.alias("higher"), drawn.alias("drawn")).where("higher < drawn"), "score-counts")
    found = scored.join(F.broadcast(reached), able & (F.col("score") == F.col("_score")), "left")
    rank = F.col("higher") + F.row_number().over(Window.partitionBy("score").orderBy("doc_id"))
    columns = ["doc_id", "n_features", "weight", "score"]
    ranked = found.where("higher is not null").withColumn("rank", rank)
    return ranked.select(*columns, F.when(F.col("rank") <= F.col("drawn"), F.col("rank")).cast("long").alias("rank")).unionByName(
        found.where("higher is null").select(*columns, F.lit(None).cast("long").alias("rank"))
    )


def resample(docs: DataFrame, target: DataFrame, percent: int = DRAWN_PERCENT) -> DataFrame:
    """The drawn rows of ``docs`` with their own columns; rows that share an id are drawn together."""
    drawn = importance_scores(docs, target, percent).where("rank is not null").select("doc_id").distinct()
    return docs.join(drawn, "doc_id", "left_semi").select(*docs.columns)
