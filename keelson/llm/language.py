"""Language identification with a small byte-level convolutional network.

A text is cut into fixed windows of bytes.  Filters of several widths slide over
each window, every filter keeps its highest response, and a softmax layer turns
these into language probabilities; the text's prediction is the mean over all its
windows.  The network is trained in numpy on a bounded sample of labelled texts.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from keelson.llm.flat import flat_utf8, text_slices
from keelson.llm.scratch import stored

UNDETERMINED = "und"
WINDOW_BYTES = 256
WIDTHS = (2, 3, 4)
FILTERS = 24
BATCH_WINDOWS = 128

#: Training reads at most this many documents of each language, and windows of each document.
TRAIN_DOCUMENTS = 500
TRAIN_WINDOWS = 6
STEPS = 900
#: Texts below this mean probability count as being in no known language.
MIN_SCORE = 0.35
RATE = 0.01


def windows_of(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """All windows of all texts (zero-padded), the text each belongs to, and its share of bytes."""
    sizes = np.diff(offsets)
    counts = -(-sizes // WINDOW_BYTES)
    owner = np.repeat(np.arange(len(sizes)), counts)
    place = (np.arange(len(owner)) - np.repeat(np.cumsum(counts) - counts, counts)) * WINDOW_BYTES
    starts = offsets[:-1][owner] + place
    lengths = np.minimum(WINDOW_BYTES, sizes[owner] - place)
    padded = np.concatenate((data, np.zeros(WINDOW_BYTES, np.uint8)))
    windows = padded[starts[:, None] + np.arange(WINDOW_BYTES)]
    windows[np.arange(WINDOW_BYTES) >= lengths[:, None]] = 0
    return windows, owner, lengths / np.maximum(sizes[owner], 1)


@dataclass
class ByteNet:
    """Filter weights by width and position in the filter, and the softmax layer."""

    labels: list[str]
    filters: list[np.ndarray]  # one (width, 256, FILTERS) array per width
    dense: np.ndarray
    bias: np.ndarray

    @classmethod
    def fresh(cls, labels: list[str], rng: np.random.Generator) -> ByteNet:
        filters = [rng.normal(0, 0.3, (w, 256, FILTERS)).astype(np.float32) for w in WIDTHS]
        for weights in filters:
            weights[:, 0] = 0
        return cls(labels, filters, rng.normal(0, 0.1, (len(WIDTHS) * FILTERS, len(labels))).astype(np.float32), np.zeros(len(labels), np.float32))

    def pooled(self, windows: np.ndarray, places: bool = False) -> tuple[np.ndarray, np.ndarray | None]:
        """Highest response of every filter in every window, and where it occurs."""
        best, where = [], []
        for weights in self.filters:
            span = WINDOW_BYTES - len(weights) + 1
            response = np.take(weights[0], windows[:, :span], axis=0)
            for j in range(1, len(weights)):
                response += np.take(weights[j], windows[:, j:j + span], axis=0)
            best.append(response.max(axis=1))
            if places:
                where.append(response.argmax(axis=1))
        return np.concatenate(best, axis=1), np.concatenate(where, axis=1) if places else None

    def softmax(self, pooled: np.ndarray) -> np.ndarray:
        logits = np.maximum(pooled, 0) @ self.dense + self.bias
        logits = np.exp(logits - logits.max(axis=1, keepdims=True))
        return logits / logits.sum(axis=1, keepdims=True)

    def predict(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Mean language probabilities of every text; zeros for an empty one."""
        windows, owner, share = windows_of(data, offsets)
        total = np.zeros((len(offsets) - 1, len(self.labels)))
        for a in range(0, len(windows), BATCH_WINDOWS):
            b = a + BATCH_WINDOWS
            np.add.at(total, owner[a:b], self.softmax(self.pooled(windows[a:b])[0]) * share[a:b, None])
        return total


def train(windows: np.ndarray, truth: np.ndarray, labels: list[str], seed: int = 7) -> ByteNet:
    """Fit the network by Adam on balanced random batches; equal input gives an equal network."""
    rng = np.random.default_rng(seed)
    net = ByteNet.fresh(labels, rng)
    weights = [*net.filters, net.dense, net.bias]
    first, second = [np.zeros_like(w) for w in weights], [np.zeros_like(w) for w in weights]
    by_label = [np.flatnonzero(truth == k) for k in range(len(labels))]
    for step in range(1, STEPS + 1):
        rows = np.concatenate([rng.choice(own, max(2, 64 // len(labels))) for own in by_label])
        batch, goal = windows[rows], truth[rows]
        pooled, where = net.pooled(batch, places=True)
        error = net.softmax(pooled)
        error[np.arange(len(rows)), goal] -= 1
        error /= len(rows)
        back = (error @ net.dense.T) * (pooled > 0)
        slopes = []
        for k, own in enumerate(net.filters):
            slope, cols = np.zeros_like(own), slice(k * FILTERS, (k + 1) * FILTERS)
            for j in range(len(own)):
                seen = np.take_along_axis(batch, where[:, cols] + j, axis=1)
                np.add.at(slope[j], (seen, np.arange(FILTERS)), back[:, cols])
            slopes.append(slope)
        slopes += [np.maximum(pooled, 0).T @ error, error.sum(axis=0)]
        for w, slope, m, v in zip(weights, slopes, first, second):
            m += 0.1 * (slope - m)
            v += 0.01 * (slope * slope - v)
            w -= RATE * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.99**step)) + 1e-6)
    return net


def training_windows(labelled: DataFrame) -> tuple[np.ndarray, np.ndarray, list[str]]:
    """A bounded sample of labelled texts (``doc_id, text, lang``) as windows and label numbers."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            windows, owner, _ = windows_of(*flat_utf8(batch.column("text")))
            rng = np.random.default_rng(len(windows))
            order = rng.permutation(len(windows))
            order = order[np.argsort(owner[order], kind="stable")]
            nth = np.arange(len(order)) - np.searchsorted(owner[order], owner[order])
            chosen = np.sort(order[nth < TRAIN_WINDOWS])
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id").take(pa.array(owner[chosen])), batch.column("lang").take(pa.array(owner[chosen])),
                 pa.array([w.tobytes() for w in windows[chosen]], pa.binary())], ["doc_id", "lang", "window"]
            )

    # Which documents to read is settled on the short columns; their texts follow.
    known = stored(labelled.where("lang is not null").select("doc_id", "lang"), "labelled-ids")
    # About twice the wanted ids pass the hash test, so ranking a language stays small however large it is.  The
    # network has an output for every language, so their table is small.
    sizes = known.groupBy("lang").agg(F.count("*").alias("n"))
    place = F.xxhash64("doc_id") / 2.0**64 + 0.5
    drawn = known.join(F.broadcast(sizes), "lang").where(place <= 2.0 * TRAIN_DOCUMENTS / F.col("n"))
    rank = F.row_number().over(Window.partitionBy("lang").orderBy(F.xxhash64("doc_id"), "doc_id"))
    chosen = drawn.withColumn("rank", rank).where(F.col("rank") <= TRAIN_DOCUMENTS)
    rows = (
        labelled.join(chosen.select("doc_id").distinct(), "doc_id", "left_semi").where("lang is not null").select("doc_id", "text", "lang")
        .mapInArrow(cut, "doc_id long, lang string, window binary").orderBy("doc_id", "lang", "window").collect()
    )
    labels = sorted({r.lang for r in rows})
    windows = np.frombuffer(b"".join(r.window for r in rows), dtype=np.uint8).reshape(len(rows), WINDOW_BYTES)
    return windows, np.array([labels.index(r.lang) for r in rows], dtype=np.int64), labels


def has_letter(text: Column) -> Column:
    return F.coalesce(text.rlike(r"\p{L}"), F.lit(False))


def trained_on(labelled: DataFrame) -> ByteNet | None:
    """A network learnt from the labelled texts that have a letter, if there are any."""
    windows, truth, labels = training_windows(labelled.where(has_letter(F.col("text"))))
    return train(windows, truth, labels) if labels else None


def identify_language(docs: DataFrame, labelled: DataFrame) -> DataFrame:
    """``doc_id, lang_pred, score`` for every row of ``docs``, learnt from ``labelled`` texts.

    A text that is null or has no letter is ``und`` with score 0, as is every text
    when there is nothing to learn from.  Only the text decides a prediction.
    """
    net = trained_on(labelled)

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch):
                known = part.column("lettered").to_numpy(zero_copy_only=False).astype(bool) & (net is not None)
                chances = net.predict(*flat_utf8(part.column("text"))) if net else np.zeros((len(part), 1))
                names = np.array(net.labels if net else [UNDETERMINED], dtype=object)
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id"), pa.array(np.where(known, names[chances.argmax(axis=1)], UNDETERMINED), pa.string()),
                     pa.array(np.where(known, np.minimum(chances.max(axis=1), 1.0), 0.0))], ["doc_id", "lang_pred", "score"]
                )

    return docs.select("doc_id", "text", has_letter(F.col("text")).alias("lettered")).mapInArrow(predict, "doc_id long, lang_pred string, score double")


def held_out(doc_id: Column) -> Column:
    """True for the third of all ids that is never learnt from."""
    return F.crc32(doc_id.cast("string").cast("binary")) % 3 == 1


def keep_identified(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` whose language can be told from their text, with their own columns.

    Texts that are null, have no letter or score below ``MIN_SCORE`` go; of repeated
    rows all stay or all go.  An empty table, or one without a single label, gives no
    rows.  Other columns may have any name.
    """
    net = trained_on(docs.select("doc_id", "text", F.when(~held_out(F.col("doc_id")), F.col("lang")).alias("lang")))
    if net is None:
        return docs.limit(0)

    @F.arrow_udf("boolean")
    def told(texts: pa.Array) -> pa.Array:
        parts = text_slices(pa.RecordBatch.from_arrays([texts], ["text"]))
        scores = [net.predict(*flat_utf8(part.column("text"))).max(axis=1) for part in parts]
        return pa.array(np.concatenate(scores) >= MIN_SCORE)

    # The text is judged where its row stands.
    return docs.where(has_letter(F.col("text")) & told(F.coalesce("text", F.lit(""))))
