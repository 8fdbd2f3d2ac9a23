"""Document fingerprints: the smallest distinct hashes of a text's word shingles.

The sketch of a whole is the merge of the sketches of its parts, and two sketches
estimate resemblance, containment and the number of distinct shingles.  A text
with fewer distinct shingles than the sketch holds is described exactly.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from keelson.llm.flat import flat_utf8, shingle_hashes
from keelson.llm.scratch import stored

SHINGLE_WORDS = 5
SIZE = 128
#: Ids per chunk of the neighbour search; distinct ids bound the documents of a chunk.
CHUNK_IDS = 4096
GROUP_CHARS = 1_000_000


def sketches(texts: list[str], size: int = SIZE) -> list[np.ndarray]:
    """Bottom-``size`` sketch of every text, ascending; a text without words has an empty one."""
    hashes, bounds = shingle_hashes(*flat_utf8(pa.array(texts, pa.large_string())), SHINGLE_WORDS)
    return [np.unique(hashes[a:b])[:size] for a, b in zip(bounds[:-1], bounds[1:])]


def merge(a: np.ndarray, b: np.ndarray, size: int = SIZE) -> np.ndarray:
    """Sketch of two parts' shingles together."""
    return np.union1d(a, b)[:size]


def distinct(a: np.ndarray, size: int = SIZE) -> float:
    """Estimated number of distinct shingles."""
    return float(len(a)) if len(a) < size else (size - 1) * 2.0**64 / float(a[-1])


def resemblance(a: np.ndarray, b: np.ndarray, size: int = SIZE) -> float:
    """Estimated share of shared shingles in the union; 1 for two texts without words."""
    union = merge(a, b, size)
    if not len(union):
        return 1.0
    both = np.concatenate((a, b))
    both.sort()
    shared = both[1:][both[1:] == both[:-1]]
    return float(np.searchsorted(shared, union[-1], side="right")) / len(union)


def containment(a: np.ndarray, b: np.ndarray, size: int = SIZE) -> float:
    """Estimated share of the shingles of ``a`` that ``b`` has too; 1 if ``a`` has none."""
    own = distinct(a, size)
    return min(1.0, resemblance(a, b, size) * distinct(merge(a, b, size), size) / own) if own else 1.0


def with_next(docs: DataFrame) -> DataFrame:
    """Rows ``chunk, guest, doc_id, text`` so that each row's next document follows it in its chunk.

    The next document is the one with the next lower ``doc_id`` (a null id is the
    lowest), after the last the first.  Texts move once: a chunk is a range of ids,
    and the highest document of each chunk also visits the chunk above it.
    """
    key = F.coalesce(F.col("doc_id"), F.lit(-(1 << 62)))
    rows = docs.select("doc_id", "text", key.alias("_key"), F.floor(key / CHUNK_IDS).alias("chunk"))
    tops = rows.groupBy("chunk").agg(F.max("_key").alias("top"))
    # One row per chunk of ids, so a single task can order them.
    order = Window.orderBy("chunk")
    visits = stored(
        tops.select("top", F.coalesce(F.lead("chunk").over(order), F.first("chunk").over(order)).alias("host")), "chunk-tops"
    )
    return (
        rows.join(visits, F.col("_key") == F.col("top"), "left")
        .select("doc_id", "text", "_key", F.explode(F.when(F.col("host").isNull(), F.array(F.struct(F.col("chunk"), F.lit(False).alias("guest"))))
                .otherwise(F.array(F.struct(F.col("chunk"), F.lit(False).alias("guest")), F.struct(F.col("host").alias("chunk"), F.lit(True).alias("guest"))))).alias("at"))
        .select("at.chunk", "at.guest", "doc_id", "text", "_key")
        .repartition("chunk")
        .sortWithinPartitions("chunk", "guest", F.desc("_key"), "text")
        .drop("_key")
    )


def edited_text(text: str, following: str) -> str:
    """``text`` with its last half replaced by as many first characters of ``following``."""
    half = len(text) // 2
    return text[:len(text) - half] + following[:half]


_SCHEMA = (
    "doc_id long, n_chars long, edited_sha256 string, fingerprint binary, edited_fingerprint binary, "
    "near_edited double, near_next double"
)


def _compared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def emit(rows: list[tuple[int | None, str, str]]) -> pa.RecordBatch:
        ids, texts, following = zip(*rows)
        edited = [edited_text(a, b) for a, b in zip(texts, following)]
        # Within a chunk the next text is the next row's own text, so only the last one is new.
        own = sketches([*texts, following[-1]])
        after = [own[i + 1] if i + 1 == len(texts) or following[i] is texts[i + 1] else sketches([following[i]])[0] for i in range(len(texts))]
        changed = sketches(edited)
        return pa.RecordBatch.from_arrays(
            [
                pa.array(ids, pa.int64()),
                pa.array(map(len, texts), pa.int64()),
                pa.array([hashlib.sha256(t.encode()).hexdigest() for t in edited]),
                pa.array([s.tobytes() for s in own[:-1]], pa.binary()),
                pa.array([s.tobytes() for s in changed], pa.binary()),
                pa.array([resemblance(a, b) for a, b in zip(own, changed)], pa.float64()),
                pa.array([resemblance(a, b) for a, b in zip(own, after)], pa.float64()),
            ],
            ["doc_id", "n_chars", "edited_sha256", "fingerprint", "edited_fingerprint", "near_edited", "near_next"],
        )

    last, rows, chars = None, [], 0
    for batch in batches:
        for chunk, guest, doc_id, text in zip(*(batch.column(c).to_pylist() for c in ("chunk", "guest", "doc_id", "text"))):
            text = text or ""
            if last and last[0] == chunk and not last[1]:
                rows.append((last[2], last[3], text))
                chars += len(last[3])
                if chars > GROUP_CHARS:
                    yield emit(rows)
                    rows, chars = [], 0
            last = (chunk, guest, doc_id, text)
    if rows:
        yield emit(rows)


def fingerprint_neighbours(docs: DataFrame) -> DataFrame:
    """Fingerprints of every text and its edited text, and how alike they and the next text are.

    A null text counts as empty.  Rows that repeat keep their place in the order,
    so the second copy is the first one's next document.
    """
    return with_next(docs).mapInArrow(_compared, _SCHEMA)
