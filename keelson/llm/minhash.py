"""Near-duplicate documents by b-bit MinHash.

Each text's word shingles give 96 minima.  Bands of four minima bring documents
together; only two bits of every minimum are kept beside them, packed into three
longs, and counting the bits in which two signatures differ estimates their
similarity, corrected for minima whose low bits agree by chance.  Pairs that may
reach the threshold are confirmed on their full shingle sets.

Texts with equal shingle sets count as one from the start.  In each bucket,
documents first meet only its most central member, the one that meets the most
documents over all its buckets; then those still outside the bucket's largest
component meet the rest, so no link between components is missed although most
pairs inside a group are never formed.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from keelson.llm.components import components
from keelson.llm.flat import RangeHash, flat_utf8, mixed, shingle_hashes, text_slices
from keelson.llm.scratch import stored

BANDS, ROWS = 24, 4  # a pair of similarity 0.8 shares no band with probability 3e-6
BITS = 2
THRESHOLD_PERCENT = 80
#: Minima of the longer signatures that documents outside their bucket's largest component get.
LONG = 768

_random = np.random.default_rng(96)
_FACTORS = _random.integers(0, 1 << 31, LONG, dtype=np.uint32) * np.uint32(2) + np.uint32(1)
_SHIFTS = _random.integers(0, 1 << 32, LONG, dtype=np.uint32)
_PAIR_MASK = 0x5555555555555555


def _signatures(width: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch):
                hashes, bounds = shingle_hashes(*flat_utf8(part.column("text")), width)
                sets = [np.unique(hashes[a:b]) for a, b in zip(bounds[:-1], bounds[1:])]
                sizes = np.array([len(s) for s in sets], dtype=np.int64)
                full = np.flatnonzero(sizes)
                rows = [pa.nulls(len(sets), pa.int64()), pa.nulls(len(sets), pa.list_(pa.int64())), pa.nulls(len(sets), pa.list_(pa.int64()))]
                if len(full):
                    flat = np.concatenate(sets)
                    starts = (np.cumsum(sizes) - sizes)[full]
                    minima = _minima(flat, starts, BANDS * ROWS)
                    whole = RangeHash(flat).ranges(starts, starts + sizes[full])
                    rows = _columns(len(sets), full, whole, _band_keys(minima), _packed_bits(minima))
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id"), pa.array(sizes), *rows], ["doc_id", "n_shingles", "set_hash", "bands", "bits"]
                )

    return run


def _minima(hashes: np.ndarray, starts: np.ndarray, n: int) -> np.ndarray:
    """Lowest value of each set under ``n`` hash functions; sets begin at ``starts``."""
    short = (hashes >> np.uint64(32)).astype(np.uint32)
    return np.stack([np.minimum.reduceat(short * f + s, starts) for f, s in zip(_FACTORS[:n], _SHIFTS[:n])], axis=1)


def _long_signatures(width: int):
    """Packed bits of ``LONG`` minima for texts that have words."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch):
                hashes, bounds = shingle_hashes(*flat_utf8(part.column("text")), width)
                bits = _packed_bits(_minima(hashes, bounds[:-1], LONG)).view(np.int64)
                yield pa.RecordBatch.from_arrays([part.column("doc_id"), pa.array(list(bits), pa.list_(pa.int64()))], ["doc_id", "bits"])

    return run


def _band_keys(minima: np.ndarray) -> np.ndarray:
    keys = np.empty((len(minima), BANDS), dtype=np.uint64)
    for band in range(BANDS):
        key = np.full(len(minima), band + 1, dtype=np.uint64)
        for row in minima[:, band * ROWS:(band + 1) * ROWS].T:
            key = mixed(key * np.uint64(0x9E3779B97F4A7C15) + row)
        keys[:, band] = key
    return keys


def _packed_bits(minima: np.ndarray) -> np.ndarray:
    """Two bits of every minimum, 32 to a long.

    Low bits of a minimum depend on low bits of its shingle only, so all bits are
    mixed first; otherwise those of small sets agree too seldom or too often.
    """
    minima = (minima ^ (minima >> np.uint32(16))) * np.uint32(0x85EBCA6B)
    minima = (minima ^ (minima >> np.uint32(13))) * np.uint32(0xC2B2AE35)
    minima ^= minima >> np.uint32(16)
    low = (minima & np.uint32((1 << BITS) - 1)).astype(np.uint64).reshape(len(minima), -1, 64 // BITS)
    return np.bitwise_or.reduce(low << np.arange(0, 64, BITS, dtype=np.uint64), axis=2)


def _columns(n: int, full: np.ndarray, whole: np.ndarray, *tables: np.ndarray) -> list[pa.Array]:
    """Arrow columns with null in the rows that have no shingles."""
    at = np.full(n, -1)
    at[full] = np.arange(len(full))
    take = pa.array(at, mask=at < 0)
    lists = [pa.FixedSizeListArray.from_arrays(pa.array(t.ravel().view(np.int64)), t.shape[1]).cast(pa.list_(pa.int64())) for t in tables]
    return [a.take(take) for a in (pa.array(whole.view(np.int64)), *lists)]


def may_reach(percent: int, a: Column, b: Column, minima: int = BANDS * ROWS) -> Column:
    """Whether packed signatures allow a similarity of ``percent``.

    The share of equal minima, less the quarter that agrees by chance, estimates the
    similarity; four standard deviations below the threshold are admitted.
    """
    unequal = sum(
        F.bit_count((a[i].bitwiseXOR(b[i])).bitwiseOR(F.shiftrightunsigned(a[i].bitwiseXOR(b[i]), 1)).bitwiseAND(F.lit(_PAIR_MASK)))
        for i in range(minima * BITS // 64)
    )
    chance = 0.5**BITS
    agree = chance + (1 - chance) * percent / 100
    return 1 - unequal / minima >= agree - 4 * (agree * (1 - agree) / minima) ** 0.5


def _confirm(width: int, percent: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch, "text_a"):
                (x, xs), (y, ys) = (shingle_hashes(*flat_utf8(part.column(c)), width) for c in ("text_a", "text_b"))
                linked = []
                for k in range(len(part)):
                    a, b = np.unique(x[xs[k]:xs[k + 1]]), np.unique(y[ys[k]:ys[k + 1]])
                    shared = len(a) + len(b) - len(np.union1d(a, b))
                    linked.append(100 * shared >= percent * (len(a) + len(b) - shared))
                yield part.select(["a", "b"]).filter(pa.array(linked, pa.bool_()))

    return run


def _links(pairs: DataFrame, texts: DataFrame, width: int, percent: int) -> DataFrame:
    """The pairs (``a, b``) whose full shingle sets reach the threshold."""
    # Only the texts of pairs are shuffled.
    paired = texts.join(stored(pairs.select(F.explode(F.array("a", "b")).alias("doc_id")).distinct(), "paired-ids"), "doc_id", "left_semi")
    with_a = pairs.join(paired.select(F.col("doc_id").alias("a"), F.col("text").alias("text_a")), "a")
    with_both = with_a.join(paired.select(F.col("doc_id").alias("b"), F.col("text").alias("text_b")), "b")
    return stored(with_both.select("a", "b", "text_a", "text_b").mapInArrow(_confirm(width, percent), "a long, b long"), "near-links")


def near_duplicate_classes(docs: DataFrame, width: int = 5, percent: int = THRESHOLD_PERCENT) -> DataFrame:
    """``doc_id, n_shingles, component_id, kept`` for every row of ``docs``.

    Documents are linked when their sets of ``width``-word shingles (A-Z folded)
    have a Jaccard similarity of ``percent`` or more; ``component_id`` is the lowest
    id that links reach, and that document is ``kept``.  A null text, or one without
    words, has no shingles and is linked with nothing.  Rows with one id are one
    document.
    """
    texts = docs.select("doc_id", "text")
    signed = stored(
        texts.mapInArrow(_signatures(width), "doc_id long, n_shingles long, set_hash long, bands array<long>, bits array<long>"), "signatures"
    )
    equal = stored(
        signed.where("n_shingles > 0").groupBy("set_hash", "n_shingles").agg(F.min("doc_id").alias("first_id")), "equal-sets"
    )
    firsts = signed.join(equal.select(F.col("first_id").alias("doc_id")).distinct(), "doc_id", "left_semi")
    members = firsts.select(F.explode("bands").alias("bucket"), "doc_id", "bits")
    sizes = members.groupBy("bucket").agg(F.count("*").alias("size")).where("size > 1")
    members = stored(members.join(sizes, "bucket"), "buckets")
    met = members.groupBy("doc_id").agg(F.sum("size").alias("met"))
    # Of equally central members the lowest is taken.
    centres = members.select("bucket", "doc_id").join(met, "doc_id").groupBy("bucket").agg(F.max(F.struct("met", (-F.col("doc_id")).alias("id")))["id"].alias("id"))
    members = stored(members.drop("size").join(centres.select("bucket", (-F.col("id")).alias("centre")), "bucket"), "centres")

    signatures = F.col("bits_a"), F.col("bits_b")
    side = lambda df, s: df.select("bucket", *(F.col(c).alias(f"{c}_{s}") for c in ("doc_id", "bits")))
    pair = [F.greatest("doc_id_a", "doc_id_b").alias("a"), F.least("doc_id_a", "doc_id_b").alias("b")]

    to_centre = side(members.where("doc_id != centre"), "a").join(side(members.where("doc_id = centre"), "b"), "bucket")
    tried = stored(to_centre.where(may_reach(percent, *signatures)).select(*pair).distinct(), "pairs")
    links = _links(tried, texts, width, percent)
    joined = components(links)

    # Documents outside the largest component of a bucket meet the bucket's other components.  In a large
    # group many are almost alike, so these meetings go by longer signatures.
    placed = members.join(joined, F.col("doc_id") == F.col("node"), "left").withColumn("part", F.coalesce("component", "doc_id"))
    placed = stored(placed.select("bucket", "doc_id", "part"), "placed")
    parts = placed.groupBy("bucket", "part").agg(F.count("*").alias("n"))
    split = parts.groupBy("bucket").agg(F.max(F.struct("n", "part"))["part"].alias("main"), F.count("*").alias("parts")).where("parts > 1")
    open_rows = stored(placed.join(split, "bucket"), "open-buckets")
    unsettled = texts.join(open_rows.select("doc_id").distinct(), "doc_id", "left_semi")
    longer = stored(unsettled.mapInArrow(_long_signatures(width), "doc_id long, bits array<long>"), "long-signatures")
    open_rows = open_rows.join(longer, "doc_id").join(firsts.select("doc_id", "bands"), "doc_id")
    known = ("doc_id", "bits", "part", "bands")
    outside = open_rows.where("part != main").select("bucket", *(F.col(c).alias(f"{c}_a") for c in known))
    others = open_rows.select("bucket", "main", *(F.col(c).alias(f"{c}_b") for c in known))
    # The first bits of a long signature are the short one, which settles most pairs.
    near = may_reach(percent, *signatures) & may_reach(percent, *signatures, LONG)
    # A pair may share many buckets and meets in one of them, once.
    once = (F.col("part_b") == F.col("main")) | (F.col("doc_id_a") < F.col("doc_id_b"))
    here = F.array_min(F.array_intersect("bands_a", "bands_b")) == F.col("bucket")
    rest = outside.join(others, "bucket").where((F.col("part_a") != F.col("part_b")) & once & near & here).select(*pair).distinct()
    more = _links(stored(rest.join(tried, ["a", "b"], "left_anti"), "pairs"), texts, width, percent)
    joined = stored(components(links.union(more)), "components")

    sets = equal.join(joined, F.col("first_id") == F.col("node"), "left").select(
        "set_hash", F.col("n_shingles").alias("_n"), F.coalesce("component", "first_id").alias("component_id")
    )
    return (
        signed.select("doc_id", "n_shingles", "set_hash")
        .join(sets.withColumnRenamed("set_hash", "_set"), (F.col("set_hash") == F.col("_set")) & (F.col("n_shingles") == F.col("_n")), "left")
        .select("doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"))
        .withColumn("kept", F.col("doc_id") == F.col("component_id"))
    )


def keep_first(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` without the later members of near-duplicate groups, with their own columns.

    Rows without an id, or whose id occurs again, are told apart by their texts and
    come after all others; of rows with one id and one text, one stays.  Columns may
    have any name, and an empty table stays empty.
    """
    shared = stored(docs.groupBy("doc_id").agg(F.count("*").alias("n")).where("n > 1 or doc_id is null").select(F.col("doc_id").alias("shared")), "shared-ids")
    row, plain = F.col("row"), shared.isEmpty()
    doc_id, text = row.getField("doc_id"), row.getField("text")
    # The row travels as one value, so its columns cannot clash with those used here.
    rows = docs.select(F.struct("*").alias("row"))
    if plain:
        rows = rows.withColumn("node", doc_id)
    else:
        by_text = F.shiftrightunsigned(F.xxhash64(doc_id, text), 2) + F.lit(1 << 62)
        again = doc_id.eqNullSafe(F.col("shared"))
        rows = rows.join(shared, again, "left_semi").withColumn("node", by_text).unionByName(
            rows.join(shared, again, "left_anti").withColumn("node", doc_id)
        )
    classes = near_duplicate_classes(rows.select(F.col("node").alias("doc_id"), text.alias("text")))
    later = stored(classes.where("not kept").select(F.col("doc_id").alias("later")).distinct(), "later-copies")
    kept = rows.join(later, F.col("node") == F.col("later"), "left_anti")
    return (kept if plain else kept.dropDuplicates(["node"])).select(*(row.getField(c).alias(c) for c in docs.columns))
