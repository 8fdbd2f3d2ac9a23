"""Packing documents into token sequences with a grouping genetic algorithm.

Pieces are dealt into blocks of bounded size.  Several islands evolve packings of
each block: a child takes whole well-filled bins from one parent, the other
parent's bins that share a document with them are dissolved, and the displaced
documents go back by best fit.  Between epochs every island's best packing
migrates to the next island of its block.  Documents of bins that stay under-filled
meet documents of other blocks in a second pass.
"""

from __future__ import annotations

import zlib
from bisect import bisect_left, insort
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keelson.llm.flat import text_slices
from keelson.llm.scratch import stored
from keelson.llm.shards import END_ID
from keelson.llm.tokens import piece_encoder

CAPACITY = 2048
BLOCK_PIECES = 1500
ISLANDS = 3
EPOCHS = 2
CHILDREN = 8
POPULATION = 4
#: Bins filled below this share are dissolved for the second pass.
WELL_FILLED = 0.995


def token_pieces(docs: DataFrame, tokenizer: str, capacity: int = CAPACITY) -> DataFrame:
    """Cut every document's ids (text ids, then id 0) into pieces of at most ``capacity``.

    Only documents longer than ``capacity`` are cut; their first piece takes the
    remainder, the others are full.  A null or empty text is one piece of one id.
    """

    def pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = piece_encoder(tokenizer)
        for batch in batches:
            for part in text_slices(batch):
                rows = []
                ids = encoder.encode([t or "" for t in part.column("text").to_pylist()])
                for doc_id, tokens in zip(part.column("doc_id").to_pylist(), ids):
                    tokens += END_ID
                    total = len(tokens) // 4
                    cuts = [0, *range((total - 1) % capacity + 1, total + 1, capacity)]
                    for k, (a, b) in enumerate(zip(cuts, cuts[1:])):
                        rows.append((doc_id, k, a, b - a, zlib.crc32(tokens[4 * a:4 * b])))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, t) for c, t in zip(zip(*rows), (pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64()))],
                    ["doc_id", "piece", "start", "length", "ids_crc32"],
                )

    return docs.select("doc_id", "text").mapInArrow(pieces, "doc_id long, piece int, start long, length long, ids_crc32 long")


class Packing:
    """Bins of item numbers, their free room, and a list of bins ordered by room for best fit."""

    def __init__(self, sizes: list[int], capacity: int):
        self.sizes, self.capacity = sizes, capacity
        self.bins: list[list[int]] = []
        self.room: list[int] = []
        self.order: list[tuple[int, int]] = []

    def add_bin(self, items: list[int]) -> None:
        self.bins.append(items)
        self.room.append(self.capacity - sum(self.sizes[i] for i in items))
        insort(self.order, (self.room[-1], len(self.bins) - 1))

    def place(self, items: list[int]) -> Packing:
        """Put each item into the fullest bin that still takes it."""
        sizes, order, room, bins = self.sizes, self.order, self.room, self.bins
        for i in items:
            at = bisect_left(order, (sizes[i], -1))
            if at == len(order):
                self.add_bin([i])
                continue
            _, b = order.pop(at)
            bins[b].append(i)
            room[b] -= sizes[i]
            insort(order, (room[b], b))
        return self

    def cost(self) -> tuple[int, int]:
        """Number of bins; among equals, packings with some bins full and others empty come first."""
        return len(self.bins), -sum((self.capacity - r) ** 2 for r in self.room)


def cross(a: Packing, b: Packing, rng: np.random.Generator) -> Packing:
    """Whole well-filled bins of ``b`` enter ``a``; what they displace is placed by best fit."""
    share = rng.uniform(0.2, 0.8)
    full_first = sorted(range(len(b.bins)), key=lambda k: b.room[k] + rng.integers(0, 9))
    gift = [b.bins[k] for k in full_first[:max(1, int(share * len(full_first)))]]
    taken = {i for items in gift for i in items}
    child = Packing(a.sizes, a.capacity)
    displaced = []
    keep = []
    for k, items in enumerate(a.bins):
        # A bin that repeats a document goes; so do the emptiest, whose documents may fit better elsewhere.
        if taken.isdisjoint(items) and a.room[k] <= a.capacity * (1 - WELL_FILLED):
            keep.append(items)
        else:
            displaced += [i for i in items if i not in taken]
    for items in gift + keep:
        child.add_bin(list(items))
    displaced.sort(key=lambda i: -a.sizes[i])
    return child.place(displaced)


def evolve(sizes: np.ndarray, given: list[np.ndarray], seed: int, capacity: int = CAPACITY, children: int = CHILDREN) -> np.ndarray:
    """Bin number of every item after evolving a small population that starts from ``given`` packings."""
    rng, plain = np.random.default_rng(seed), sizes.tolist()
    people = []
    for labels in given:
        packing = Packing(plain, capacity)
        by_bin = np.argsort(labels, kind="stable")
        for items in np.split(by_bin, np.flatnonzero(np.diff(labels[by_bin])) + 1):
            packing.add_bin(items.tolist())
        people.append(packing)
    if not people:
        people.append(Packing(plain, capacity).place(np.argsort(-sizes, kind="stable").tolist()))
    while len(people) < POPULATION:
        noise = sizes * rng.uniform(0.9, 1.1, len(sizes))
        people.append(Packing(plain, capacity).place(np.argsort(-noise, kind="stable").tolist()))
    bound = -(-int(sizes.sum()) // capacity)
    people.sort(key=Packing.cost)
    for _ in range(children):
        if len(people[0].bins) <= bound:
            break
        a, b = rng.choice(len(people), 2, replace=False)
        people.append(cross(people[a], people[b], rng))
        people.sort(key=Packing.cost)
        people.pop()
    labels = np.empty(len(sizes), dtype=np.int64)
    for k, items in enumerate(people[0].bins):
        labels[items] = k
    return labels


def _epoch(frame: pd.DataFrame, capacity: int) -> pd.DataFrame:
    """One island's epoch: its own best packing and its neighbour's, evolved further."""
    wide = frame.pivot(index="item", columns="origin", values="bin").sort_index()
    items = frame.drop_duplicates("item").sort_values("item")
    given = [wide[c].to_numpy(dtype=np.int64) for c in wide.columns if (wide[c] >= 0).all()]
    block, island = int(frame["block"].iat[0]), int(frame["island"].iat[0])
    labels = evolve(items["length"].to_numpy(dtype=np.int64), given, seed=block * 31 + island + 1000 * len(given), capacity=capacity)
    return pd.DataFrame({
        "block": block, "island": island, "item": items["item"].to_numpy(), "length": items["length"].to_numpy(),
        "bin": labels, "bins": labels.max() + 1,
    })


def _packed(items: DataFrame, capacity: int) -> DataFrame:
    """``item``, ``length``, ``sequence_id``, ``offset`` and ``filled`` for items (``item``, ``length``)."""
    blocks = F.lit(items.count() // BLOCK_PIECES + 1)
    state = items.select(
        F.pmod(F.xxhash64("item"), blocks).alias("block"), F.explode(F.array(*map(F.lit, range(ISLANDS)))).alias("island"),
        "item", "length", F.lit(-1).cast("long").alias("bin"), F.lit(0).alias("origin"),
    )
    for epoch in range(EPOCHS):
        if epoch:
            # Every island keeps its best packing and gets that of the island before it.
            state = state.select(
                "block", "item", "length", "bin",
                F.posexplode(F.array(F.col("island"), F.pmod(F.col("island") + 1, F.lit(ISLANDS)))).alias("origin", "island"),
            )
        state = state.groupBy("block", "island").applyInPandas(
            lambda frame: _epoch(frame, capacity), "block long, island int, item long, length long, bin long, bins long"
        )
    best = state.groupBy("block").applyInPandas(_best_island, "item long, length long, sequence_id long, offset long, filled long")
    return stored(best, "packed")


def _best_island(frame: pd.DataFrame) -> pd.DataFrame:
    """The packing with the fewest bins; a sequence is named after its lowest item."""
    first = frame.sort_values(["bins", "island"])["island"].iat[0]
    rows = frame[frame["island"] == first].sort_values(["bin", "item"])
    bins = rows.groupby("bin")
    return pd.DataFrame({
        "item": rows["item"], "length": rows["length"], "sequence_id": bins["item"].transform("min"),
        "offset": bins["length"].cumsum() - rows["length"], "filled": bins["length"].transform("sum"),
    })


def pack_documents(docs: DataFrame, tokenizer: str, capacity: int = CAPACITY) -> DataFrame:
    """Every piece of every document with its place in a sequence of at most ``capacity`` ids.

    Columns ``doc_id, piece, start, length, ids_crc32, sequence_id, offset``.
    Repeated rows are packed as often as they occur; an empty table packs nothing.
    """
    # The numbering of rows has to outlive a lost executor, so it is stored with them.
    pieces = stored(token_pieces(docs, tokenizer, capacity).withColumn("item", F.monotonically_increasing_id()), "pieces")
    first = _packed(pieces.where(F.col("length") < capacity).select("item", "length"), capacity)
    settled = F.col("filled") >= int(capacity * WELL_FILLED)
    second = _packed(first.where(~settled).select("item", "length"), capacity)
    full = pieces.where(F.col("length") == capacity).select("item", F.col("item").alias("sequence_id"), F.lit(0).cast("long").alias("offset"))
    placed = full.unionByName(first.where(settled).unionByName(second).select("item", "sequence_id", "offset"))
    return pieces.join(placed, "item").select("doc_id", "piece", "start", "length", "ids_crc32", "sequence_id", "offset")
