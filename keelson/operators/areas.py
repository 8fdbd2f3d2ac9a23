"""Connected areas of grid cells: charted bottom that no vessel has sounded.

Cells are first joined to pieces inside square tiles, each a small task.  Only
pieces that meet across a tile's edge go on to the link table, so an
area may span any number of tiles.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keelson.functions.graph import components
from keelson.operators.soundings import cell_id
from keelson.session import checkpoint_root

AREA_CELLS_PER_DEGREE = 200
TILE_CELLS = 256
# Cells are numbered iy * ROW + ix.  Columns stay far below ROW / 2, so numbers order by row, then column.
ROW = 1_000_000


def _pieces(pdf: pd.DataFrame) -> pd.DataFrame:
    """Name every cell of a tile after the lowest cell that it reaches over shared sides."""
    pdf = pdf.sort_values("cell")
    cell = pdf["cell"].to_numpy()
    left, right = [], []
    for step in (1, ROW):
        at = np.minimum(np.searchsorted(cell, cell + step), len(cell) - 1)
        meets = np.flatnonzero(cell[at] == cell + step)
        left.append(meets)
        right.append(at[meets])
    a, b = np.concatenate(left), np.concatenate(right)
    root = np.arange(len(cell))
    while (root[a] != root[b]).any():
        low = np.minimum(root[a], root[b])
        np.minimum.at(root, np.maximum(root[a], root[b]), low)
        while (root != root[root]).any():
            root = root[root]
    return pd.DataFrame({"cell": cell, "piece": cell[root], "_cm": pdf["_cm"].to_numpy()})


def unsurveyed_areas(soundings: DataFrame, per_degree: int = AREA_CELLS_PER_DEGREE) -> DataFrame:
    """Areas of cells with chart soundings and no vessel soundings, joined over shared sides.

    ``soundings`` come from ``merge_soundings``; rows without position or depth
    count for nothing.  An area is named by its lowest row and, there, its
    lowest column.
    """
    checkpoint_root(soundings.sparkSession)
    known = soundings.where("lat is not null and lng is not null and depth_m is not null")
    number = cell_id(F.col("lat"), per_degree) * ROW + cell_id(F.col("lng"), per_degree)
    charted = F.when(F.col("source") == "chart", (F.col("depth_m") * 100).cast("long"))
    unsounded = (
        known.groupBy(number.alias("cell"))
        .agg(F.min(charted).alias("_cm"), F.max(F.col("source") == "vessel").alias("_sounded"))
        .where(~F.col("_sounded") & F.col("_cm").isNotNull())
    )
    iy = F.floor((F.col("cell") + ROW // 2) / F.lit(ROW)).cast("long")
    ix = F.col("cell") - iy * ROW
    tile = [F.floor(i / F.lit(TILE_CELLS)).alias(n) for i, n in ((iy, "_ty"), (ix, "_tx"))]
    pieces = (
        unsounded.select("cell", "_cm", *tile)
        .groupBy("_ty", "_tx")
        .applyInPandas(_pieces, "cell long, piece long, _cm long")
        .select("*", iy.alias("iy"), ix.alias("ix"))
        .checkpoint()
    )
    # The cells above a tile's top row and right of its last column lie in the next tiles.
    over = [
        pieces.where(F.pmod(F.col(i) + 1, F.lit(TILE_CELLS)) == 0).select(F.col("piece").alias("a"), (F.col("cell") + step).alias("cell"))
        for i, step in (("iy", ROW), ("ix", 1))
    ]
    seams = over[0].union(over[1]).join(pieces.select("cell", F.col("piece").alias("b")), "cell").select("a", "b")
    sums = pieces.groupBy("piece").agg(
        F.count("*").alias("n"), F.max("iy").alias("top"), F.min("ix").alias("west"), F.max("ix").alias("east"), F.min("_cm").alias("_cm")
    )
    joined = sums.join(components(seams).withColumnRenamed("node", "piece"), "piece", "left")
    return (
        joined.groupBy(F.coalesce("component", "piece").alias("cell"))
        .agg(
            F.sum("n").alias("n_cells"),
            F.max("top").alias("max_iy"),
            F.min("west").alias("min_ix"),
            F.max("east").alias("max_ix"),
            (F.min("_cm").cast("decimal(10,0)") / 100).cast("decimal(6,2)").alias("min_depth_m"),
        )
        .select(iy.alias("iy"), ix.alias("ix"), "n_cells", "max_iy", "min_ix", "max_ix", "min_depth_m")
    )
