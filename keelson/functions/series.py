"""Ordered-series building blocks that never put a whole series in one task.

A window partitioned by vessel alone sends years of one vessel's rows to a
single task.  These helpers partition by ``(keys, chunk)`` instead, where the
chunk is a bounded slice of the ordering column, reduce each chunk to a small
summary, run the cross-chunk window on those summaries only, and join the
carried-in value back.  The result equals the unchunked window exactly.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_CHUNK = "_chunk"


def chunk_of(order: Column, width: int) -> Column:
    """Chunk number of an integral ordering value: floor(order / width)."""
    return F.floor(order / F.lit(width)).cast("long")


def running_last(
    df: DataFrame,
    keys: Sequence[str],
    order: str,
    setters: Sequence[str],
    chunk: Column,
    inclusive: bool = True,
    descending: bool = False,
) -> DataFrame:
    """Replace each column in ``setters`` by its last non-NULL value so far.

    ``setters`` hold a value (usually a struct, so that a NULL reading can be
    carried) on rows that set the register and NULL elsewhere.  "So far" runs
    over rows of the same ``keys`` in ``order``, up to and including the
    current row when ``inclusive``, strictly before it otherwise; with
    ``descending`` it runs from the end, which gives lead-style lookups.
    """
    keys = list(keys)
    ord_col = F.col(order).desc() if descending else F.col(order).asc()
    upper = Window.currentRow if inclusive else -1
    staged = df.withColumn(_CHUNK, chunk)
    w_local = (
        Window.partitionBy(*keys, _CHUNK)
        .orderBy(ord_col)
        .rowsBetween(Window.unboundedPreceding, upper)
    )
    local = staged.select(
        *[c for c in staged.columns if c not in setters],
        *[F.last(s, ignorenulls=True).over(w_local).alias(s) for s in setters],
    )
    pick = F.max_by if not descending else F.min_by
    summary = staged.groupBy(*keys, _CHUNK).agg(
        *[
            pick(F.col(s), F.when(F.col(s).isNotNull(), F.col(order))).alias(s)
            for s in setters
        ]
    )
    chunk_order = F.col(_CHUNK).desc() if descending else F.col(_CHUNK).asc()
    w_chunks = (
        Window.partitionBy(*keys)
        .orderBy(chunk_order)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    carry = summary.select(
        *keys,
        _CHUNK,
        *[F.last(s, ignorenulls=True).over(w_chunks).alias(f"_in_{s}") for s in setters],
    )
    joined = local.join(carry, [*keys, _CHUNK], "left")
    return joined.select(
        *[c for c in df.columns if c not in setters],
        *[F.coalesce(F.col(s), F.col(f"_in_{s}")).alias(s) for s in setters],
    )


def running_count(
    df: DataFrame,
    keys: Sequence[str],
    order: str,
    flag: str,
    chunk: Column,
    name: str,
) -> DataFrame:
    """Add ``name`` = number of rows with ``flag`` true up to and including each row."""
    keys = list(keys)
    staged = df.withColumn(_CHUNK, chunk).withColumn(
        "_inc", F.when(F.col(flag), F.lit(1)).otherwise(F.lit(0)).cast("long")
    )
    w_local = (
        Window.partitionBy(*keys, _CHUNK)
        .orderBy(F.col(order))
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    local = staged.withColumn("_local", F.sum("_inc").over(w_local))
    summary = staged.groupBy(*keys, _CHUNK).agg(F.sum("_inc").alias("_tot"))
    w_chunks = (
        Window.partitionBy(*keys)
        .orderBy(_CHUNK)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    carry = summary.select(
        *keys, _CHUNK, F.coalesce(F.sum("_tot").over(w_chunks), F.lit(0)).alias("_before")
    )
    return (
        local.join(carry, [*keys, _CHUNK], "left")
        .withColumn(name, F.col("_local") + F.col("_before"))
        .select(*df.columns, name)
    )


def previous_row(
    df: DataFrame,
    keys: Sequence[str],
    order: str,
    values: Sequence[str],
    chunk: Column,
    prefix: str = "prev_",
) -> DataFrame:
    """Add ``prefix + v`` holding each value of the previous row (lag 1)."""
    packed = df.withColumn("_row", F.struct(*[F.col(v) for v in values]))
    out = running_last(packed, keys, order, ["_row"], chunk, inclusive=False)
    return out.select(
        *[c for c in df.columns],
        *[F.col("_row").getField(v).alias(prefix + v) for v in values],
    )


def next_row(
    df: DataFrame,
    keys: Sequence[str],
    order: str,
    values: Sequence[str],
    chunk: Column,
    prefix: str = "next_",
) -> DataFrame:
    """Add ``prefix + v`` holding each value of the next row (lead 1)."""
    packed = df.withColumn("_row", F.struct(*[F.col(v) for v in values]))
    out = running_last(
        packed, keys, order, ["_row"], chunk, inclusive=False, descending=True
    )
    return out.select(
        *[c for c in df.columns],
        *[F.col("_row").getField(v).alias(prefix + v) for v in values],
    )
