"""Keyed Parquet tables: idempotent append, maintained grid, dated snapshots.

Plain Parquet has no unique key or MERGE, so these assume one writer per
table.  Keyed tables are partitioned by UTC day, so an append only reads the
keys of the days it touches; the grid is partitioned by batch, so nothing in
it is rewritten.
"""

from __future__ import annotations

import os
import time
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keelson.operators.incremental import new_keys_only
from keelson.operators.soundings import cell_centre, cell_sums

GRID_TILE_CELLS = 1000


def _exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(p)


def _remove_staging(spark: SparkSession, path: str) -> None:
    """Delete a staging folder this module created earlier in the same call."""
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(p, True)


def _rename(spark: SparkSession, src: str, dst: str) -> None:
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    s = jvm.org.apache.hadoop.fs.Path(src)
    d = jvm.org.apache.hadoop.fs.Path(dst)
    fs = s.getFileSystem(conf)
    fs.mkdirs(d.getParent())
    if not fs.rename(s, d):
        raise RuntimeError(f"could not publish {dst}")


def append_new(incoming: DataFrame, target: str, keys: list[str], order: str) -> int:
    """Append the first arrival of every key the target lacks; returns rows appended.

    The target is Parquet partitioned by ``day`` (UTC date of ``ts``); only
    the days present in ``incoming`` are read for the anti-join.  Running it
    again with the same input appends nothing, also after a run that broke off.
    """
    spark = incoming.sparkSession
    # The incoming rows are computed once; the day list and the anti-join read this copy.
    stage_dir = f"{target.rstrip('/')}_incoming_{uuid.uuid4().hex[:8]}"
    incoming.withColumn("day", F.to_date("ts")).write.parquet(stage_dir)
    staged = spark.read.parquet(stage_dir)
    days = [r[0] for r in staged.select("day").distinct().collect()]
    n = 0
    if days:
        touched = F.col("day").isin(days)
        stored = spark.read.parquet(target).where(touched) if _exists(spark, target) else staged.limit(0)
        before = stored.count()
        fresh = new_keys_only(staged, stored, keys, order).select(*staged.columns)
        # Each day's rows meet in one task, or in several where a day is large, so a day gets few files.
        fresh.hint("rebalance", F.col("day")).write.mode("append").partitionBy("day").parquet(target)
        n = spark.read.parquet(target).where(touched).count() - before
    _remove_staging(spark, stage_dir)
    return n


def replace_rows(incoming: DataFrame, target: str, keys: list[str]) -> None:
    """Put ``incoming`` (one row per key) in the place of the target's rows with the same keys.

    Only the days that ``incoming`` touches are rewritten, from a staged copy.
    """
    spark = incoming.sparkSession
    stage_dir = f"{target.rstrip('/')}_staging_{uuid.uuid4().hex[:8]}"
    incoming = incoming.withColumn("day", F.to_date("ts"))
    stored = spark.read.parquet(target)
    others = stored.join(incoming.select("day").distinct(), "day", "left_semi").join(incoming, keys, "left_anti")
    others.unionByName(incoming.select(*stored.columns)).write.parquet(stage_dir)
    spark.read.parquet(stage_dir).write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("day").parquet(target)
    _remove_staging(spark, stage_dir)


def read_keyed(spark: SparkSession, target: str) -> DataFrame:
    return spark.read.parquet(target)


def publish_snapshot(df: DataFrame, root: str, version: str) -> None:
    """Write ``df`` as dated version ``version``, then move the current pointer to it.

    Neither data nor pointers are ever overwritten: publishing a date again
    writes a new edition beside the old one, and readers of the old edition are
    not disturbed.  An edition counts once its completely written pointer has
    been renamed into ``pointers/``, under a name that sorts after all earlier ones.
    """
    spark = df.sparkSession
    edition = f"{time.time_ns():020d}"
    df.withColumn("version", F.lit(version).cast("date")).withColumn("edition", F.lit(f"e{edition}")).write.mode(
        "append"
    ).partitionBy("version", "edition").parquet(os.path.join(root, "versions"))
    tmp = os.path.join(root, f"_pointer_{uuid.uuid4().hex[:8]}")
    spark.createDataFrame([(f"{version} e{edition}",)], "value STRING").coalesce(1).write.mode("overwrite").text(tmp)
    _rename(spark, tmp, os.path.join(root, "pointers", edition))


def _published(spark: SparkSession, root: str) -> DataFrame:
    """Newest published edition of every version date."""
    parts = F.split("value", " ")
    pointers = spark.read.text(os.path.join(root, "pointers", "*"))
    return pointers.groupBy(parts[0].cast("date").alias("version")).agg(F.max(parts[1]).alias("edition"))


def read_versions(spark: SparkSession, root: str) -> DataFrame:
    """Every published version, with its ``version`` date."""
    stored = spark.read.parquet(os.path.join(root, "versions"))
    return stored.join(_published(spark, root), ["version", "edition"]).select(*(c for c in stored.columns if c != "edition"))


def read_current(spark: SparkSession, root: str) -> DataFrame:
    """The version the current pointer names."""
    version = _published(spark, root).orderBy(F.col("edition").desc()).first()["version"]
    return read_versions(spark, root).where(F.col("version") == F.lit(version))


def grid_tile(iy: F.Column, ix: F.Column) -> F.Column:
    return F.concat_ws("_", F.floor(iy / GRID_TILE_CELLS), F.floor(ix / GRID_TILE_CELLS))


def _merged_grid(spark: SparkSession, store: str) -> tuple[DataFrame | None, DataFrame]:
    """Sums merged last, if any, and the sums of batches that came after them."""
    cells = spark.read.parquet(os.path.join(store, "cells"))
    path = os.path.join(store, "merged")
    if not _exists(spark, path):
        return None, cells
    newest = spark.read.parquet(path)
    newest = newest.where(F.col("merge") == F.lit(newest.agg(F.max("merge")).first()[0]))
    done = newest.where("batch is not null").select("batch")
    return newest.where("batch is null").drop("merge", "batch"), cells.join(done, "batch", "left_anti")


def _add_up(cells: DataFrame) -> DataFrame:
    return cells.groupBy("iy", "ix").agg(
        F.sum("sum_depth_m").cast("decimal(20,2)").alias("sum_depth_m"), F.sum("n").alias("n"), F.max("max_ts").alias("max_ts")
    )


def merge_grid(spark: SparkSession, store: str) -> None:
    """Add up the stored batches, so that readers need not.

    The sums and the names of the batches in them are one new partition, put in
    place at once; readers take the newest one and whatever batches it lacks.
    """
    total = _add_up(_cells(spark, store)).withColumn("batch", F.lit(None).cast("string"))
    names = spark.read.parquet(os.path.join(store, "cells")).select("batch").distinct()
    names = names.select(*(F.lit(None).cast(t).alias(c) for c, t in total.dtypes if c != "batch"), "batch")
    total.unionByName(names).withColumn("merge", F.lit(f"m{time.time_ns():020d}")).write.mode("overwrite").option(
        "partitionOverwriteMode", "dynamic"
    ).partitionBy("merge").parquet(os.path.join(store, "merged"))


def _cells(spark: SparkSession, store: str) -> DataFrame:
    merged, later = _merged_grid(spark, store)
    later = later.drop("batch")
    return later if merged is None else merged.unionByName(later)


def maintain_grid(soundings: DataFrame, store: str, batch_id: str, merge_after: int = 32) -> bool:
    """Add a batch of soundings to the stored grid of sums, counts and newest times.

    Each batch's sums are one partition named after the batch, put in place by
    a single rename; readers add the partitions up.  A batch is therefore in
    the grid wholly and once, or not at all, wherever a run breaks off.
    Once ``merge_after`` batches have come in since the last merge, they are merged.
    Returns False when the batch was there already.
    """
    spark = soundings.sparkSession
    cells_path = os.path.join(store, "cells")
    label = f"b{batch_id}"
    if _exists(spark, cells_path) and not spark.read.parquet(cells_path).where(F.col("batch") == label).isEmpty():
        return False
    cell_sums(soundings).withColumn("batch", F.lit(label)).write.mode("overwrite").option(
        "partitionOverwriteMode", "dynamic"
    ).partitionBy("batch").parquet(cells_path)
    if _merged_grid(spark, store)[1].select("batch").distinct().count() >= merge_after:
        merge_grid(spark, store)
    return True


def read_grid(spark: SparkSession, store: str) -> DataFrame:
    return _add_up(_cells(spark, store)).select(
        "iy",
        "ix",
        "sum_depth_m",
        "n",
        "max_ts",
        (F.col("sum_depth_m").cast("double") / F.col("n")).alias("mean_depth_m"),
    )


__all__ = [
    "append_new",
    "cell_centre",
    "maintain_grid",
    "merge_grid",
    "publish_snapshot",
    "read_current",
    "read_grid",
    "read_keyed",
    "read_versions",
    "replace_rows",
]
