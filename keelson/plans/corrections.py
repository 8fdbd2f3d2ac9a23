"""Late navigation rows worked into the stored soundings, with a report of what they change.

Under the job's folder, ``seconds`` holds every stored second with the depth gate's
verdict, by day; its soundings are the rows with verdict ``keep``.
``gate_chunks`` holds the gate's state at both ends of every hour, one partition per batch.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keelson.operators import depth as D
from keelson.operators.incremental import new_keys_only
from keelson.sources import store

SECOND = ["vessel_id", "ts"]
COLUMNS = [*SECOND, "rec_id", "lat", "lng", "depth_m"]
CHUNK = ["vessel_id", "_chunk"]


def _complete(spark: SparkSession, path: str) -> bool:
    return store._exists(spark, os.path.join(path, "_SUCCESS"))


def _stage(nav: DataFrame, out: str, folder: str) -> None:
    """Write what the rows of ``nav`` change: seconds with a new verdict, and the hours walked."""
    spark = nav.sparkSession
    rows = nav.select(*COLUMNS)
    stored = known = None
    if _complete(spark, os.path.join(out, "seconds")):
        # The gate only walks forward, so days before the first of these rows are not read.
        first_day = rows.agg(F.min(F.to_date("ts"))).first()[0]
        stored = spark.read.parquet(os.path.join(out, "seconds")).where(F.col("day") >= F.lit(first_day))
        states = spark.read.parquet(os.path.join(out, "gate_chunks"))
        newest = F.max_by(F.struct("entry_state", "exit_state"), "batch").alias("s")
        known = states.groupBy(*CHUNK).agg(newest).select(*CHUNK, "s.*")
    fresh = new_keys_only(rows, rows.limit(0) if stored is None else stored, SECOND, "rec_id")
    fresh = fresh.withColumn("_was", F.lit(None).cast("string")).checkpoint()
    seconds = fresh if stored is None else fresh.unionByName(stored.select(*COLUMNS, F.col("verdict").alias("_was")))
    points = D.in_gate_chunks(seconds)
    verdicts, states = D.rewalk_gate(points, D.in_gate_chunks(fresh).select(*CHUNK).distinct(), known)
    changed = points.join(verdicts, [*CHUNK, "ts"]).where(~F.col("verdict").eqNullSafe(F.col("_was")))
    changed.select(*COLUMNS, "verdict", "_was").write.mode("overwrite").parquet(os.path.join(folder, "seconds"))
    states.select(*CHUNK, "entry_state", "exit_state").write.mode("overwrite").parquet(os.path.join(folder, "states"))


def amend_soundings(nav: DataFrame, out: str, batch: int) -> DataFrame:
    """Take in navigation rows of any age; returns the soundings this adds and removes.

    Afterwards the stored soundings equal those of one run over all rows so far.  Of
    several rows of a second the first taken in counts, so taking in rows again
    changes nothing.  ``batch`` numbers rise from call to call.  A call
    that broke off is repeated with its number: it goes on with the changes it had
    written, and returns the same report.
    """
    spark = nav.sparkSession
    D.checkpoint_root(spark)
    folder = os.path.join(out, "changes", str(batch))
    # The states are written last, so with them the changes are complete.
    if not _complete(spark, os.path.join(folder, "states")):
        _stage(nav, out, folder)
    changed, states = (spark.read.parquet(os.path.join(folder, n)) for n in ("seconds", "states"))
    target = os.path.join(out, "seconds")
    if not _complete(spark, target):
        by_day = changed.drop("_was").withColumn("day", F.to_date("ts"))
        by_day.hint("rebalance", F.col("day")).write.mode("overwrite").partitionBy("day").parquet(target)
    elif not changed.isEmpty():
        store.replace_rows(changed.drop("_was"), target, SECOND)
    states.withColumn("batch", F.lit(batch).cast("long")).write.mode("overwrite").option(
        "partitionOverwriteMode", "dynamic"
    ).partitionBy("batch").parquet(os.path.join(out, "gate_chunks"))
    was, now = F.coalesce(F.col("_was") == "keep", F.lit(False)), F.col("verdict") == "keep"
    return changed.where(was != now).select(*SECOND, F.when(now, "added").otherwise("removed").alias("action"), "lat", "lng", "depth_m")


def stored_soundings(spark: SparkSession, out: str) -> DataFrame:
    """The soundings as they stand after the batches so far."""
    return spark.read.parquet(os.path.join(out, "seconds")).where("verdict = 'keep'").select(*SECOND, "lat", "lng", "depth_m")
