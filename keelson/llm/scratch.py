"""Intermediate tables of the corpus operators, kept in the cluster's shared folder."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from keelson.session import checkpoint_root


def scratch_path(spark: SparkSession, name: str) -> str:
    """A new folder name under the shared checkpoint folder; nothing is created yet."""
    return f"{checkpoint_root(spark).rstrip('/')}/{name}-{uuid.uuid4().hex[:12]}"


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` as Parquet to the shared folder and read it back.

    This cuts the lineage: work below is not repeated when several later steps
    read the table, nor when an executor is lost, and Spark knows the table's
    size when it plans the joins that follow.
    """
    path = scratch_path(df.sparkSession, name)
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
