"""Intermediate results, kept in the shared folder that the cluster names in spark.checkpoint.dir.

A written table outlives any executor and has no lineage. It also has a measured size, which is
what Spark checks before it broadcasts one side of a join.
"""

import tempfile
from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor
from functools import cache
from typing import Any
from uuid import uuid4

from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, Observation, SparkSession

CHECKPOINT_SETTING = "spark.checkpoint.dir"


@cache
def _local_temp_folder() -> str:
    return "file:" + tempfile.mkdtemp(prefix="tunetally-")


def get_checkpoint_folder(spark: SparkSession) -> str:
    """Return the session's checkpoint directory. It must be configured except in local mode."""
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if sc.master.startswith("local"):
        return _local_temp_folder()
    raise RuntimeError(
        f"set {CHECKPOINT_SETTING} to a folder that every executor can reach"
    )


def new_scratch_path(spark: SparkSession, purpose: str) -> str:
    """Return a unique path under this application's subdirectory of the checkpoint directory."""
    app_id = spark.sparkContext.applicationId
    return f"{get_checkpoint_folder(spark)}/tunetally-{app_id}/{purpose}-{uuid4().hex}"


def materialize(rows: DataFrame, divided_by: str | None = None) -> DataFrame:
    """Write `rows` to Parquet, optionally partitioned by `divided_by`, and read them back."""
    path = new_scratch_path(rows.sparkSession, "step")
    rows.write.parquet(path, partitionBy=divided_by)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def materialize_concurrently(
    dfs: Sequence[DataFrame], divided_by: str | None = None
) -> list[DataFrame]:
    """Run `materialize` on several DataFrames concurrently."""
    with ThreadPoolExecutor() as pool:
        futures = [
            pool.submit(
                inheritable_thread_target(df.sparkSession)(materialize), df, divided_by
            )
            for df in dfs
        ]
        return [future.result() for future in futures]


def materialize_and_aggregate(
    rows: DataFrame, agg_expr: Column
) -> tuple[DataFrame, Any]:
    """Materialize `rows` and compute one small aggregate over them in the same pass."""
    observation = Observation()
    materialized_df = materialize(rows.observe(observation, agg_expr.alias("measure")))
    return materialized_df, observation.get["measure"]
