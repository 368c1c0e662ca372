"""Intermediate results and job outputs in the cluster's shared folder.

Everything here is written to reliable storage, so staged results survive executor loss.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import Column, DataFrame, SparkSession

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"


def get_shared_folder(spark: SparkSession) -> str:
    """Return the folder accessible to all executors. Only a local session may leave it unconfigured."""
    context = spark.sparkContext
    folder = spark.conf.get(SHARED_FOLDER_SETTING, None) or context.getCheckpointDir()
    if not folder:
        if not context.master.startswith("local"):
            raise RuntimeError(
                f"set {SHARED_FOLDER_SETTING} to a folder that every executor can reach"
            )
        folder = tempfile.mkdtemp(prefix="modelyard-")
    if context.getCheckpointDir() is None:
        context.setCheckpointDir(folder)
    return folder.rstrip("/")


def resolve_output_folder(
    spark: SparkSession, output: str | None, job_name: str
) -> str:
    """Return ``output`` if given, otherwise a unique folder path for this run of the job."""
    return (
        output.rstrip("/")
        if output
        else f"{get_shared_folder(spark)}/modelyard/{job_name}-{uuid.uuid4().hex}"
    )


def stage(df: DataFrame) -> DataFrame:
    """Checkpoint ``df``, computing it once and truncating its lineage, for reuse by several downstream steps."""
    get_shared_folder(df.sparkSession)
    return df.checkpoint()


def stage_with_total(df: DataFrame, agg_expr: Column) -> tuple[DataFrame, int]:
    """Stage ``df`` and compute an integer aggregate over it in the same pass. A null aggregate is returned as 0.

    The write tasks accumulate the aggregate, and each partition is counted once regardless of retries.
    """
    observed = df.observe("staged", agg_expr.cast("bigint").alias("total"))
    staged = stage(observed)
    # An ``Observation`` would wait for a listener event, which a busy cluster may drop.
    return (
        staged,
        observed._jdf.queryExecution().observedMetrics().apply("staged").get(0) or 0,
    )
