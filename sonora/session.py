"""Session settings and the shared folder for durable intermediate data.

Jobs that cut lineage or save models write below the cluster's checkpoint
folder (``spark.checkpoint.dir``), never below a machine-local temporary
folder, so the data survives the loss of any executor.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

# Settings the jobs are designed around. Adaptive execution re-plans joins at
# runtime (broadcast when a side turns out small, split skewed partitions) and
# coalesces small shuffle partitions.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
}


def build_session(master: str | None = None, app_name: str = "sonora", conf: dict | None = None) -> SparkSession:
    """Create or reuse a session with the recommended settings applied."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**RECOMMENDED_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """Return the shared checkpoint folder of the session.

    The folder named by ``spark.checkpoint.dir`` wins; otherwise the folder
    already registered with ``SparkContext.setCheckpointDir``. A session with
    neither is a configuration error: there is no safe default on a cluster.
    """
    sc = spark.sparkContext
    configured = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get("spark.checkpoint.dir", None)
    current = sc.getCheckpointDir()
    if configured and not current:
        sc.setCheckpointDir(configured)
        current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    if configured:
        return configured.rstrip("/")
    raise RuntimeError(
        "No checkpoint folder: set spark.checkpoint.dir to a folder shared by the cluster"
    )


def scratch_path(spark: SparkSession, name: str) -> str:
    """A fresh, unique path below the checkpoint folder for one job's output."""
    return f"{checkpoint_root(spark)}/sonora/{name}-{uuid.uuid4().hex[:12]}"


def materialize(df: DataFrame, name: str = "materialized") -> DataFrame:
    """Cut the lineage of ``df`` by writing it as Parquet to a fresh folder
    below the shared checkpoint folder and reading it back.

    Used where a plan would otherwise be evaluated twice and both evaluations
    must see the same rows (global numbering), where a costly intermediate
    feeds several consumers, and to bound the lineage of iterative jobs. The
    written table survives the loss of any executor, and reading it back is
    columnar, so later stages read only the columns they use.
    """
    spark = df.sparkSession
    path = scratch_path(spark, name)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)
