"""Session-level settings the jobs rely on."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder named by the session.

    Reads ``spark.checkpoint.dir``; the cluster is expected to name a folder
    on shared storage there.  The SparkContext is pointed at it once.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    configured = spark.conf.get(CHECKPOINT_CONF, None)
    if configured:
        if current is None:
            sc.setCheckpointDir(configured)
        return configured.rstrip("/")
    if current is not None:
        return current.rstrip("/")
    raise RuntimeError(
        f"{CHECKPOINT_CONF} is not set; name a shared folder there so that "
        "jobs can cut lineage and streams can record their progress"
    )


def scratch_path(spark: SparkSession, purpose: str) -> str:
    """A new, unique folder below the shared checkpoint folder."""
    return f"{checkpoint_root(spark)}/{purpose}-{uuid.uuid4().hex[:12]}"


def reliable_checkpoint(df: DataFrame) -> DataFrame:
    """Materialise ``df`` in the shared checkpoint folder and cut its lineage."""
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)


def stored(df: DataFrame, purpose: str) -> DataFrame:
    """``df`` written once to the shared checkpoint folder and read back.

    Cuts the lineage, so that neither a second use nor a lost executor runs
    the steps before it again.  The files stay for as long as the returned
    DataFrame may be read; whoever owns the checkpoint folder expires them.
    """
    path = scratch_path(df.sparkSession, purpose)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
