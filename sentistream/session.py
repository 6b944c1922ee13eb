"""Session settings and the shared work folder.

Jobs that cut lineage or keep state (checkpoints, model versions, stream
progress) write under the folder the cluster names in ``spark.checkpoint.dir``.
It is read from the session, never invented: on a cluster it must be shared
storage that survives the loss of any executor.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
}


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder of this session; fails if none is set."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    conf = sc.getConf().get("spark.checkpoint.dir", None)
    if not conf:
        raise RuntimeError(
            "spark.checkpoint.dir is not set: iterative and streaming jobs need a shared folder "
            "to checkpoint to (set it on the cluster or with SparkContext.setCheckpointDir)"
        )
    sc.setCheckpointDir(conf)
    return (sc.getCheckpointDir() or conf).rstrip("/")


def new_work_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder under the checkpoint root for one run of one job."""
    return f"{checkpoint_root(spark)}/{name}-{uuid.uuid4().hex[:12]}"


def materialize(df: DataFrame, name: str = "table") -> DataFrame:
    """Compute ``df`` once into a Parquet table under the checkpoint root and read it back.

    This cuts lineage like a reliable checkpoint but computes the plan only
    once, and later filters on the table are pushed into its scan.
    """
    path = new_work_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)
