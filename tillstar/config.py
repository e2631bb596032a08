"""Session settings the jobs rely on.

The jobs assume ANSI mode (Spark's default), adaptive query execution with skew
handling, and a UTC session time zone. ``checkpoint_dir`` reads the shared
checkpoint folder named by ``spark.checkpoint.dir``; a fallback is used only when
the session has none, as in local tests.
"""

from __future__ import annotations

import re
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.ansi.enabled": "true",
}


def apply_recommended_conf(spark: SparkSession) -> None:
    """Set the runtime SQL options the jobs are planned for."""
    for key, value in RECOMMENDED_CONF.items():
        spark.conf.set(key, value)


def checkpoint_dir(spark: SparkSession, fallback: str | None = None) -> str:
    """The shared checkpoint folder of the cluster, or a fallback where none is set.

    On a cluster the folder must be named by ``spark.checkpoint.dir``. A
    session running in local mode without one gets ``fallback`` or, failing
    that, a fresh temporary folder.
    """
    value = spark.conf.get("spark.checkpoint.dir", None)
    if not value:
        value = spark.sparkContext.getCheckpointDir()
    if not value:
        if fallback is None:
            if not re.match(r"local(\[|$)", spark.sparkContext.master):
                raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
            fallback = tempfile.mkdtemp(prefix="tillstar-checkpoints-")
        spark.sparkContext.setCheckpointDir(fallback)
        value = fallback
    elif spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(value)
    return value


def materialize(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once as Parquet under the shared checkpoint folder and read it back.

    This cuts the lineage like a checkpoint, but writes columnar files in one
    pass, so later readers prune columns and push filters into the scan.
    """
    spark = df.sparkSession
    path = f"{checkpoint_dir(spark).rstrip('/')}/{name}-{uuid.uuid4().hex}"
    df.write.parquet(path)
    return spark.read.parquet(path)
