"""Session settings and the shared working folder.

Jobs that cut lineage or publish snapshots write below the folder the
cluster names in ``spark.checkpoint.dir``.  A local session without that
setting (tests, a laptop) gets a fresh private folder.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    # Adaptive execution re-plans joins from measured sizes (a side is
    # broadcast only when its measured size is under
    # spark.sql.autoBroadcastJoinThreshold), coalesces small shuffle
    # partitions and splits skewed ones, e.g. the join of a hot search point
    # back to its requests.
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "128m",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Runtime bloom filters shrink the large side of selective joins (bed
    # status against rooms in range, detail pages against requested ids).
    "spark.sql.optimizer.runtime.bloomFilter.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
}


def build_session(master: str = "local[*]", app: str = "carepulse",
                  shuffle_partitions: int | None = None, conf: dict | None = None) -> SparkSession:
    """A session with the settings the jobs are tuned for."""
    b = SparkSession.builder.master(master).appName(app)
    for k, v in {**RECOMMENDED_CONF, **(conf or {})}.items():
        b = b.config(k, v)
    if shuffle_partitions:
        b = b.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    return b.getOrCreate()


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def work_dir(spark: SparkSession) -> str:
    """The shared folder for checkpoints and snapshots.

    Reads ``spark.checkpoint.dir``; only a local session without the setting
    gets a new private folder, which is then recorded on the session.
    """
    d = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if d:
        return d.rstrip("/")
    if not _is_local(spark):
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
    d = tempfile.mkdtemp(prefix="carepulse-")
    spark.conf.set("spark.checkpoint.dir", d)
    spark.sparkContext.setCheckpointDir(d)
    return d


def new_output_dir(spark: SparkSession, kind: str) -> str:
    """A fresh, never-reused folder below the work folder for one output."""
    return f"{work_dir(spark)}/{kind}/{uuid.uuid4().hex}"


def materialize(df, kind: str = "stage"):
    """Cut lineage by writing ``df`` as a table in the shared work folder.

    Used where one parsed input feeds several branches of a job, so the
    expensive parse runs once (a single pass, unlike an RDD checkpoint of an
    unpersisted plan) and a lost executor never replays it.
    """
    spark = df.sparkSession
    out = new_output_dir(spark, kind)
    df.write.parquet(out)
    return spark.read.parquet(out)
