"""Where jobs write stored and intermediate tables.

Jobs never pick a machine-local folder: intermediate and stored tables go under the shared
folder the cluster names in ``spark.checkpoint.dir`` (also the target of ``checkpoint()``).
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


def shared_dir(spark: SparkSession) -> str:
    """The shared folder the session names for checkpoints (``spark.checkpoint.dir``).

    If the setting names a folder the context does not use yet, the context is pointed at it.
    A session without one falls back to a folder under the session's warehouse
    (``spark.sql.warehouse.dir``), which a cluster keeps on shared storage.
    """
    try:
        current = spark.sparkContext.getCheckpointDir()
    except Exception:
        current = None
    if current:
        return current.rstrip("/")
    value = spark.conf.get("spark.checkpoint.dir", None)
    if not value:
        warehouse = spark.conf.get("spark.sql.warehouse.dir", None)
        if not warehouse:
            raise RuntimeError(
                "spark.checkpoint.dir is not set; jobs need a shared folder for their tables")
        value = warehouse.rstrip("/") + "/_paddock_work"
    spark.sparkContext.setCheckpointDir(value)
    return (spark.sparkContext.getCheckpointDir() or value).rstrip("/")


def workspace(spark: SparkSession, name: str) -> str:
    """A fresh folder under the shared folder for one run of a job."""
    return f"{shared_dir(spark)}/paddock/{name}-{uuid.uuid4().hex[:12]}"


def materialize(df):
    """Save ``df`` under the checkpoint folder and continue from the saved rows.

    Used where a result feeds several later steps (a count, quantiles and a join, say), so
    the work behind it runs once, and its lineage is cut.
    """
    shared_dir(df.sparkSession)
    return df.checkpoint(eager=True)
