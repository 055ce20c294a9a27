"""The shared work folder: where jobs write their outputs and cut long lineages.

On a cluster every executor and the driver must see the same folder, so the root is the one the
session names for checkpoints (``spark.checkpoint.dir``), or failing that its warehouse folder.
Each job run writes into a fresh sub-folder, so concurrent or repeated runs never touch each
other's files.
"""

from __future__ import annotations

import time
import uuid

from pyspark.sql import DataFrame, SparkSession


def shared_root(spark: SparkSession) -> str:
    """The session's shared folder for job data: its checkpoint folder, else its warehouse.

    On a cluster a warehouse on a local path is refused, as each executor would write to its own disk.
    """
    root = None
    try:
        root = spark.sparkContext.getCheckpointDir()
    except Exception:
        root = None
    if not root:
        root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.conf.get("spark.sql.warehouse.dir")
        if is_machine_local(root, spark.sparkContext.master):
            raise RuntimeError("set spark.checkpoint.dir to a folder that all executors share")
    return root.rstrip("/")


def is_machine_local(path: str, master: str) -> bool:
    """Whether each machine of the cluster would see another folder under ``path``, as far as the address tells."""
    return path.startswith(("/", "file:")) and not master.startswith("local")


def run_folder(spark: SparkSession, job: str) -> str:
    """A new, unused folder under the shared root for one run of ``job``."""
    stamp = time.strftime("%Y%m%d-%H%M%S", time.gmtime())
    return f"{shared_root(spark)}/rankstats/{job}/{stamp}-{uuid.uuid4().hex[:12]}"


def materialize(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` as Parquet at a new ``path`` and return a DataFrame reading it back.

    This runs the plan once and cuts its lineage: later actions (several sinks, a check and a
    result) read the written files instead of recomputing from the sources, and a lost executor
    costs a re-read, not a recomputation.
    """
    df.write.mode("errorifexists").parquet(path)
    return df.sparkSession.read.parquet(path)
