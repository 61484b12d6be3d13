"""Session-level helpers: shared checkpoint folder, output folders, size checks.

Iterative jobs (k-means rounds, connected components) cut their lineage with
``DataFrame.checkpoint()``, which writes to the folder the cluster names in
``spark.checkpoint.dir``.  That folder must be on shared storage so that a
lost executor does not lose the data.  Only when no folder is configured and
Spark runs in local mode do we create one, as a single-machine convenience.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

OUTPUT_DIR_CONF = "clickscope.output.dir"


def checkpoint_dir(spark: SparkSession) -> str:
    """Return the reliable checkpoint folder, setting one only in local mode."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir() or configured
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a shared folder "
            "(HDFS, S3, ...) so iterative jobs survive executor loss"
        )
    local = tempfile.mkdtemp(prefix="clickscope-checkpoint-")
    sc.setCheckpointDir(local)
    return sc.getCheckpointDir() or local


def output_root(spark: SparkSession) -> str:
    """Folder under which jobs write their tables.

    ``clickscope.output.dir`` wins; otherwise a folder beside the checkpoint
    data on the same shared storage.
    """
    configured = spark.conf.get(OUTPUT_DIR_CONF, None)
    if configured:
        return configured
    return _join(checkpoint_dir(spark), "clickscope-output")


def new_run_dir(spark: SparkSession, job: str) -> str:
    """A fresh, never reused folder for one run of ``job``."""
    return _join(output_root(spark), f"{job}-{uuid.uuid4().hex[:12]}")


def _join(base: str, name: str) -> str:
    if "://" in base:
        return base.rstrip("/") + "/" + name
    return os.path.join(base, name)


def join_path(base: str, name: str) -> str:
    """Join a folder and a name for local paths and URIs alike."""
    return _join(base, name)


def written(df: DataFrame, job: str) -> DataFrame:
    """``df`` written to a new folder of this run and read back.

    For tables that a job scans several times.  A cache would outlive the job and
    serve old rows after the input files change.
    """
    path = new_run_dir(df.sparkSession, job)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def fits_broadcast(df: DataFrame, max_rows: int) -> bool:
    """True when ``df`` has at most ``max_rows`` rows.

    Used before a broadcast join whose small side is data-dependent: the row
    count is measured (one cheap job on an already reduced table) instead of
    trusting an estimate, and callers fall back to a shuffle join beyond it.
    """
    return df.limit(max_rows + 1).count() <= max_rows


def broadcast_if_small(df: DataFrame, max_rows: int = 1_000_000) -> DataFrame:
    """Hint a broadcast only when ``df`` is measured to hold at most ``max_rows`` rows.

    Beyond the bound the plain DataFrame is returned and the join shuffles.
    """
    from pyspark.sql import functions as F

    return F.broadcast(df) if fits_broadcast(df, max_rows) else df
