"""Where jobs write their tables and checkpoints.

Jobs write under the shared folder the cluster names in
``spark.checkpoint.dir``, so every executor sees the same files and a lost
executor never takes written output with it.  Only a local session without
that setting gets a fresh private folder; a cluster session without it is an
error, because a machine-local folder would not be visible to other nodes.
"""

from __future__ import annotations

import hashlib
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

_CHECKPOINT_KEY = "spark.checkpoint.dir"
_ROOT_NAME = "cohortlens"


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def _configured(spark: SparkSession) -> str | None:
    """The session's ``spark.checkpoint.dir`` setting, or None when it is unset or empty."""
    value = spark.conf.get(_CHECKPOINT_KEY, None) or spark.sparkContext.getConf().get(
        _CHECKPOINT_KEY, None
    )
    return value or None


def checkpoint_dir(spark: SparkSession) -> str:
    """The session's shared checkpoint folder, set up for ``DataFrame.checkpoint``.

    The setting is static once a session runs, so a local session without it
    gets a private folder through the context only.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = _configured(spark)
    if not configured:
        if not _is_local(spark):
            raise RuntimeError(
                f"{_CHECKPOINT_KEY} is not set; point it at a folder every executor can reach"
            )
        configured = tempfile.mkdtemp(prefix="cohortlens-checkpoints-")
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir() or configured


def work_root(spark: SparkSession) -> str:
    """Folder under the checkpoint folder that holds the library's written tables."""
    configured = _configured(spark) or checkpoint_dir(spark)
    return f"{configured.rstrip('/')}/{_ROOT_NAME}"


def job_dir(spark: SparkSession, job: str, data_dir: str) -> str:
    """Output folder of a job on one input folder; reruns on the same input overwrite it."""
    return f"{work_root(spark)}/{job}/{hashlib.sha256(data_dir.encode()).hexdigest()[:16]}"


def run_dir(spark: SparkSession, job: str) -> str:
    """A new folder for one run of a job (streaming checkpoints, staging)."""
    return f"{work_root(spark)}/{job}/run-{uuid.uuid4().hex[:12]}"


def cut_lineage(df: DataFrame) -> DataFrame:
    """Reliable checkpoint of ``df`` in the shared checkpoint folder.

    Later stages read the checkpointed files, so a lost executor does not force
    recomputation of the whole upstream plan.
    """
    checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)
