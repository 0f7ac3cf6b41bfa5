"""Where jobs keep intermediate and report outputs.

Work folders live under the session's ``spark.checkpoint.dir``, the shared
folder the cluster names for reliable checkpoints. On a local master without
that setting a private temporary folder is created and set; on a cluster the
setting is required, because a machine-local folder would not be seen by the
executors.
"""

from __future__ import annotations

import logging
import tempfile
import uuid

from pyspark.sql import SparkSession

log = logging.getLogger(__name__)


def _context(spark: SparkSession):
    """The session's SparkContext, or ``None`` where there is none (Spark Connect)."""
    try:
        return spark.sparkContext
    except Exception:
        return None


def configured_checkpoint_dir(spark: SparkSession) -> str | None:
    """The reliable checkpoint folder the session names, if any; sets nothing."""
    sc = _context(spark)
    current = sc.getCheckpointDir() if sc is not None else None
    return current or spark.conf.get("spark.checkpoint.dir", None)


def checkpoint_dir(spark: SparkSession) -> str:
    """The session's reliable checkpoint folder, set locally if missing."""
    sc = _context(spark)
    current = configured_checkpoint_dir(spark)
    if current:
        if sc is not None and not sc.getCheckpointDir():
            sc.setCheckpointDir(current)
        return current
    if sc is None or not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by all executors")
    local = tempfile.mkdtemp(prefix="batchprep-checkpoint-")
    log.warning("spark.checkpoint.dir is unset; using %s for this local session", local)
    sc.setCheckpointDir(local)
    return sc.getCheckpointDir() or local


def work_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder path under the checkpoint folder for one run's outputs."""
    return f"{checkpoint_dir(spark).rstrip('/')}/{name}-{uuid.uuid4().hex[:12]}"
