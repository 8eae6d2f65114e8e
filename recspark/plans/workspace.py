"""Where jobs keep the tables they publish.

Published tables, staging copies and stream checkpoints live under the shared
folder the cluster names in ``spark.checkpoint.dir``. That setting is read from
the session; only a local session without one gets a fresh temporary folder,
since a machine-local folder is useless to a cluster's executors.
Outputs are keyed by the input folder, so jobs over different inputs never
share tables or stream state, and a rerun over the same input replaces or
resumes its own.
"""

from __future__ import annotations

import hashlib
import tempfile

from pyspark.sql import SparkSession

_PREFIX = "recspark"
# Layout version of published tables and stream state; a change of a job's
# state schema bumps it, so a new release never resumes incompatible state.
LAYOUT_VERSION = "v3"


def shared_dir(spark: SparkSession) -> str:
    """The session's shared checkpoint folder."""
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        return configured.rstrip("/")
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return current.rstrip("/")
    master = spark.sparkContext.master
    if master.startswith("local"):
        spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="recspark-"))
        return spark.sparkContext.getCheckpointDir().rstrip("/")
    raise RuntimeError("spark.checkpoint.dir is not set; jobs need a shared folder to publish tables")


def _key(source: str) -> str:
    return hashlib.sha1(source.rstrip("/").encode("utf-8")).hexdigest()[:16]


def output_root(spark: SparkSession, source: str, purpose: str = "tables") -> str:
    """Folder for the tables a job derives from the input folder ``source``."""
    return f"{shared_dir(spark)}/{_PREFIX}/{LAYOUT_VERSION}/{purpose}/{_key(source)}"
