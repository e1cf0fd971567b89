"""Session helpers: the shared work folder and small catalog utilities."""

from __future__ import annotations

import re
import tempfile
import uuid
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession

from wharf import paths


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names in ``spark.checkpoint.dir``.

    The setting is read from the session. Only when it is unset and Spark runs in
    local mode is a private temporary folder chosen (as tests do); on a cluster an
    unset value is an error, because a machine-local folder is not shared.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = sc.getConf().get("spark.checkpoint.dir", None) or spark.conf.get(
        "spark.checkpoint.dir", None
    )
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir()
    if sc.master.startswith("local"):
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="wharf-checkpoint-"))
        return sc.getCheckpointDir()
    raise RuntimeError(
        "spark.checkpoint.dir is not set; name a folder on shared storage that every "
        "executor can reach"
    )


def new_load_id() -> str:
    """A sortable, unique name for one load, restore or run."""
    stamp = datetime.now(timezone.utc).strftime("%Y%m%dT%H%M%S%f")
    return f"{stamp}-{uuid.uuid4().hex[:8]}"


def scratch_dir(spark: SparkSession, label: str) -> str:
    """A fresh, not yet existing folder below the shared work folder."""
    safe = re.sub(r"[^A-Za-z0-9_-]", "_", label)
    return paths.join(checkpoint_root(spark), "wharf-work", f"{safe}-{new_load_id()}")


def stored(df: DataFrame, label: str) -> DataFrame:
    """The rows of a DataFrame, computed once, written below the shared work folder and read from there."""
    path = scratch_dir(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def fresh_namespace(prefix: str) -> str:
    return f"{prefix}_{uuid.uuid4().hex[:12]}"
