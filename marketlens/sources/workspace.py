"""Where jobs write: folders under the session's checkpoint directory.

On a cluster ``spark.checkpoint.dir`` names a folder that every executor can
reach, which is where lineage-cutting checkpoints, written tables and
streaming checkpoints belong.  Jobs read it from the session and never pick
a machine-local folder on a cluster.  Only a local-mode session with no
checkpoint directory gets a fresh temporary one, so that ad-hoc runs work.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession


#: The temporary folder of each local-mode application that named none.
_local_roots: dict[str, str] = {}


def checkpoint_root(spark: SparkSession) -> str:
    """The session's checkpoint directory, setting a local one only for a
    local-mode session that has none."""
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        master = spark.sparkContext.master or ""
        if not master.startswith("local"):
            raise RuntimeError(
                "spark.checkpoint.dir is not set; set it to a folder shared by the cluster"
            )
        root = _local_roots.setdefault(spark.sparkContext.applicationId, "") or tempfile.mkdtemp(prefix="marketlens-")
        _local_roots[spark.sparkContext.applicationId] = root
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def fresh_folder(spark: SparkSession, purpose: str) -> str:
    """A new, unused folder path under the checkpoint directory."""
    return f"{checkpoint_root(spark)}/marketlens/{purpose}-{uuid.uuid4().hex}"
