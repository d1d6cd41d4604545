"""Session and storage helpers.

The caller owns the ``SparkSession``. Jobs that write (snapshots, streams,
checkpoints) put their output under the shared folder named by
``spark.checkpoint.dir``; on a cluster that setting points at shared
storage. Only when it is unset (a laptop or a test) does
``work_root`` create a local scratch folder and register it.
"""

from __future__ import annotations

import os
import sys
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def work_root(spark: SparkSession) -> str:
    """The shared folder for job output, from ``spark.checkpoint.dir``.

    When the session names no such folder, a fresh local scratch folder is
    created and registered as the checkpoint directory; only a session on
    one machine may do so.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        try:
            root = spark.sparkContext.getCheckpointDir()
        except Exception:
            root = None
    if not root and not spark.sparkContext.master.startswith("local"):
        raise ValueError("Set spark.checkpoint.dir to a folder that all machines of the cluster share.")
    if not root:
        root = tempfile.mkdtemp(prefix="wxrisk-")
        spark.sparkContext.setCheckpointDir(root)
        spark.conf.set("spark.checkpoint.dir", root)
    return root.rstrip("/")


def fresh_dir(spark: SparkSession, prefix: str) -> str:
    """A new, not yet existing folder path under ``work_root``."""
    return f"{work_root(spark)}/{prefix}-{uuid.uuid4().hex[:12]}"


def checkpoint(df: DataFrame) -> DataFrame:
    """Materialise ``df`` into the shared checkpoint folder and cut its lineage.

    A reliable checkpoint survives the loss of the executors that computed
    it, unlike cached or locally checkpointed data.
    """
    work_root(df.sparkSession)
    return df.checkpoint()


def ship_local_code() -> None:
    """Let Python executed on executors use this package's code even where
    the package is not installed (e.g. run from a source checkout).

    Modules loaded from the checkout that holds this package (not from an
    installed location) are pickled by value with the tasks instead of being
    imported by name on the executors.
    """
    from pyspark import cloudpickle

    package_dir = os.path.dirname(os.path.abspath(__file__))
    checkout = os.path.dirname(package_dir)
    for name, mod in list(sys.modules.items()):
        path = getattr(mod, "__file__", None)
        if not path or name == "__main__":
            continue
        path = os.path.abspath(path)
        if path.startswith(checkout + os.sep) and "site-packages" not in path and "dist-packages" not in path:
            try:
                cloudpickle.register_pickle_by_value(mod)
            except ValueError:
                pass
