"""Session helpers: a configured SparkSession and the shared work folder.

Jobs that must cut lineage or stage data (warehouse upserts, streaming
checkpoints, materialised intermediates) write under the folder the cluster
names in ``spark.checkpoint.dir``. It is read from the session; only on a
local master, where no shared folder exists, is a fresh private folder
created when the setting is absent.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

CHECKPOINT_CONF = "spark.checkpoint.dir"

#: Rows that every task can hold beside its own.
FEW = 100_000

DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.sources.partitionOverwriteMode": "static",
    "spark.ui.enabled": "false",
}


def build_session(master: str | None = None, app_name: str = "martlake", **conf: str) -> SparkSession:
    """A session with the settings the jobs assume (AQE with skew splitting, UTC)."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **conf}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder of the session.

    Taken from ``spark.checkpoint.dir`` (session or context setting). On a
    local master without one, a new private folder is created and registered;
    on a cluster the setting is required, since executors must share it.
    """
    sc = spark.sparkContext
    root = spark.conf.get(CHECKPOINT_CONF, None) or sc.getConf().get(CHECKPOINT_CONF, None)
    if not root:
        root = sc.getCheckpointDir()
    if not root:
        if not _is_local(spark):
            raise RuntimeError(f"set {CHECKPOINT_CONF} to a folder shared by the cluster")
        root = tempfile.mkdtemp(prefix="martlake-checkpoint-")
        spark.conf.set(CHECKPOINT_CONF, root)
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(root)
    return root


def checkpointed(rows: DataFrame) -> DataFrame:
    """The rows as written to the shared checkpoint folder, for results that several jobs read."""
    checkpoint_root(rows.sparkSession)
    return rows.checkpoint()


def sent_if_few(stored: DataFrame, number: int | None = None) -> DataFrame:
    """Checkpointed rows, to be joined by sending them to every task if they are few.

    Spark does not know the size of such rows and would move the other side instead.
    ``number`` replaces their count where a row holds many values.
    """
    return F.broadcast(stored) if (stored.count() if number is None else number) <= FEW else stored


def work_folder(spark: SparkSession, purpose: str) -> str:
    """A new, unique folder path under the checkpoint root for one run of ``purpose``."""
    root = checkpoint_root(spark)
    return os.path.join(root, "martlake", purpose, uuid.uuid4().hex)
