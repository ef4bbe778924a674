"""Session helpers: building a session and finding the shared scratch folder.

Jobs never pick a machine-local temporary folder. Intermediate tables and
checkpoints go under ``spark.checkpoint.dir``, which a cluster points at
shared storage; :func:`scratch_path` only reads that setting.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

# Settings every job relies on: adaptive execution (runtime broadcast choice,
# partition coalescing and skew-join splitting) and a fixed UTC session zone
# for parsing and display. Results never depend on the zone: time arithmetic
# uses epoch microseconds.
DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(
    app_name: str = "mercato",
    master: str | None = None,
    conf: dict[str, str] | None = None,
) -> SparkSession:
    """Create (or reuse) a session with the settings the jobs assume."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and staged tables.

    ``spark.checkpoint.dir`` when the session names one (a cluster points it
    at shared storage); otherwise a folder under the session's warehouse
    directory, which is shared storage too. The folder is also registered as
    the context's checkpoint directory so ``DataFrame.checkpoint`` works.
    """
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not root:
        warehouse = spark.conf.get("spark.sql.warehouse.dir")
        root = f"{warehouse.rstrip('/')}/_mercato_checkpoints"
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(root)
    return root.rstrip("/")


def checkpointed(df: DataFrame) -> DataFrame:
    """Reliably checkpoint ``df`` to the shared folder, cutting its lineage."""
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)


def scratch_path(spark: SparkSession, name: str) -> str:
    """A fresh, unique path under the checkpoint folder for one staging use."""
    return f"{checkpoint_root(spark)}/mercato/{name}-{uuid.uuid4().hex}"
