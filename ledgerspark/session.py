"""Spark session settings and the shared output folder.

Jobs that save results write under the shared folder that the cluster names in
``spark.checkpoint.dir``. Only a local session without that setting gets a
fresh folder of its own, so tests and laptops work without configuration.
"""

from __future__ import annotations

import tempfile

from pyspark.sql import SparkSession

CHECKPOINT_KEY = "spark.checkpoint.dir"


def build_session(master: str | None = None, app_name: str = "ledgerspark",
                  shuffle_partitions: int | None = None, settings: dict[str, str] | None = None) -> SparkSession:
    """Session with the settings the reports are written for.

    AQE re-plans joins and coalesces or splits shuffle partitions at run time;
    the session time zone is UTC so month boundaries are the same everywhere.
    """
    builder = (
        SparkSession.builder.appName(app_name)
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
    )
    if master:
        builder = builder.master(master)
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    for key, value in (settings or {}).items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared folder for written tables and checkpoints.

    Reads ``spark.checkpoint.dir``. When it is unset and the session is local,
    a new folder is created and registered as the checkpoint folder; on a
    cluster an unset value is an error, since a machine-local folder would not
    be seen by the executors.
    """
    value = spark.conf.get(CHECKPOINT_KEY, None)
    if not value:
        value = spark.sparkContext.getCheckpointDir()
    if value:
        return str(value).rstrip("/")
    if not spark.sparkContext.master.startswith("local"):
        raise ValueError(f"{CHECKPOINT_KEY} must name a shared folder on a cluster")
    spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="ledgerspark-"))
    return str(spark.sparkContext.getCheckpointDir()).rstrip("/")
