"""Session helpers: sensible defaults for the route jobs and checkpoint handling."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


def build_session(
    master: str | None = None,
    app_name: str = "routewise",
    shuffle_partitions: int | None = None,
    checkpoint_dir: str | None = None,
    warehouse_dir: str | None = None,
) -> SparkSession:
    """Build (or reuse) a session tuned for the route jobs.

    AQE stays on so shuffle partitions coalesce and skewed joins split at run
    time; the session time zone is pinned to UTC because trip times carry no
    zone. ``checkpoint_dir`` is only applied when the cluster names none.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    builder = (
        builder.config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.parallelismFirst", "false")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        # HotSpot does not JIT-compile methods above 8000 bytes of bytecode;
        # larger fused stages fall back to smaller generated code instead.
        .config("spark.sql.codegen.hugeMethodLimit", "8000")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
    )
    if warehouse_dir:
        builder = builder.config("spark.sql.warehouse.dir", warehouse_dir)
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    spark = builder.getOrCreate()
    if checkpoint_dir:
        ensure_checkpoint_dir(spark, checkpoint_dir)
    return spark


def checkpoint_root(spark: SparkSession) -> str | None:
    """The shared checkpoint folder the cluster names, if any."""
    configured = spark.sparkContext.getCheckpointDir()
    if configured:
        return configured
    return spark.conf.get("spark.checkpoint.dir", None)


def checkpoint_folder(spark: SparkSession) -> str:
    """Where jobs cut lineage and streams keep progress.

    The cluster's ``spark.checkpoint.dir`` when set; otherwise a folder under
    the session's warehouse directory, which is shared table storage too.
    """
    root = checkpoint_root(spark)
    if root:
        return root.rstrip("/")
    return spark.conf.get("spark.sql.warehouse.dir").rstrip("/") + "/_checkpoints"


def ensure_checkpoint_dir(spark: SparkSession, fallback: str) -> str:
    """Use the session's checkpoint folder; set ``fallback`` only when none is set."""
    current = checkpoint_root(spark)
    if current:
        if not spark.sparkContext.getCheckpointDir():
            spark.sparkContext.setCheckpointDir(current)
        return current
    spark.sparkContext.setCheckpointDir(fallback)
    return fallback


def scratch_location(spark: SparkSession, purpose: str) -> str:
    """A fresh folder under the session's warehouse for one job's tables.

    The warehouse folder is the cluster's shared table storage, so outputs
    written here survive the loss of any single executor.
    """
    root = spark.conf.get("spark.sql.warehouse.dir").rstrip("/")
    return f"{root}/{purpose}_{uuid.uuid4().hex[:12]}"
