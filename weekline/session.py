"""A Spark session for running the jobs on one machine (tests, timings, notebooks).

On a cluster, use the session the platform provides; the jobs read their work
folder from ``spark.checkpoint.dir`` there.
"""

from __future__ import annotations

from pyspark.sql import SparkSession


def local_session(
    cores: str = "*",
    shuffle_partitions: int = 8,
    checkpoint_dir: str | None = None,
    warehouse_dir: str | None = None,
    app_name: str = "weekline",
) -> SparkSession:
    """Local session with adaptive execution, UTC time and no web UI."""
    builder = (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app_name)
        .config("spark.ui.enabled", "false")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.driver.memory", "8g")
    )
    if checkpoint_dir:
        builder = builder.config("spark.checkpoint.dir", checkpoint_dir)
    if warehouse_dir:
        builder = builder.config("spark.sql.warehouse.dir", warehouse_dir)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark
