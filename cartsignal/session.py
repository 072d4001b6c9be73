"""Session settings the jobs rely on, and the shared folder for lineage cuts and tables."""

from __future__ import annotations

import hashlib
import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

# Settings every job expects: zone-less times read as written, adaptive execution
# (runtime broadcast, partition coalescing, skew-join splitting), and the legacy
# charset list so that GB18030 files can be decoded. Streams keep their state in RocksDB,
# on disk, as it grows with the number of users and SKUs. The JVM never compiles methods over
# 8,000 bytes of code, and rows as wide as the feature tables make such methods: below that limit, Spark
# generates smaller ones for them.
JOB_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.legacy.javaCharsets": "true",
    "spark.sql.codegen.hugeMethodLimit": "8000",
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
}


def local_session(
    cores: int = 8, shuffle_partitions: int = 8, app: str = "cartsignal", checkpoint_dir: str | None = None
) -> SparkSession:
    """A local session for development and tests, with the UI off."""
    builder = (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app)
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.driver.memory", "8g")
    )
    if checkpoint_dir:
        builder = builder.config("spark.checkpoint.dir", checkpoint_dir)
    for k, v in JOB_CONF.items():
        builder = builder.config(k, v)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def apply_job_conf(spark: SparkSession) -> None:
    """Set the runtime SQL settings the jobs need on an existing session."""
    for k, v in JOB_CONF.items():
        try:
            spark.conf.set(k, v)
        except Exception:  # static or locked settings keep the cluster's value
            pass


def shared_dir(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    On a cluster this must be set (a folder every executor can reach). Only a
    local-mode session without the setting gets a fresh folder under the system
    temp directory, which is then recorded in the session.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    path = spark.conf.get("spark.checkpoint.dir", None)
    if not path:
        if not sc.master.startswith("local"):
            raise RuntimeError("spark.checkpoint.dir must name a shared folder on a cluster")
        path = tempfile.mkdtemp(prefix="cartsignal-")
    sc.setCheckpointDir(path)
    return sc.getCheckpointDir() or path


def lasting_path(spark: SparkSession, name: str, tables: str) -> str:
    """A folder for what runs on ``tables`` keep for later runs: stored features, a stream's progress.

    It lies in the folder that ``spark.checkpoint.dir`` names, where every session finds it again;
    without that setting, it lasts as long as the session's temporary folder.
    """
    base = spark.conf.get("spark.checkpoint.dir", None) or shared_dir(spark)
    return os.path.join(base, f"{name}-{hashlib.sha256(tables.rstrip('/').encode()).hexdigest()[:16]}")


def scratch_path(spark: SparkSession, name: str) -> str:
    """A new, unused folder under the shared folder, for one run's output."""
    return os.path.join(shared_dir(spark), f"{name}-{uuid.uuid4().hex[:12]}")


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` as Parquet to a new folder under the shared folder and read it back.

    This cuts the lineage: later steps read the files, so neither a lost executor nor a
    second use computes ``df`` again. The folder goes when the session's JVM ends.
    """
    spark = df.sparkSession
    path = scratch_path(spark, name)
    df.write.parquet(path)
    folder = spark._jvm.org.apache.hadoop.fs.Path(path)
    folder.getFileSystem(spark._jsc.hadoopConfiguration()).deleteOnExit(folder)
    return spark.read.schema(df.schema).parquet(path)
