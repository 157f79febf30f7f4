"""Session settings and the storage location jobs write to."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

# Settings every job relies on. UTC makes month labels, period bounds and
# timestamp text independent of the machine; adaptive execution re-plans joins
# from real sizes (broadcasting only sides measured small) and splits skewed
# shuffle partitions, which the hot products, sellers and zip areas need.
RUNTIME_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.localShuffleReader.enabled": "true",
    "spark.sql.parquet.filterPushdown": "true",
    "spark.sql.sources.bucketing.enabled": "true",
}


def apply_runtime_settings(spark: SparkSession) -> SparkSession:
    """Apply the settings above to a session, for example one handed to us."""
    for key, value in RUNTIME_SETTINGS.items():
        if spark.conf.get(key, None) != value:
            spark.conf.set(key, value)
    return spark


def build_session(master: str = "local[*]", app_name: str = "marketlake",
                  shuffle_partitions: int | None = None, **extra: str) -> SparkSession:
    """Create (or reuse) a session with the job settings and the web UI off."""
    builder = SparkSession.builder.master(master).appName(app_name)
    builder = builder.config("spark.ui.enabled", "false")
    if shuffle_partitions is not None:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    for key, value in {**RUNTIME_SETTINGS, **extra}.items():
        builder = builder.config(key, value)
    return apply_runtime_settings(builder.getOrCreate())


def storage_root(spark: SparkSession) -> str:
    """The shared folder jobs write to: the session's checkpoint directory.

    On a cluster this is ``spark.checkpoint.dir`` as the cluster sets it. Only a
    local session without one gets a fresh temporary folder, set as its
    checkpoint directory so later calls agree.
    """
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if root:
        return root.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a shared folder before running jobs that write")
    root = tempfile.mkdtemp(prefix="marketlake-")
    sc.setCheckpointDir(root)
    return root


def new_run_dir(spark: SparkSession, name: str) -> str:
    """A fresh, unique folder under the storage root for one run of a job."""
    return f"{storage_root(spark)}/{name}-{uuid.uuid4().hex[:12]}"


def stored(df: DataFrame, name: str, *partition_by: str) -> DataFrame:
    """Write ``df`` as Parquet under the shared checkpoint folder and read it back.

    Cuts the lineage in a way that survives lost executors, and gives the
    planner the real size of the table.
    """
    path = new_run_dir(df.sparkSession, name)
    df.write.parquet(path, partitionBy=list(partition_by) or None)
    return df.sparkSession.read.schema(df.schema).parquet(path).select(*df.columns)


def shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions", "200"))
