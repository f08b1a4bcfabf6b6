"""Session helpers: UTC time, shuffle sizing and the shared work folder."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

# Instants are UTC everywhere: window alignment, dates of lake partitions and
# ISO texts depend on it.
SESSION_DEFAULTS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
}


def build_session(app_name: str = "tidemark", master: str | None = None,
                  shuffle_partitions: int | None = None,
                  extra: dict[str, str] | None = None) -> SparkSession:
    """Create or reuse a session with the library's defaults.

    On a cluster leave ``master`` unset and size ``shuffle_partitions`` so that
    a shuffle partition holds roughly 128-256 MB; adaptive execution then
    coalesces small ones and splits skewed joins.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in SESSION_DEFAULTS.items():
        builder = builder.config(key, value)
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    for key, value in (extra or {}).items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    use_utc(spark)
    return spark


def use_utc(spark: SparkSession) -> None:
    """Pin the session time zone to UTC (a runtime setting, safe to repeat)."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")


def use_few_listing_tasks(spark: SparkSession) -> None:
    """List the directories of a table in a few tasks per core (a runtime setting, safe to repeat).

    Spark starts a task for every directory otherwise, and a lake has one per date and symbol.
    """
    spark.conf.set("spark.sql.sources.parallelPartitionDiscovery.parallelism", str(2 * spark.sparkContext.defaultParallelism))


def shared_folder(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder.

    It is read from ``spark.checkpoint.dir`` or the context's checkpoint
    directory. Streaming checkpoints and replay-safe tables live there, so it
    must be on storage every executor and the driver can reach. Only a
    local-mode session without one gets a fresh local folder.
    """
    folder = spark.conf.get("spark.checkpoint.dir", None)
    if not folder:
        folder = spark.sparkContext.getCheckpointDir()
    if not folder and spark.sparkContext.master.startswith("local"):
        # A single-process session has no executors elsewhere: a local folder is shared.
        spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="tidemark-"))
        folder = spark.sparkContext.getCheckpointDir()
    if not folder:
        raise RuntimeError(
            "No shared folder: set spark.checkpoint.dir (or SparkContext.setCheckpointDir) "
            "to a location all executors can reach")
    return folder.rstrip("/")


def run_folder(spark: SparkSession, name: str) -> str:
    """A fresh folder under the shared folder for one run of a job."""
    return f"{shared_folder(spark)}/tidemark/{name}-{uuid.uuid4().hex[:12]}"


def object_store_settings(endpoint: str, access_key: str, secret_key: str, path_style: bool = True,
                          ssl: bool = True) -> dict[str, str]:
    """Hadoop S3A settings for an S3-compatible store (the lake, checkpoints).

    Pass the result as ``extra`` to :func:`build_session`. ``path_style`` suits
    stores addressed as ``http://host/bucket``; credentials come from the
    caller, never from the library.
    """
    return {
        "spark.hadoop.fs.s3a.endpoint": endpoint,
        "spark.hadoop.fs.s3a.access.key": access_key,
        "spark.hadoop.fs.s3a.secret.key": secret_key,
        "spark.hadoop.fs.s3a.path.style.access": str(path_style).lower(),
        "spark.hadoop.fs.s3a.connection.ssl.enabled": str(ssl).lower(),
        "spark.hadoop.fs.s3a.impl": "org.apache.hadoop.fs.s3a.S3AFileSystem",
        "spark.hadoop.fs.s3a.aws.credentials.provider":
            "org.apache.hadoop.fs.s3a.SimpleAWSCredentialsProvider",
    }
