"""Session settings, scratch space and input-table access shared by all jobs."""

from __future__ import annotations

import tempfile
import uuid
from contextlib import contextmanager

from pyspark import StorageLevel
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

# Settings every job relies on: adaptive execution re-plans joins from runtime
# sizes, splits skewed partitions and coalesces small ones; the UI stays off.
SESSION_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
}


def build_session(master: str | None = None, shuffle_partitions: int | None = None,
                  app_name: str = "tillcraft", extra: dict | None = None) -> SparkSession:
    """Create (or reuse) a SparkSession with the settings the jobs expect."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in SESSION_SETTINGS.items():
        builder = builder.config(key, value)
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    for key, value in (extra or {}).items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def _configured_checkpoint_root(spark: SparkSession) -> str | None:
    try:
        root = spark.conf.get("spark.checkpoint.dir", None)
    except Exception:
        root = None
    if not root:
        try:
            context = spark.sparkContext
        except Exception:
            return None
        root = context.getConf().get("spark.checkpoint.dir", None) or context.getCheckpointDir()
    return root or None


def scratch_root(spark: SparkSession) -> str:
    """The shared folder for written tables, stream checkpoints and lineage cuts.

    It is the cluster's ``spark.checkpoint.dir``.  Only a local session without
    that setting gets a private temporary folder, registered as its checkpoint
    directory; a cluster session without it is an error, because a machine-local
    folder would not be visible to the executors.
    """
    root = _configured_checkpoint_root(spark)
    if root:
        return root.rstrip("/")
    try:
        master = spark.sparkContext.master or ""
    except Exception:
        master = ""
    if not master.startswith("local"):
        raise RuntimeError("spark.checkpoint.dir must name a shared folder on a cluster")
    root = tempfile.mkdtemp(prefix="tillcraft-")
    spark.sparkContext.setCheckpointDir(root)
    return _configured_checkpoint_root(spark).rstrip("/")


def fresh_location(spark: SparkSession, purpose: str) -> str:
    """A new, unused folder below the scratch root for one run of one job."""
    return f"{scratch_root(spark)}/{purpose}-{uuid.uuid4().hex[:16]}"


def read_input(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one input table, stored as ``<data_dir>/<name>.parquet``."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def read_if_written(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """The table at ``path``, or an empty one if nothing has been written there yet.

    Any other failure to read is raised: taking it for an empty table would store
    rows a second time.
    """
    try:
        return spark.read.parquet(path)
    except AnalysisException as error:
        if error.getCondition() not in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
            raise
        return spark.createDataFrame([], schema)


@contextmanager
def kept(df: DataFrame):
    """``df`` persisted (memory, spilling to disk) while one step uses it several
    times, released afterwards; lost blocks are recomputed from lineage."""
    df = df.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        yield df
    finally:
        df.unpersist()


@contextmanager
def session_setting(spark: SparkSession, key: str, value: str):
    """A Spark setting that holds while one statement runs."""
    before = spark.conf.get(key, None)
    spark.conf.set(key, value)
    try:
        yield
    finally:
        spark.conf.set(key, before) if before is not None else spark.conf.unset(key)
