"""Intermediate tables in the cluster's shared folder, ``spark.checkpoint.dir``.

A result that several steps read is written there as Parquet rather than cached. It then survives
the loss of any executor, cuts the lineage, and tells the planner its true size.
"""

import tempfile
import threading
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from tillsift.runtime import paths
from tillsift.runtime.session import PARQUET_TIMESTAMP_CONF, preferring
from tillsift.runtime.sizes import is_small

# Small row groups let a scan split evenly across tasks, even if the file sizes are skewed.
# Their size is checked from the first row on, since a single row can be large.
ROW_GROUP_OPTIONS = {
    "parquet.block.size": 4 << 20,
    "parquet.page.size.row.check.min": 1,
}
# Shuffle files are never read again once the table is materialized.
SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}

_application_folders: dict[str, str] = {}
_application_folders_lock = threading.Lock()
_scope_folder: ContextVar[str | None] = ContextVar("scope_folder", default=None)


def get_checkpoint_folder(spark: SparkSession) -> str:
    """Return the checkpoint directory, falling back to the temp directory only in local mode."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that every executor can reach."
        )
    return f"file://{tempfile.gettempdir()}"


def get_application_folder(spark: SparkSession) -> str:
    """Get or create this application's scratch directory, which is deleted on exit."""
    app_id = spark.sparkContext.applicationId
    with _application_folders_lock:
        if app_id not in _application_folders:
            folder = f"{get_checkpoint_folder(spark)}/tillsift-{uuid.uuid4().hex}"
            fs, hadoop_path = paths.resolve_path(spark, folder)
            fs.mkdirs(hadoop_path)
            fs.deleteOnExit(hadoop_path)
            _application_folders[app_id] = folder
        return _application_folders[app_id]


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path, cleaned up with the enclosing :func:`scratch_scope` or on exit."""
    return f"{_scope_folder.get() or get_application_folder(spark)}/{prefix}-{uuid.uuid4().hex[:12]}"


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete scratch tables created inside the block when it exits, so they do not accumulate."""
    folder = new_scratch_path(spark, "scope")
    fs, hadoop_path = paths.resolve_path(spark, folder)
    fs.mkdirs(hadoop_path)
    token = _scope_folder.set(folder)
    try:
        yield
    finally:
        _scope_folder.reset(token)
        fs.delete(hadoop_path, True)


def materialize(df: DataFrame, prefix: str) -> DataFrame:
    """Write the DataFrame to a scratch table and read it back, so it is computed only once."""
    spark = df.sparkSession
    path = new_scratch_path(spark, prefix)
    with preferring(spark, PARQUET_TIMESTAMP_CONF | SHUFFLE_CLEANUP_CONF):
        df.write.options(**ROW_GROUP_OPTIONS).parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def materialize_if_large(df: DataFrame, prefix: str) -> DataFrame:
    """Materialize the DataFrame for reuse, unless it is small enough to recompute cheaply."""
    return df if is_small(df) else materialize(df, prefix)
