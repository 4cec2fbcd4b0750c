"""Path utilities for any file system that Spark supports, using Spark's path resolution."""

from contextlib import closing

from pyspark.sql import SparkSession


def resolve_path(spark: SparkSession, path: str):
    """Return the Hadoop ``FileSystem`` and fully qualified ``Path`` for a path."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(str(path))
    fs = hadoop_path.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf())
    return fs, fs.makeQualified(hadoop_path)


def get_uri_path(spark: SparkSession, path: str) -> str:
    """Return the absolute, percent-encoded path, as it appears in ``_metadata.file_path``."""
    return resolve_path(spark, path)[1].toUri().getRawPath()


def paths_overlap(spark: SparkSession, path_a: str, path_b: str) -> bool:
    """Return whether two paths are equal or one is nested under the other."""
    prefix_a, prefix_b = (
        resolve_path(spark, path)[1].toString().rstrip("/") + "/"
        for path in (path_a, path_b)
    )
    return prefix_a.startswith(prefix_b) or prefix_b.startswith(prefix_a)


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists."""
    fs, hadoop_path = resolve_path(spark, path)
    return fs.exists(hadoop_path)


def list_child_names(spark: SparkSession, directory: str) -> list[str]:
    """Return the names of a directory's direct children, or an empty list if it does not exist."""
    fs, hadoop_path = resolve_path(spark, directory)
    if not fs.exists(hadoop_path):
        return []
    return [entry.getPath().getName() for entry in fs.listStatus(hadoop_path)]


def list_file_sizes(spark: SparkSession, directory: str) -> list[int]:
    """Return the size in bytes of each file directly in a directory, skipping those Spark ignores."""
    fs, hadoop_path = resolve_path(spark, directory)
    entries = fs.listStatus(hadoop_path)
    return [
        entry.getLen() for entry in entries if entry.getPath().getName()[0] not in "_."
    ]


def write_file(spark: SparkSession, path: str, content: bytes) -> None:
    """Write a small new file via a temporary file and rename, so readers never see a partial write."""
    fs, hadoop_path = resolve_path(spark, path)
    temp_path = hadoop_path.suffix(".draft")
    with closing(fs.create(temp_path)) as stream:
        stream.write(content)
    if not fs.rename(temp_path, hadoop_path):
        raise OSError(f"Cannot write {path}.")


def read_file(spark: SparkSession, path: str) -> bytes:
    """Read the contents of a small file."""
    fs, hadoop_path = resolve_path(spark, path)
    with closing(fs.open(hadoop_path)) as stream:
        return bytes(stream.readAllBytes())
