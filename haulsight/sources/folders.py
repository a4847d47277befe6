"""Directory utilities built on the Hadoop FileSystem API that Spark uses."""

from collections.abc import Iterator
from contextlib import contextmanager

from py4j.java_gateway import JavaObject
from pyspark.sql import DataFrame, SparkSession

from haulsight.runtime import resolve_output_dir

_SUCCESS_MARKER = "_SUCCESS"


def _get_fs_and_path(spark: SparkSession, path: str) -> tuple[JavaObject, JavaObject]:
    """Return the Hadoop file system for `path` and the fully qualified path."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    file_system = hadoop_path.getFileSystem(
        spark._jsparkSession.sessionState().newHadoopConf()
    )
    return file_system, file_system.makeQualified(hadoop_path)


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return `path` as an absolute path that includes its file system scheme."""
    return _get_fs_and_path(spark, path)[1].toString()


def is_subpath(spark: SparkSession, path: str, parent_dir: str) -> bool:
    """Return whether `path` is equal to or nested under `parent_dir`."""
    return f"{qualify_path(spark, path)}/".startswith(
        f"{qualify_path(spark, parent_dir)}/"
    )


def list_complete_folders(spark: SparkSession, pattern: str) -> list[str]:
    """List the names of directories that match a glob pattern and contain a `_SUCCESS` marker."""
    file_system, marker_glob = _get_fs_and_path(spark, f"{pattern}/{_SUCCESS_MARKER}")
    return [
        status.getPath().getParent().getName()
        for status in file_system.globStatus(marker_glob) or []
    ]


def is_complete(spark: SparkSession, path: str) -> bool:
    """Return whether `path` has a `_SUCCESS` marker, indicating a completed write."""
    return bool(list_complete_folders(spark, path))


def mark_complete(spark: SparkSession, path: str) -> None:
    """Create a `_SUCCESS` marker under `path` to record completion without writing any data."""
    file_system, marker_path = _get_fs_and_path(spark, f"{path}/{_SUCCESS_MARKER}")
    file_system.create(marker_path).close()


def write_complete(
    rows: DataFrame, path: str, file_format: str = "parquet", **options: object
) -> None:
    """Overwrite `path` and write a `_SUCCESS` marker, even on clusters that disable these markers."""
    writer = rows.write.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", True)
    writer.save(
        path, file_format, "overwrite", partitionOverwriteMode="static", **options
    )


@contextmanager
def scratch_folder(spark: SparkSession, purpose: str) -> Iterator[str]:
    """Yield a temporary directory under the shared directory and delete it on exit."""
    path = resolve_output_dir(spark, None, purpose)
    file_system, hadoop_path = _get_fs_and_path(spark, path)
    file_system.mkdirs(hadoop_path)
    try:
        yield path
    finally:
        file_system.delete(hadoop_path, True)
