"""File operations missing from the DataFrame API, for any Hadoop-compatible file system."""

from uuid import uuid4

from pyspark.sql import SparkSession

# Directories created by this process. Only these can be deleted.
_created_folders: set[str] = set()


def _get_filesystem_and_path(spark: SparkSession, location: str):
    path = spark._jvm.org.apache.hadoop.fs.Path(location)
    return path.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf()), path


def glob_paths(spark: SparkSession, pattern: str) -> list[str]:
    """Return the sorted paths that match a glob pattern."""
    filesystem, path = _get_filesystem_and_path(spark, pattern)
    return sorted(
        status.getPath().toString() for status in filesystem.globStatus(path) or []
    )


def qualified(spark: SparkSession, location: str) -> str:
    """Return the fully qualified path, including its scheme."""
    filesystem, path = _get_filesystem_and_path(spark, location)
    return filesystem.makeQualified(path).toString()


def is_file(spark: SparkSession, location: str) -> bool:
    filesystem, path = _get_filesystem_and_path(spark, location)
    return filesystem.getFileStatus(path).isFile()


def create_marker(spark: SparkSession, location: str) -> None:
    """Create an empty marker file. It becomes visible atomically, even on an object store."""
    filesystem, path = _get_filesystem_and_path(spark, location)
    filesystem.create(path, False).close()


def create_folder(spark: SparkSession, parent: str, prefix: str) -> str:
    """Create a uniquely named directory under ``parent``."""
    location = f"{parent.rstrip('/')}/{prefix}-{uuid4().hex[:16]}"
    filesystem, path = _get_filesystem_and_path(spark, location)
    filesystem.mkdirs(path)
    _created_folders.add(qualified(spark, location))
    return location


def create_temporary_folder(spark: SparkSession, parent: str, prefix: str) -> str:
    """Create a uniquely named directory under ``parent`` that is deleted on application exit."""
    location = create_folder(spark, parent, prefix)
    filesystem, path = _get_filesystem_and_path(spark, location)
    filesystem.deleteOnExit(path)
    return location


def remove_folder_if_owned(spark: SparkSession, location: str) -> bool:
    """Delete a directory if this process created it, and return whether it was deleted."""
    location = qualified(spark, location)
    if location not in _created_folders:
        return False
    filesystem, path = _get_filesystem_and_path(spark, location)
    filesystem.cancelDeleteOnExit(path)
    filesystem.delete(path, True)
    _created_folders.remove(location)
    return True
