"""File system helpers for any location that Spark can read, using the Hadoop FileSystem API."""

import uuid

from pyspark.sql import SparkSession


def _resolve_hadoop_path(spark: SparkSession, location: str):
    path = spark._jvm.org.apache.hadoop.fs.Path(location)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()), path


def exists(spark: SparkSession, location: str) -> bool:
    """Return whether a file or folder exists at the location."""
    file_system, path = _resolve_hadoop_path(spark, location)
    return file_system.exists(path)


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return a folder's sorted entry names, or an empty list if the folder does not exist."""
    file_system, path = _resolve_hadoop_path(spark, folder)
    if not file_system.exists(path):
        return []
    return sorted(
        entry.rpartition("/")[2]
        for entry in _extract_paths(spark, file_system.listStatus(path))
    )


def glob(spark: SparkSession, pattern: str) -> list[str]:
    """Return the paths of files and folders matching a glob pattern, including hidden ones."""
    file_system, path = _resolve_hadoop_path(spark, pattern)
    matches = file_system.globStatus(path)
    return _extract_paths(spark, matches) if matches else []


def _extract_paths(spark: SparkSession, statuses) -> list[str]:
    # Fetch all paths as one string to keep the number of Py4J calls constant.
    paths = spark._jvm.org.apache.hadoop.fs.FileUtil.stat2Paths(statuses)
    listing = spark._jvm.scala.Predef.genericWrapArray(paths).mkString("\0")
    return [entry for entry in listing.split("\0") if entry]


def root_folder(spark: SparkSession, location: str) -> str:
    """Return the base folder of a file, folder or glob as an absolute path without a URI scheme."""
    file_system, path = _resolve_hadoop_path(spark, location)
    path = file_system.makeQualified(path)
    while not file_system.isDirectory(path):
        path = path.getParent()
    return path.toUri().getPath().rstrip("/")


def make_folder(spark: SparkSession, location: str) -> None:
    """Create a folder and any missing parents."""
    file_system, path = _resolve_hadoop_path(spark, location)
    if not file_system.mkdirs(path):
        raise OSError(f"could not create {location}")


def move(spark: SparkSession, source: str, target: str) -> None:
    """Rename ``source`` to ``target``, which must not exist yet."""
    file_system, source_path = _resolve_hadoop_path(spark, source)
    _, target_path = _resolve_hadoop_path(spark, target)
    if file_system.exists(target_path):
        raise FileExistsError(target)
    file_system.mkdirs(target_path.getParent())
    if not file_system.rename(source_path, target_path):
        raise OSError(f"could not move {source} to {target}")


class TemporaryFolder:
    """A uniquely named temporary folder, deleted on context exit or at application shutdown.

    This is the only place where the library deletes anything, and it only deletes the folder
    it created.
    """

    def __init__(self, spark: SparkSession, parent: str, prefix: str) -> None:
        self.location = f"{parent}/{prefix}-{uuid.uuid4().hex}"
        self._file_system, self._path = _resolve_hadoop_path(spark, self.location)
        make_folder(spark, self.location)
        self._file_system.deleteOnExit(self._path)

    def __enter__(self) -> str:
        return self.location

    def __exit__(self, *exc_info: object) -> None:
        self._file_system.delete(self._path, True)
        self._file_system.cancelDeleteOnExit(self._path)
