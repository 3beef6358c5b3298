"""File utilities for any Hadoop-compatible file system."""

from uuid import uuid4

from pyspark.sql import SparkSession


def _resolve_hadoop_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.exists(hadoop_path)


def list_names(spark: SparkSession, directory: str) -> list[str]:
    """Return the sorted names of non-hidden entries, or an empty list for a missing directory."""
    fs, hadoop_path = _resolve_hadoop_path(spark, directory)
    if not fs.exists(hadoop_path):
        return []
    names = (status.getPath().getName() for status in fs.listStatus(hadoop_path))
    return sorted(name for name in names if not name.startswith((".", "_")))


def read_text(spark: SparkSession, path: str) -> str:
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


class UniquePath:
    """A new, uniquely named path. Only paths created this way are ever renamed or deleted."""

    def __init__(self, spark: SparkSession, parent: str, prefix: str, suffix: str = ""):
        self.name = f"{prefix}-{uuid4().hex}{suffix}"
        self.path = f"{parent}/{self.name}"
        self._spark = spark

    def write_text(self, content: str) -> None:
        self.write_bytes(content.encode())

    def write_bytes(self, content: bytes) -> None:
        fs, hadoop_path = _resolve_hadoop_path(self._spark, self.path)
        stream = fs.create(hadoop_path, False)
        try:
            stream.write(content)
        finally:
            stream.close()

    def reveal_as(self, path: str) -> None:
        """Rename to `path`, which must not exist, so readers never see a partial write."""
        fs, source_path = _resolve_hadoop_path(self._spark, self.path)
        _, target_path = _resolve_hadoop_path(self._spark, path)
        if fs.exists(target_path) or not fs.rename(source_path, target_path):
            self.remove()
            raise FileExistsError(path)
        self.name, self.path = target_path.getName(), path

    def remove(self) -> None:
        fs, hadoop_path = _resolve_hadoop_path(self._spark, self.path)
        fs.delete(hadoop_path, True)

    def remove_on_exit(self) -> None:
        fs, hadoop_path = _resolve_hadoop_path(self._spark, self.path)
        fs.deleteOnExit(hadoop_path)
