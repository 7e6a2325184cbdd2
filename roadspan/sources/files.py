"""Basic file operations on any Hadoop-compatible file system configured in Spark."""

import uuid
from contextlib import closing

from pyspark.sql import SparkSession


class HadoopPath:
    """A file or directory, addressed by a Hadoop path such as ``/data/x`` or ``hdfs://host/x``."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._to_path = spark._jvm.org.apache.hadoop.fs.Path
        self._path = self._to_path(path)
        self._file_system = self._path.getFileSystem(
            spark._jsparkSession.sessionState().newHadoopConf()
        )

    def exists(self) -> bool:
        """Return whether the path exists."""
        return self._file_system.exists(self._path)

    def is_mounted(self) -> bool:
        """Return whether the path is on a local or mounted file system (the ``file`` scheme)."""
        return self._file_system.getUri().getScheme() == "file"

    def names(self) -> list[str]:
        """Return the sorted names of the directory's entries, or an empty list if it does not exist."""
        if not self.exists():
            return []
        return sorted(
            status.getPath().getName()
            for status in self._file_system.listStatus(self._path)
        )

    def make_folder(self) -> None:
        """Create the directory and its parents if they do not exist."""
        self._file_system.mkdirs(self._path)

    def touch(self) -> None:
        """Create an empty file if it does not exist."""
        self._file_system.createNewFile(self._path)

    def write_bytes(self, content: bytes) -> None:
        """Write a file atomically by renaming a temporary file. The target must not already exist."""
        temp_path = self._to_path(self._path.getParent(), f"_draft-{uuid.uuid4().hex}")
        with closing(self._file_system.create(temp_path, False)) as stream:
            stream.write(content)
        if not self._file_system.rename(temp_path, self._path):
            raise OSError(f"could not create {self._path}")

    def read_bytes(self) -> bytes:
        """Read the whole file into memory. Intended for small files."""
        with closing(self._file_system.open(self._path)) as stream:
            return bytes(stream.readAllBytes())

    def move_to(self, target: str) -> None:
        """Rename the file or directory."""
        if not self._file_system.rename(self._path, self._to_path(target)):
            raise OSError(f"could not move {self._path} to {target}")


class ManagedFolder:
    """A randomly named directory created and owned by this object. Only the owner may delete it."""

    def __init__(self, spark: SparkSession, parent: str) -> None:
        self._spark = spark
        self.path = f"{parent}/{uuid.uuid4().hex}"
        HadoopPath(spark, self.path).make_folder()

    def remove(self, first: str) -> None:
        """Delete the file named by ``first`` and then the directory, since recursive deletion is not atomic."""
        for path in (f"{self.path}/{first}", self.path):
            location = HadoopPath(self._spark, path)
            location._file_system.delete(location._path, True)

    def remove_at_exit(self) -> None:
        """Register the directory for deletion when the application exits."""
        location = HadoopPath(self._spark, self.path)
        location._file_system.deleteOnExit(location._path)
