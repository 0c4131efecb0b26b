"""File operations that Spark's readers and writers do not provide, for any Hadoop-compatible file system."""

from __future__ import annotations

from uuid import uuid4

from pyspark.sql import SparkSession


class Location:
    """A file or directory at any path that Spark can read."""

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self._address = path
        self._path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
        self._system = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def exists(self) -> bool:
        return self._system.exists(self._path)

    def names(self) -> list[str]:
        """Return the sorted names of the entries in this directory."""
        return sorted(
            status.getPath().getName() for status in self._system.listStatus(self._path)
        )

    def move_to(self, target_path: str) -> None:
        """Move this file or directory to ``target_path``, which must not exist."""
        target = Location(self._spark, target_path)
        self._system.mkdirs(target._path.getParent())
        if target.exists() or not self._system.rename(self._path, target._path):
            raise OSError(f"cannot move {self._address} to {target_path}")

    def read_text(self) -> str:
        stream = self._system.open(self._path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, text: str) -> None:
        """Atomically create this file with the given text. The file must not already exist."""
        temp_path = Location(
            self._spark, f"{self._address}.{uuid4().hex}.pending"
        )._path
        stream = self._system.create(temp_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        if self.exists() or not self._system.rename(temp_path, self._path):
            raise FileExistsError(self._address)


class ManagedFolder(Location):
    """A uniquely named directory created on instantiation. These are the only directories the library deletes."""

    def __init__(self, spark: SparkSession, parent: str, prefix: str):
        self.address = f"{parent.rstrip('/')}/{prefix}-{uuid4().hex}"
        super().__init__(spark, self.address)
        self._system.mkdirs(self._path)

    def remove(self) -> None:
        self._system.delete(self._path, True)

    def remove_at_exit(self) -> None:
        self._system.deleteOnExit(self._path)
