"""An append-only log of small JSON records on any file system that Spark can write to."""

import json
import uuid
from dataclasses import dataclass

from pyspark.sql import SparkSession


def _locate(spark: SparkSession, location: str):
    path = spark._jvm.org.apache.hadoop.fs.Path(location)
    return path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), path


def qualify_path(spark: SparkSession, location: str) -> str:
    """Return the fully qualified URI of a location, so it resolves the same way on every node."""
    file_system, path = _locate(spark, location)
    return file_system.makeQualified(path).toString()


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return a directory's sorted entry names, or an empty list if it does not exist."""
    file_system, path = _locate(spark, folder)
    if not file_system.exists(path):
        return []
    return sorted(status.getPath().getName() for status in file_system.listStatus(path))


@dataclass(frozen=True)
class Journal:
    """A directory of sequentially numbered JSON records, such as success markers.

    Records are written atomically and are immutable. Only one writer at a time is supported.
    """

    spark: SparkSession
    folder: str

    def records(self) -> list[dict]:
        return [self._read(name) for name in self._names()]

    def latest(self) -> dict | None:
        file_names = self._names()
        return self._read(file_names[-1]) if file_names else None

    def append(self, record: dict) -> None:
        file_names = self._names()
        sequence_number = (
            int(file_names[-1].removesuffix(".json")) + 1 if file_names else 0
        )
        file_system, temp_path = _locate(
            self.spark, f"{self.folder}/{uuid.uuid4().hex}.draft"
        )
        _, final_path = _locate(
            self.spark, f"{self.folder}/{sequence_number:010d}.json"
        )
        stream = file_system.create(temp_path, False)
        try:
            stream.write(json.dumps(record, allow_nan=False).encode())
        finally:
            stream.close()
        if file_system.exists(final_path) or not file_system.rename(
            temp_path, final_path
        ):
            raise OSError(f"another job is writing to {self.folder}")

    def _names(self) -> list[str]:
        return [
            name
            for name in list_names(self.spark, self.folder)
            if name.endswith(".json")
        ]

    def _read(self, file_name: str) -> dict:
        file_system, path = _locate(self.spark, f"{self.folder}/{file_name}")
        stream = file_system.open(path)
        try:
            return json.loads(stream.readAllBytes())
        finally:
            stream.close()
