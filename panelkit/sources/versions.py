"""Small tables that are replaced as a whole, and the removal of versions nobody needs.

A new version is written beside the old one and counts once Spark has marked it complete, so a
replacement that breaks off leaves the table as it was. Only versions that this process wrote
are ever removed, and the one before the newest stays for readers that have begun with it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

#: Newest versions of a table, or of a part of one, that stay on disk.
KEPT_VERSIONS = 2


def file_at(spark: SparkSession, path: str):
    """The file system that holds ``path``, and ``path`` as it names it."""
    name = spark._jvm.org.apache.hadoop.fs.Path(path)
    return name.getFileSystem(spark._jsc.hadoopConfiguration()), name


def is_complete(spark: SparkSession, path: str) -> bool:
    """Whether a job has written the table at ``path`` to its end."""
    files, mark = file_at(spark, f"{path}/_SUCCESS")
    return files.exists(mark)


class OwnVersions:
    """The version folders that this process wrote, by table part; old ones are removed."""

    def __init__(self, spark: SparkSession) -> None:
        self.spark, self.written = spark, {}

    def add(self, part: int, path: str) -> None:
        """Note that ``path`` holds a new version of ``part`` and remove those no longer needed."""
        own = self.written.setdefault(part, [])
        own.append(path)
        while len(own) > KEPT_VERSIONS:
            files, folder = file_at(self.spark, own.pop(0))
            files.delete(folder, True)


class VersionedTable:
    """A small table at ``path``; with ``schema``, one without a version reads as empty."""

    def __init__(self, spark: SparkSession, path: str, schema: T.StructType | None = None) -> None:
        self.spark, self.path, self.schema = spark, path, schema
        self.own = OwnVersions(spark)

    def _versions(self) -> dict[int, bool]:
        """Every version on disk and whether it is complete."""
        files, folder = file_at(self.spark, self.path)
        if not files.exists(folder):
            return {}
        found = [status.getPath() for status in files.listStatus(folder) if status.getPath().getName().startswith("version=")]
        return {int(p.getName().split("=")[1]): is_complete(self.spark, p.toString()) for p in found}

    def exists(self) -> bool:
        """Whether a version is complete."""
        return any(self._versions().values())

    def read(self) -> DataFrame:
        """The newest complete version."""
        complete = [version for version, done in self._versions().items() if done]
        if not complete and self.schema is not None:
            return self.spark.createDataFrame([], self.schema)
        reader = self.spark.read.schema(self.schema) if self.schema is not None else self.spark.read
        return reader.parquet(f"{self.path}/version={max(complete, default=0)}")

    def replace(self, df: DataFrame) -> None:
        """Put ``df`` in place of the table's content; it may read the table itself."""
        path = f"{self.path}/version={max(self._versions(), default=0) + 1}"
        df.coalesce(1).write.parquet(path)
        self.own.add(0, path)
