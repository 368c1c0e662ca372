"""Directory and small-file operations on any file system that Spark is configured for."""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession


def list_input_files(df: DataFrame) -> DataFrame:
    """Return the ``uri`` of every file in a scan's file index, without copying the paths out of the driver JVM."""
    spark = df.sparkSession
    uris = getattr(spark._jvm, "scala.collection.immutable.ArraySeq").unsafeWrapArray(
        df._jdf.inputFiles()
    )
    string_encoder = getattr(spark._jvm, "org.apache.spark.sql.Encoders").STRING()
    return DataFrame(
        spark._jsparkSession.createDataset(uris, string_encoder).toDF(), spark
    ).toDF("uri")


class HadoopDirectory:
    """A directory accessed through the session's Hadoop configuration (local disk, HDFS or an object store)."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = path.rstrip("/")
        self._path_class = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._files = self._path_class(self.path).getFileSystem(
            spark._jsc.hadoopConfiguration()
        )

    def _at(self, name: str):
        return self._path_class(f"{self.path}/{name}")

    def qualified_path(self) -> str:
        """Return the absolute path including its scheme, as reported by file scans."""
        return self._files.makeQualified(self._at("")).toString()

    def exists(self, name: str) -> bool:
        return self._files.exists(self._at(name))

    def names(self) -> list[str]:
        """Return the sorted entry names, or an empty list if the directory does not exist."""
        if not self.exists(""):
            return []
        statuses = self._files.listStatus(self._at(""))
        return sorted(
            statuses[index].getPath().getName() for index in range(len(statuses))
        )

    def read_text(self, name: str) -> str:
        stream = self._files.open(self._at(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def publish(self, name: str, write_fn: Callable[[str], None]) -> None:
        """Publish ``name`` atomically: run ``write_fn`` on a hidden temporary path, then rename. Never overwrites."""
        temp_name = f".draft-{uuid.uuid4().hex}"
        write_fn(f"{self.path}/{temp_name}")
        if self.exists(name) or not self._files.rename(
            self._at(temp_name), self._at(name)
        ):
            raise FileExistsError(f"{self.path}/{name} was created by another writer")

    def publish_text(self, name: str, text: str) -> None:
        def write_text(path: str) -> None:
            stream = self._files.create(self._path_class(path), False)
            try:
                stream.write(text.encode())
            finally:
                stream.close()

        self.publish(name, write_text)
