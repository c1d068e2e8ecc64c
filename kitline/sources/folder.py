"""Basic file operations for any Hadoop-compatible file system."""

import os
from contextlib import closing

from pyspark.sql import DataFrame, SparkSession

Location = str | os.PathLike


class Folder:
    """A directory on local disk, HDFS or an object store. Entry names are relative to it."""

    def __init__(self, spark: SparkSession, path: Location) -> None:
        self.path = str(path).rstrip("/")
        self._hadoop_path = spark._jvm.org.apache.hadoop.fs.Path
        hadoop_conf = spark._jsparkSession.sessionState().newHadoopConf()
        self._files = self._hadoop_path(self.path).getFileSystem(hadoop_conf)

    @property
    def qualified_path(self) -> str:
        """The fully qualified path, including scheme and host, for processes without Spark's configuration."""
        return self._files.makeQualified(self._hadoop_path(self.path)).toString()

    def exists(self, name: str = "") -> bool:
        """Return whether the directory, or the named entry in it, exists."""
        return self._files.exists(self._hadoop_path(self.locate(name)))

    def make(self) -> None:
        """Create the directory if it does not exist."""
        self._files.mkdirs(self._hadoop_path(self.path))

    def locate(self, name: str) -> str:
        """Return the full path of an entry."""
        return f"{self.path}/{name}"

    def names(self, subdir: str = "") -> list[str]:
        """Return the sorted entry names, or an empty list if the directory does not exist."""
        path = self._hadoop_path(self.locate(subdir))
        entries = self._files.listStatus(path) if self._files.exists(path) else []
        return sorted(entry.getPath().getName() for entry in entries)

    def read(self, name: str) -> bytes:
        """Read a small file."""
        with closing(self._files.open(self._hadoop_path(self.locate(name)))) as stream:
            return stream.readAllBytes()

    def create(self, name: str, content: bytes) -> None:
        """Write a small file, failing if it already exists."""
        with closing(
            self._files.create(self._hadoop_path(self.locate(name)), False)
        ) as stream:
            stream.write(content)

    def reveal(self, staging_name: str, final_name: str) -> None:
        """Commit a staged file or directory by renaming it, failing if the target already exists."""
        source = self._hadoop_path(self.locate(staging_name))
        target = self._hadoop_path(self.locate(final_name))
        if self._files.exists(target) or not self._files.rename(source, target):
            raise FileExistsError(
                f"{self.locate(final_name)} was created by another writer."
            )


def get_first_and_last_file(df: DataFrame) -> list[str]:
    """Return the first and last input file URIs of ``df`` in lexicographic order."""
    # DataFrame.inputFiles would make a separate JVM call for each file name.
    files = getattr(df.sparkSession._jvm, "scala.Predef").genericWrapArray(
        df._jdf.inputFiles()
    )
    uris = files.mkString("\n").split("\n")
    return sorted({min(uris), max(uris)} - {""})


def read_parquet_column_names(spark: SparkSession, uri: str) -> set[str]:
    """Read the top-level column names from a Parquet file's footer."""
    jvm = spark._jvm
    hadoop_conf = spark._jsparkSession.sessionState().newHadoopConf()
    path = getattr(jvm, "org.apache.hadoop.fs.Path")(getattr(jvm, "java.net.URI")(uri))
    with closing(
        getattr(jvm, "org.apache.parquet.hadoop.ParquetFileReader").open(
            hadoop_conf, path
        )
    ) as reader:
        return {
            column.getName()
            for column in reader.getFileMetaData().getSchema().getFields().toArray()
        }
