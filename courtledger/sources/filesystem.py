"""File operations that Spark's readers and writers don't provide, for any Hadoop file system."""

import json
import re

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, DataFrameWriter, SparkSession

# Exceptions that a checksummed file system raises for a partially written file.
_TRUNCATED_FILE_ERRORS = (
    "org.apache.hadoop.fs.ChecksumException",
    "java.io.EOFException",
)

# Spark writer output: part files, partition directories, markers, checksums and staging data.
_SPARK_OUTPUT_PATTERN = re.compile(
    r"part-\d.*|\w+=.*|_SUCCESS|_(common_)?metadata|\..*\.crc"
    r"|_temporary|__magic.*|\.spark-staging.*"
)


class Folder:
    """A directory on the Hadoop file system resolved from its path. It need not exist yet."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = path.rstrip("/")
        self._to_path = spark._jvm.org.apache.hadoop.fs.Path
        self._system = self._to_path(self.path).getFileSystem(
            spark._jsc.hadoopConfiguration()
        )

    def names(self) -> list[str]:
        """List the names of the files and subdirectories, non-recursively."""
        dir_path = self._to_path(self.path)
        if not self._system.exists(dir_path):
            return []
        return [
            status.getPath().getName() for status in self._system.listStatus(dir_path)
        ]

    def size(self, enough: int) -> int:
        """Sum file sizes recursively, stopping early once the total reaches ``enough`` bytes."""
        files = self._system.listFiles(self._to_path(self.path), True)
        total_bytes = 0
        while total_bytes < enough and files.hasNext():
            total_bytes += files.next().getLen()
        return total_bytes

    def read_note(self, name: str) -> dict | None:
        """Read a small JSON file, returning None if it is missing or truncated."""
        if not self._system.exists(self._inside(name)):
            return None
        stream = self._system.open(self._inside(name))
        try:
            return json.loads(bytes(stream.readAllBytes()))
        except json.JSONDecodeError:
            return None
        except Py4JJavaError as error:
            if error.java_exception.getClass().getName() in _TRUNCATED_FILE_ERRORS:
                return None
            raise
        finally:
            stream.close()

    def write_note(self, name: str, content: dict) -> None:
        """Write a small JSON file."""
        stream = self._system.create(self._inside(name), True)
        try:
            stream.write(json.dumps(content).encode())
        finally:
            stream.close()

    def rename(self, name: str, new_name: str) -> None:
        """Rename a file in this directory."""
        if not self._system.rename(self._inside(name), self._inside(new_name)):
            raise OSError(f"Could not rename {name} to {new_name} in {self.path}.")

    def _inside(self, name: str):
        return self._to_path(f"{self.path}/{name}")


def create_overwrite_writer(
    df: DataFrame, path: str, *renamed_parts: str
) -> DataFrameWriter:
    """Create a writer for ``df`` that overwrites the previous output in ``path``.

    Spark clears the directory first, so this raises FileExistsError if it contains anything other
    than job output. That prevents a wrong path from deleting an archive, stored table or user files.
    """
    names = set(Folder(df.sparkSession, path).names()).difference(renamed_parts)
    if unexpected := sorted(
        name for name in names if not _SPARK_OUTPUT_PATTERN.fullmatch(name)
    ):
        raise FileExistsError(
            f"{path} is not replaced, since it holds {unexpected[0]}."
        )
    return df.write.mode("overwrite").option("partitionOverwriteMode", "static")
