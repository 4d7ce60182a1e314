"""File operations that the DataFrame API lacks, for any Hadoop-compatible file system."""

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

from inktrail.session import new_scratch_path


class Folder:
    """A directory on a Hadoop-compatible file system. It may not exist yet."""

    def __init__(self, spark: SparkSession, path: str):
        self._path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
        self._files = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def _child(self, name: str):
        return self._path.suffix(f"/{name}")

    def uri(self) -> str:
        """Return the fully qualified URI of the directory, including its scheme."""
        return self._files.makeQualified(self._path).toString()

    def size(self) -> int:
        """Return the total size in bytes of all files under the directory."""
        return self._files.getContentSummary(self._path).getLength()

    def contains(self, name: str) -> bool:
        return self._files.exists(self._child(name))

    def names(self) -> list[str]:
        """List the names of files and subdirectories, non-recursively."""
        return [
            status.getPath().getName() for status in self._files.listStatus(self._path)
        ]

    def move(self, name: str, new_name: str) -> None:
        """Move a file or subdirectory to a new relative path, which must not exist."""
        target = self._child(new_name)
        self._files.mkdirs(target.getParent())
        if self.contains(new_name) or not self._files.rename(self._child(name), target):
            raise FileExistsError(f"{self.uri()}/{new_name}")

    def read_text(self, name: str) -> str:
        stream = self._files.open(self._child(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, name: str, text: str) -> None:
        """Create a text file atomically; fail if it already exists."""
        temp_name = f"_draft-{uuid.uuid4().hex}"
        stream = self._files.create(self._child(temp_name), False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        self.move(temp_name, name)


@contextmanager
def scratch_folder(spark: SparkSession) -> Iterator[str]:
    """Yield the URI of a new, randomly named temporary directory and delete it on exit."""
    temp_dir = Folder(spark, new_scratch_path(spark, "scratch"))
    temp_dir._files.mkdirs(temp_dir._path)
    try:
        yield temp_dir.uri()
    finally:
        temp_dir._files.delete(temp_dir._path, True)
