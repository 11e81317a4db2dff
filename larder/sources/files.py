"""File system operations that Spark's readers and writers do not provide."""

import copy
import hashlib
import uuid
from typing import Self

from pyspark.sql import SparkSession


class HadoopPath:
    """A Hadoop path whose file system is resolved from the session's configuration."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._path = spark._jvm.org.apache.hadoop.fs.Path(path)
        self._fs = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def __truediv__(self, name: str) -> Self:
        child = copy.copy(self)
        child._path = self._path.suffix(f"/{name}")
        return child

    def qualified(self) -> str:
        """Return the fully qualified path, including its scheme."""
        return self._fs.makeQualified(self._path).toString()

    def exists(self) -> bool:
        return self._fs.exists(self._path)

    def is_file(self) -> bool:
        return self._fs.isFile(self._path)

    def names(self) -> list[str]:
        """Return the directory's sorted entry names, or an empty list if it does not exist."""
        statuses = self._fs.listStatus(self._path) if self.exists() else []
        return sorted(status.getPath().getName() for status in statuses)

    def size(self) -> int:
        """Return the size in bytes of this file, or of all files under this directory."""
        return self._fs.getContentSummary(self._path).getLength()

    def make_folder(self) -> None:
        self._fs.mkdirs(self._path)

    def read_text(self) -> str:
        stream = self._fs.open(self._path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def stamp(self) -> str:
        """Recursively hash the path, size and modification time of each file visible to Spark."""
        files, pending_dirs = [], [self._path]
        while pending_dirs:
            for status in self._fs.listStatus(pending_dirs.pop()):
                path = status.getPath()
                name = path.getName()
                if (
                    name.startswith((".", "_"))
                    and "=" not in name
                    and not path.equals(self._path)
                ):
                    continue
                if status.isDirectory():
                    pending_dirs.append(path)
                else:
                    files.append(
                        (path.toString(), status.getLen(), status.getModificationTime())
                    )
        return hashlib.sha256(repr(sorted(files)).encode()).hexdigest()

    def move_to(self, target: Self) -> None:
        """Rename this file or directory to `target`, which must not already exist."""
        if target.exists() or not self._fs.rename(self._path, target._path):
            raise OSError(f"cannot move {self.qualified()} to {target.qualified()}")

    def create_text(self, text: str) -> None:
        """Atomically create a text file at this path, which must not already exist."""
        temp_path = self._path.suffix(f".{uuid.uuid4().hex}.draft")
        stream = self._fs.create(temp_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        if self.exists() or not self._fs.rename(temp_path, self._path):
            self._fs.delete(temp_path, False)
            raise FileExistsError(self.qualified())
