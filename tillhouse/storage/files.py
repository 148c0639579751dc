"""File utilities for any Hadoop-compatible file system."""

import uuid

from pyspark.sql import SparkSession

_DIGITS = 10


def numbered(number: int) -> str:
    """Zero-pad a number so that lexicographic order matches numeric order."""
    return str(number).zfill(_DIGITS)


def is_numbered(name: str) -> bool:
    return len(name) == _DIGITS and name.isdecimal()


class Folder:
    """A directory on HDFS, an object store or the local disk."""

    def __init__(self, spark: SparkSession, path: str):
        self._jvm = spark._jvm
        self._path_class = getattr(self._jvm, "org.apache.hadoop.fs.Path")
        self._path = self._path_class(path)
        self._system = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def names(self) -> list[str]:
        """Return the sorted names of non-hidden entries, or an empty list if the directory does not exist."""
        if not self._system.exists(self._path):
            return []
        names = (
            status.getPath().getName() for status in self._system.listStatus(self._path)
        )
        return sorted(name for name in names if not name.startswith((".", "_")))

    def has(self, name: str) -> bool:
        return self._system.exists(self._path_class(self._path, name))

    def last_number(self, suffix: str = "") -> int:
        """Return the highest n for which an entry named `numbered(n) + suffix` exists, or 0 if there is none."""
        matches = self._system.globStatus(
            self._path_class(self._path, "[0-9]" * _DIGITS + suffix)
        )
        return (
            int(
                matches[len(matches) - 1]
                .getPath()
                .toString()
                .removesuffix(suffix)[-_DIGITS:]
            )
            if matches
            else 0
        )

    def read_text(self, name: str) -> str:
        stream = self._system.open(self._path_class(self._path, name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, name: str, text: str) -> None:
        """Create a text file atomically, raising `FileExistsError` if it already exists."""
        target_path = self._path_class(self._path, name)
        temp_path = self._path_class(self._path, f"_draft-{uuid.uuid4().hex}")
        stream = self._system.create(temp_path, False)
        try:
            stream.write(bytearray(text.encode()))
        finally:
            stream.close()
        if self._system.exists(target_path) or not self._system.rename(
            temp_path, target_path
        ):
            raise FileExistsError(target_path.toString())
