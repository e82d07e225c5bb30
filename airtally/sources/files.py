"""File operations that Spark's writers do not provide, for any Hadoop-compatible file system."""

import re
import uuid
from collections.abc import Iterator
from contextlib import closing, contextmanager

from pyspark.sql import SparkSession

_PART_FILE_PATTERN = re.compile(r"part-\d+-([0-9a-f-]{36})")


class Location:
    """A file or directory on shared storage."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = str(path).rstrip("/")
        self._path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(self.path)
        self._fs = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def __truediv__(self, name: str) -> "Location":
        return Location(self.spark, f"{self.path}/{name}")

    @property
    def name(self) -> str:
        return self._path.getName()

    @property
    def uri(self) -> str:
        """The fully qualified URI, including the scheme, for non-Spark readers."""
        return self._fs.makeQualified(self._path).toUri().toASCIIString()

    @property
    def parent(self) -> "Location":
        return Location(
            self.spark, self._fs.makeQualified(self._path).getParent().toString()
        )

    def exists(self) -> bool:
        return self._fs.exists(self._path)

    def is_file(self) -> bool:
        return self.exists() and self._fs.getFileStatus(self._path).isFile()

    def names(self) -> list[str]:
        """Return the directory's sorted entry names, or an empty list if it does not exist."""
        if not self.exists():
            return []
        return sorted(
            status.getPath().getName() for status in self._fs.listStatus(self._path)
        )

    def partition_folders(self, depth: int) -> dict[str, int]:
        """Map each `column=value` partition directory at `depth` to its modification time."""
        return self._matches(["*=*"] * depth)

    def part_files(self, depth: int) -> list[str]:
        """Return the relative paths of the data files in the partition directories at `depth`."""
        return list(self._matches([*["*=*"] * depth, "part-*"]))

    def write_ids(self) -> Iterator[str]:
        """Recursively yield each data file's write ID, the UUID shared by a Spark write's files."""
        for name in self.names():
            if part_match := _PART_FILE_PATTERN.match(name):
                yield part_match[1]
            elif not name.startswith(("_", ".")):
                yield from (
                    [name] if (self / name).is_file() else (self / name).write_ids()
                )

    def _matches(self, patterns: list[str]) -> dict[str, int]:
        def get_relative_path(status) -> str:
            return "/".join(status.getPath().toString().split("/")[-len(patterns) :])

        statuses = self._fs.globStatus((self / "/".join(patterns))._path)
        return {
            get_relative_path(status): status.getModificationTime()
            for status in statuses
        }

    def make_folder(self) -> None:
        self._fs.mkdirs(self._path)

    def read_text(self) -> str:
        with closing(self._fs.open(self._path)) as stream:
            return bytes(stream.readAllBytes()).decode()

    def write_text(self, text: str) -> None:
        with closing(self._fs.create(self._path, True)) as stream:
            stream.write(text.encode())

    def rename(self, target: "Location") -> None:
        """Move this file or directory to `target`, which must not already exist."""
        if target.exists():
            raise FileExistsError(target.path)
        self._fs.mkdirs(target._path.getParent())
        if not self._fs.rename(self._path, target._path):
            raise OSError(f"Could not rename {self.path} to {target.path}")

    @contextmanager
    def new_subfolder(self) -> Iterator["Location"]:
        """Yield a new temporary subdirectory, which is deleted on exit unless the block raises."""
        temp_dir = self / uuid.uuid4().hex
        temp_dir.make_folder()
        yield temp_dir
        temp_dir.remove()

    def remove(self) -> None:
        """Delete recursively. Use only if this process created the directory and its contents."""
        self._fs.delete(self._path, True)
