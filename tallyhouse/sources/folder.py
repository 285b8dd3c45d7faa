"""Folder operations on any file system accessible to the Spark session."""

from __future__ import annotations

import os
import re
import uuid
from collections.abc import Iterable, Iterator, Sequence
from contextlib import suppress
from pathlib import Path
from typing import NamedTuple, Self

from pyspark.sql import DataFrame, SparkSession

_GLOB_CHARACTER = re.compile(r"[\\*?\[\]{}]")
_STATUSES_PER_CALL = 10_000


class FileEntry(NamedTuple):
    """File metadata. The unit of `modified` varies by file system; use it only for comparisons."""

    name: str
    size: int
    modified: int


def literal_path(path: str) -> str:
    """Escape a path so that Spark readers do not interpret it as a glob pattern."""
    return _GLOB_CHARACTER.sub(r"\\\g<0>", path)


def escape_glob_paths(spark: SparkSession, paths: Iterable[str]) -> Sequence[str]:
    """Escape paths for a Spark reader, batching them to avoid one JVM call per path."""
    java_util = spark._jvm.java.util
    return java_util.Collections.list(
        java_util.StringTokenizer("\0".join(map(literal_path, paths)), "\0")
    )


class Folder:
    """A folder that may not exist yet. `path` is fully qualified, including the scheme."""

    def __init__(self, spark: SparkSession, path: str | os.PathLike):
        self.spark = spark
        self._hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        location = self._hadoop_path(os.fspath(path))
        self._files = location.getFileSystem(spark._jsc.hadoopConfiguration())
        self._location = self._files.makeQualified(location)
        self.path: str = self._location.toString()
        self.is_mounted = self.path.startswith("file:")

    def child(self, name: str) -> str:
        return f"{self.path.rstrip('/')}/{name}"

    def create(self) -> Self:
        self._files.mkdirs(self._location)
        return self

    def resolved(self) -> Folder:
        """Resolve this existing folder through any mount table to its underlying file system."""
        return Folder(self.spark, self._files.resolvePath(self._location).toString())

    def has(self, name: str) -> bool:
        return self._files.exists(self._hadoop_path(self.child(name)))

    def entries(self) -> Iterator[FileEntry]:
        """Yield this folder's files non-recursively, avoiding one JVM call per file."""
        resolved_folder = self if self.is_mounted else self.resolved()
        if resolved_folder.is_mounted:
            with os.scandir(resolved_folder.path.removeprefix("file:")) as dir_entries:
                for entry in filter(os.DirEntry.is_file, dir_entries):
                    with suppress(FileNotFoundError):
                        yield FileEntry(
                            entry.name, entry.stat().st_size, entry.stat().st_mtime_ns
                        )
            return
        statuses = resolved_folder._files.listStatus(resolved_folder._location)
        for start in range(0, len(statuses), _STATUSES_PER_CALL):
            indices = range(start, min(start + _STATUSES_PER_CALL, len(statuses)))
            getters = ("isFile", "getPath", "getLen", "getModificationTime")
            columns = (self._ask_each(statuses, indices, getter) for getter in getters)
            for is_file, path, size, modified in zip(*columns, strict=True):
                if is_file == "true":
                    yield FileEntry(path.rpartition("/")[2], int(size), int(modified))

    def file_sizes(self) -> Iterator[tuple[str, int]]:
        return ((entry.name, entry.size) for entry in self.entries())

    def last_name(self, pattern: str) -> str | None:
        """Return the lexicographically last name matching a glob pattern, or None."""
        matches = self._files.globStatus(
            self._hadoop_path(f"{literal_path(self.path)}/{pattern}")
        )
        return matches[len(matches) - 1].getPath().getName() if matches else None

    def read_text(self, name: str) -> str:
        stream = self._files.open(self._hadoop_path(self.child(name)))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def publish_text(self, name: str, text: str) -> None:
        """Create a text file atomically. Raises `FileExistsError` if it already exists.

        Only one concurrent writer succeeds, provided the folder is locally mounted or the file
        system's rename never overwrites.
        """
        temp_name = f"_draft-{uuid.uuid4().hex}"
        if self.is_mounted:
            temp_path = Path(self.create().path.removeprefix("file:"), temp_name)
            temp_path.write_bytes(text.encode())
            try:
                os.link(temp_path, temp_path.with_name(name))
            finally:
                temp_path.unlink()
            return
        stream = self._files.create(self._hadoop_path(self.child(temp_name)), False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        self.move(temp_name, self.child(name))

    def can_concat(self) -> bool:
        """Return whether the file system can concatenate files without copying, as HDFS does."""
        return self._files.hasPathCapability(
            self._location, "fs.capability.paths.concat"
        )

    def concat(self, target_name: str, source_names: Sequence[str]) -> None:
        """Move the contents of the source files to the end of the target file."""
        paths = self.spark.sparkContext._gateway.new_array(
            self._hadoop_path, len(source_names)
        )
        for index, name in enumerate(source_names):
            paths[index] = self._hadoop_path(self.child(name))
        self._files.concat(self._hadoop_path(self.child(target_name)), paths)

    def move_over(self, name: str, target: str) -> None:
        """Rename a file in this folder to `target`, overwriting any existing file."""
        hadoop = self.spark._jvm.org.apache.hadoop.fs
        options = self.spark.sparkContext._gateway.new_array(hadoop.Options.Rename, 1)
        options[0] = hadoop.Options.Rename.OVERWRITE
        context = hadoop.FileContext.getFileContext(
            self._files.getUri(), self._files.getConf()
        )
        context.rename(
            self._hadoop_path(self.child(name)), self._hadoop_path(target), options
        )

    def move(self, name: str, target: str) -> None:
        """Rename an entry in this folder. Raises `FileExistsError` if `target` already exists."""
        destination = self._hadoop_path(target)
        source = self._hadoop_path(self.child(name))
        if self._files.exists(destination) or not self._files.rename(
            source, destination
        ):
            error_type = FileExistsError if self._files.exists(destination) else OSError
            raise error_type(f"could not rename {self.child(name)} to {target}")

    def _ask_each(self, array, indices: range, getter: str) -> list[str]:
        """Call a getter on the JVM array elements at `indices`, fetching results in one batch."""
        commons = self.spark._jvm.org.apache.commons
        iterator_utils = commons.collections4.IteratorUtils
        results = iterator_utils.transformedIterator(
            iterator_utils.arrayIterator(array, indices.start, indices.stop),
            commons.collections4.TransformerUtils.invokerTransformer(getter),
        )
        return commons.lang3.StringUtils.join(results, "\0\0").split("\0\0")


class ManagedFolder(Folder):
    """A uniquely named folder created by this run. The library never deletes other folders."""

    @classmethod
    def inside(cls, parent: Folder, prefix: str) -> ManagedFolder:
        return cls(parent.spark, parent.child(f"{prefix}-{uuid.uuid4().hex}")).create()

    @classmethod
    def of_checkpoint(cls, df: DataFrame) -> ManagedFolder:
        """Return the checkpoint folder of a DataFrame returned directly by `checkpoint`."""
        return cls(
            df.sparkSession, df._jdf.logicalPlan().rdd().getCheckpointFile().get()
        )

    def __enter__(self) -> ManagedFolder:
        return self

    def __exit__(self, exc_type, exc_value, traceback) -> None:
        self.remove()

    def remove(self) -> None:
        self._files.delete(self._location, True)

    def remove_at_exit(self) -> None:
        self._files.deleteOnExit(self._location)
