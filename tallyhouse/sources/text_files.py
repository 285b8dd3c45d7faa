"""A sink for text files with exact file names, which Spark's built-in writers do not support.

Lines are shuffled and encoded in parallel, with each task writing a part file. On a mounted
filesystem, tasks then copy the parts into place, each writing its own byte range of a large file.
On other filesystems, Spark's text writer produces the parts, and a store such as HDFS concatenates
them without copying data. A single task writes a whole file only if concat is unsupported. Each
file is published atomically, and task retries and speculative execution are safe.
"""

import hashlib
import os
import sys
import uuid
from collections.abc import Iterable, Iterator
from contextlib import suppress
from dataclasses import dataclass
from itertools import chain, groupby, islice
from operator import itemgetter
from typing import BinaryIO

import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    collect_list,
    count,
    expr,
    format_string,
    lit,
    monotonically_increasing_id,
    posexplode,
    raise_error,
    shiftright,
    sort_array,
    spark_partition_id,
    when,
)

from tallyhouse.execution import materialize, scratch_scope
from tallyhouse.operators.lookup import join_lookup
from tallyhouse.sources.folder import Folder, ManagedFolder

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# A multiple of any page size, so that no two machines write to the same page of a network file.
BYTES_PER_RANGE = 128 << 20

_COPY_BUFFER_BYTES = 1 << 20
_PARTS_PER_BATCH = 10_000


def write_text_files(
    lines: DataFrame,
    output_dir: str,
    *,
    order_by: str | None = None,
    header: str | None = None,
    stretch_bytes: int = BYTES_PER_RANGE,
) -> None:
    """Write `line_text` to one UTF-8 file per `file_name`, overwriting only those files.

    A null `line_text` adds no line, but its file is still created.
    """
    file_name = col("file_name")
    invalid_name_error = raise_error(
        format_string("not a plain file name: '%s'", file_name)
    )
    is_valid_name = ~file_name.isin("", ".", "..") & ~file_name.contains("/")
    lines = lines.withColumn(
        "file_name", when(is_valid_name, file_name).otherwise(invalid_name_error)
    )
    target = Folder(lines.sparkSession, output_dir).create().resolved()
    sort_cols = ["file_name", order_by] if order_by else ["file_name"]
    if not target.is_mounted and not target.can_concat():
        partitioned_df = lines.repartition("file_name")
    elif order_by:
        partitioned_df = lines.repartitionByRange(*sort_cols)
    else:
        partitioned_df = lines.hint("rebalance", "file_name")
    sorted_df = partitioned_df.sortWithinPartitions(*sort_cols)
    if target.is_mounted:
        content_expr = (
            r"CAST(coalesce(concat(line_text, '\n'), '') AS binary) AS content"
        )
        preamble = b"" if header is None else f"{header}\n".encode()
        encoded_df = sorted_df.selectExpr("file_name", content_expr)
        write_mounted_files(encoded_df, target, preamble, stretch_bytes)
    else:
        _write_via_hadoop(sorted_df, target, header)


def _write_via_hadoop(sorted_df: DataFrame, target: Folder, header: str | None) -> None:
    """Write numbered part files via Hadoop, with the header in the first, and concatenate them."""
    with scratch_scope(), ManagedFolder.inside(target, "_parts") as work_dir:
        lines = materialize(
            sorted_df.withColumn("place", monotonically_increasing_id())
        )
        parts_df = materialize(
            lines.groupBy("file_name", _partition_id().alias("task"))
            .agg(F.min("place").alias("part"), count("line_text").alias("lines"))
            .withColumn("opening", F.min("part").over(Window.partitionBy("file_name")))
        )
        header_col = when(expr("place = opening"), lit(header).cast("string"))
        output_lines = array(header_col, "line_text")
        (
            join_lookup(
                lines.withColumn("task", _partition_id()),
                parts_df,
                ["file_name", "task"],
            )
            .select(
                "part",
                "place",
                posexplode(array_compact(output_lines)).alias("rank", "text"),
            )
            .repartition("part")
            .sortWithinPartitions("part", "place", "rank")
            .select("part", "text")
            .write.mode("append")
            .option("maxRecordsPerFile", 0)
            .partitionBy("part")
            .text(work_dir.path, "none")
        )
        has_text = expr("lines > 0") | (
            expr("part = opening") & lit(header is not None)
        )
        written_parts = sort_array(collect_list(when(has_text, col("part"))))
        for file_name, part_ids in (
            parts_df.groupBy("file_name").agg(written_parts).toLocalIterator()
        ):
            part_files = [_promote_part_file(work_dir, part_id) for part_id in part_ids]
            work_dir.move_over(
                _concat_parts(work_dir, part_files), target.child(file_name)
            )


def _partition_id() -> Column:
    return shiftright("place", 33)


def _promote_part_file(work_dir: Folder, part_id: int) -> str:
    """Move a part file up into `work_dir`, as HDFS only concatenates files in one directory."""
    partition_dir = Folder(work_dir.spark, work_dir.child(f"part={part_id}"))
    partition_dir.move(partition_dir.last_name("part-*"), work_dir.child(str(part_id)))
    return str(part_id)


def _concat_parts(work_dir: Folder, part_files: list[str]) -> str:
    if len(part_files) == 1:
        return part_files[0]
    work_dir.publish_text("joined", "")
    if part_files:
        work_dir.concat("joined", part_files)
    return "joined"


def write_mounted_files(
    encoded_df: DataFrame,
    target: Folder,
    preamble: bytes = b"",
    stretch_bytes: int = BYTES_PER_RANGE,
) -> None:
    """Concatenate binary `content` into one file per `file_name`.

    The input must be sorted within and across partitions.
    """
    with scratch_scope(), ManagedFolder.inside(target, "_parts") as work_dir:
        tasks = _MountedWriteTasks(
            work_dir.path.removeprefix("file:"),
            target.path.removeprefix("file:"),
            preamble,
        )
        parts_df = encoded_df.mapInArrow(
            tasks.write_parts, "file_name string, part string, size bigint"
        )
        # A retried task may order its lines differently, so all ranges must use the same parts.
        parts_df = materialize(parts_df.withColumn("part_no", spark_partition_id()))
        (
            _plan_copy_ranges(parts_df, len(preamble), stretch_bytes)
            .repartition(
                target.spark.sparkContext.defaultParallelism, "file_name", "start"
            )
            .sortWithinPartitions("file_name", "start", "part_no")
            .mapInArrow(tasks.fill_stretches, "file_name string")
            .distinct()
            .mapInArrow(tasks.publish_shared_drafts, "file_name string")
            .count()
        )


def _plan_copy_ranges(
    parts_df: DataFrame, preamble_bytes: int, stretch_bytes: int
) -> DataFrame:
    """Compute the slice of each part (`skip`, `length`) to copy into the byte range at `start`."""
    file_window = Window.partitionBy("file_name")
    offsets_df = parts_df.withColumns(
        {
            "part_end": F.sum("size").over(file_window.orderBy("part_no"))
            + preamble_bytes,
            "is_shared": F.sum("size").over(file_window) + preamble_bytes
            >= stretch_bytes,
        }
    )
    range_ids_expr = (
        f"sequence((part_end - size) DIV {stretch_bytes}, part_end DIV {stretch_bytes})"
    )
    return offsets_df.selectExpr(
        "*", f"explode({range_ids_expr}) AS stretch"
    ).selectExpr(
        "file_name",
        "is_shared",
        "part_no",
        "part",
        f"stretch * {stretch_bytes} AS start",
        "greatest(start - (part_end - size), 0) AS skip",
        f"size - skip - greatest(part_end - start - {stretch_bytes}, 0) AS length",
    )


@dataclass(frozen=True)
class _MountedWriteTasks:
    """The three executor-side write steps, for a directory mounted on every executor."""

    work: str
    target: str
    preamble: bytes

    def write_parts(
        self, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        chunks_by_file = groupby(_iter_file_chunks(batches), key=itemgetter(0))
        parts = (
            self._write_part(file_name, chunks) for file_name, chunks in chunks_by_file
        )
        while part_batch := list(islice(parts, _PARTS_PER_BATCH)):
            yield pa.RecordBatch.from_pylist(part_batch)

    def fill_stretches(
        self, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        """Write byte ranges, publish single-range files and yield the names of multi-range ones."""
        rows = (row for batch in batches for row in batch.to_pylist())
        range_key = itemgetter("file_name", "start", "is_shared")
        for (file_name, start, is_shared), slices in groupby(rows, key=range_key):
            first_slices = list(islice(slices, 2))
            if len(first_slices) == 1 and not is_shared and not self.preamble:
                # Fall back to copying if the filesystem does not support hard links.
                with suppress(OSError):
                    self._publish(first_slices[0]["part"], file_name)
                    continue
            temp_path = self._shared_draft(file_name) if is_shared else self._new_path()
            with open(
                os.open(temp_path, os.O_WRONLY | os.O_CREAT, 0o666), "wb"
            ) as output:
                output.seek(start)
                self._copy(chain(first_slices, slices), output)
            if is_shared:
                yield pa.record_batch({"file_name": [file_name]})
            else:
                os.replace(temp_path, f"{self.target}/{file_name}")

    def publish_shared_drafts(
        self, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for file_name in batch["file_name"].to_pylist():
                self._publish(self._shared_draft(file_name), file_name)
            yield batch

    def _write_part(self, file_name: str, chunks: Iterable[tuple[str, bytes]]) -> dict:
        with open(part_path := self._new_path(), "wb") as output:
            size = sum(output.write(content) for _, content in chunks)
        return {"file_name": file_name, "part": part_path, "size": size}

    def _publish(self, temp_path: str, file_name: str) -> None:
        # Rename a hard link so that the temporary file remains available for a retry.
        os.link(temp_path, link_path := self._new_path())
        os.replace(link_path, f"{self.target}/{file_name}")

    def _copy(self, slices: Iterable[dict], output: BinaryIO) -> None:
        if output.tell() == 0:
            output.write(self.preamble)
        for part_slice in slices:
            with open(part_slice["part"], "rb") as part_file:
                part_file.seek(part_slice["skip"])
                for remaining in range(part_slice["length"], 0, -_COPY_BUFFER_BYTES):
                    output.write(part_file.read(min(remaining, _COPY_BUFFER_BYTES)))

    def _new_path(self) -> str:
        return f"{self.work}/{uuid.uuid4().hex}"

    def _shared_draft(self, file_name: str) -> str:
        return f"{self.work}/{hashlib.sha256(file_name.encode()).hexdigest()}"


def _iter_file_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[str, bytes]]:
    for batch in batches:
        runs = pc.run_end_encode(batch["file_name"])
        content = batch["content"].to_numpy(zero_copy_only=False)
        start = 0
        for file_name, end in zip(
            runs.values.to_pylist(), runs.run_ends.to_pylist(), strict=True
        ):
            yield file_name, b"".join(content[start:end])
            start = end
