"""Helpers for sharing intermediate results between job steps while tolerating executor loss."""

import contextvars
import tempfile
from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from tallyhouse.sources.folder import Folder, ManagedFolder, literal_path

_CHECKPOINT_SETTING = "spark.checkpoint.dir"

_scratch_folders: contextvars.ContextVar[list[ManagedFolder]] = contextvars.ContextVar(
    "scratch"
)


def materialize(df: DataFrame) -> DataFrame:
    """Materialize `df` as a reliable checkpoint with the same lifetime as a `new_scratch_path`."""
    _get_or_create_checkpoint_dir(df.sparkSession)
    checkpointed = df.checkpoint()
    _register_cleanup(ManagedFolder.of_checkpoint(checkpointed))
    return checkpointed


def materialize_as_table(df: DataFrame) -> DataFrame:
    """Materialize `df` as a scratch Parquet table.

    Unlike a checkpoint, a table supports column pruning and gives the planner accurate size
    statistics. Use it for large results and for loops that join the previous iteration's output.
    """
    return save_table(df, new_scratch_path(df.sparkSession, "rows"))


def save_table(df: DataFrame, path: str) -> DataFrame:
    """Write `df` as a new Parquet table and return a DataFrame that reads it back."""
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(literal_path(path))


def new_scratch_path(spark: SparkSession, label: str) -> str:
    """Return an unused path on shared storage.

    Data written there is deleted when the enclosing `scratch_scope` exits, or at application exit
    if no scope is active.
    """
    folder = ManagedFolder.inside(
        Folder(spark, _get_or_create_checkpoint_dir(spark)), "tallyhouse"
    )
    _register_cleanup(folder)
    return folder.child(label)


@contextmanager
def scratch_scope() -> Iterator[None]:
    """Delete the block's scratch data on exit, so it does not accumulate during long runs."""
    scoped_folders: list[ManagedFolder] = []
    token = _scratch_folders.set(scoped_folders)
    try:
        yield
    finally:
        _scratch_folders.reset(token)
        for folder in scoped_folders:
            folder.remove()


def run_concurrently(spark: SparkSession, *steps: Callable[[], Any]) -> list[Any]:
    """Run independent steps as concurrent Spark jobs and return their results in order."""
    with ThreadPoolExecutor(len(steps)) as pool:
        futures = [
            pool.submit(
                contextvars.copy_context().run, inheritable_thread_target(spark)(step)
            )
            for step in steps
        ]
        return [future.result() for future in futures]


def _register_cleanup(folder: ManagedFolder) -> None:
    scoped_folders = _scratch_folders.get(None)
    if scoped_folders is None:
        folder.remove_at_exit()
    else:
        scoped_folders.append(folder)


def _get_or_create_checkpoint_dir(spark: SparkSession) -> str:
    """Return the application's checkpoint directory, configuring it first if it is not set."""
    context = spark.sparkContext
    if not context.getCheckpointDir():
        path = spark.conf.get(_CHECKPOINT_SETTING, None)
        if not path and context.master.split("[")[0] != "local":
            raise RuntimeError(
                f"set {_CHECKPOINT_SETTING} to a folder that all executors share"
            )
        context.setCheckpointDir(path or tempfile.mkdtemp(prefix="tallyhouse-"))
    return context.getCheckpointDir()
