"""Intermediate tables in the cluster's shared folder, `spark.checkpoint.dir`.

Lineage is cut by writing Parquet there. Such a table survives the loss of any executor, can be
read column by column and tells later joins its true size. It is removed at the end of the
enclosing `scratch_scope`, or else when the Spark application ends.
"""

import logging
import tempfile
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar, copy_context
from typing import Any

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from creditroll.runtime.files import UniquePath
from creditroll.runtime.session import trim_native_heap
from creditroll.runtime.sizing import is_broadcastable

log = logging.getLogger(__name__)

Metrics = dict[str, Any]

_scope: ContextVar[list[UniquePath] | None] = ContextVar("scratch_scope", default=None)

# An intermediate table is only read by the job that wrote it, so it needs no `_SUCCESS` marker.
_WRITE_OPTIONS = {"mapreduce.fileoutputcommitter.marksuccessfuljobs": "false"}


def get_shared_dir(spark: SparkSession) -> str:
    """Return this library's subdirectory of the checkpoint directory shared by all executors.

    The checkpoint directory may only be left unset in local mode.
    """
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if not checkpoint_dir:
        if not sc.master.startswith("local"):
            raise ValueError(
                "Set spark.checkpoint.dir to a folder that all executors share"
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="creditroll-"))
        checkpoint_dir = sc.getCheckpointDir()
    return f"{checkpoint_dir.rstrip('/')}/creditroll"


def resolve_output_dir(spark: SparkSession, output_dir: str | None) -> str:
    """Return `output_dir` if given, otherwise a new path under the shared directory."""
    if output_dir:
        return str(output_dir).rstrip("/")
    default_dir = UniquePath(spark, get_shared_dir(spark), "output").path
    log.info("No output folder was given, writing to %s", default_dir)
    return default_dir


@contextmanager
def scratch_scope() -> Iterator[None]:
    """Delete the block's intermediate tables when it exits instead of at application shutdown."""
    scratch_dirs: list[UniquePath] = []
    token = _scope.set(scratch_dirs)
    try:
        yield
    finally:
        _scope.reset(token)
        for scratch_dir in scratch_dirs:
            scratch_dir.remove()


@contextmanager
def scratch_folder(spark: SparkSession) -> Iterator[UniquePath]:
    """Yield a new scratch path, then register it for cleanup at scope or application exit."""
    scratch_dir = UniquePath(spark, get_shared_dir(spark), "scratch")
    try:
        yield scratch_dir
    finally:
        if (scope := _scope.get()) is None:
            scratch_dir.remove_on_exit()
        else:
            scope.append(scratch_dir)


def materialise(rows: DataFrame) -> DataFrame:
    """Write `rows` to an intermediate table and return a DataFrame that reads it."""
    return materialise_with_metrics(rows)[0]


def materialise_with_metrics(
    rows: DataFrame, /, **metric_exprs: str
) -> tuple[DataFrame, Metrics]:
    """Materialise `rows` and compute the given SQL aggregates in the same pass."""
    with scratch_folder(rows.sparkSession) as scratch_dir:
        return _write(rows, scratch_dir, metric_exprs)


def materialise_and_clean_up(build_fn: Callable[[], DataFrame]) -> DataFrame:
    """Materialise the result of `build_fn`, then free its intermediate tables and native memory."""
    outer_context = copy_context()
    with scratch_scope():
        result_df = outer_context.run(materialise, build_fn())
    trim_native_heap(result_df.sparkSession)
    return result_df


def materialise_for_size_stats(rows: DataFrame) -> DataFrame:
    """Materialise `rows` if its sources are large, so size checks use its reduced size."""
    return rows if is_broadcastable(rows) else materialise(rows)


class IterationCheckpoints:
    """Checkpoints of an iterative computation, retaining the latest `keep` (all by default)."""

    def __init__(self, keep: int | None = None):
        self._keep = keep
        self._folders: list[UniquePath] = []
        self._newest: DataFrame | None = None

    def save(
        self, rows: DataFrame, /, **metric_exprs: str
    ) -> tuple[DataFrame, Metrics]:
        """Write the next checkpoint and return it with metrics, like `materialise_with_metrics`."""
        with scratch_folder(rows.sparkSession) as scratch_dir:
            self._newest, metrics = _write(rows, scratch_dir, metric_exprs)
        self._folders.append(scratch_dir)
        if self._keep is not None and len(self._folders) > self._keep:
            self._folders.pop(0).remove()
        return self._newest, metrics

    def together(self) -> DataFrame:
        """Read all retained checkpoints in a single scan."""
        reader = self._newest.sparkSession.read.schema(self._newest.schema)
        return reader.parquet(*(scratch_dir.path for scratch_dir in self._folders))


def _write(
    rows: DataFrame, scratch_dir: UniquePath, metric_exprs: dict[str, str]
) -> tuple[DataFrame, Metrics]:
    observation = Observation()
    if metric_exprs:
        metric_cols = [F.expr(expr).alias(name) for name, expr in metric_exprs.items()]
        rows = rows.observe(observation, *metric_cols)
    rows.write.options(**_WRITE_OPTIONS).parquet(scratch_dir.path)
    materialised_df = rows.sparkSession.read.schema(rows.schema).parquet(
        scratch_dir.path
    )
    return materialised_df, observation.get if metric_exprs else {}
