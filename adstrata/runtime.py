"""Session-level helpers: shared storage, checkpointing, bounded collects and concurrent actions."""

from __future__ import annotations

import atexit
import shutil
import tempfile
import uuid
from collections.abc import Callable, Iterable, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from typing import Any

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, Observation, Row, SparkSession
from pyspark.sql.functions import expr
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

CHECKPOINT_SETTING = "spark.checkpoint.dir"
MAX_CONCURRENT_ACTIONS = 8


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession tuned for these jobs; they also run on any other session."""
    builder = SparkSession.builder.appName("adstrata").config(
        map={
            "spark.ui.enabled": "false",
            "spark.ui.showConsoleProgress": "false",
            "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
            "spark.python.sql.dataFrameDebugging.enabled": "false",
            "spark.sql.codegen.cache.maxEntries": "1000",
            "spark.sql.session.timeZone": "UTC",
            **(settings or {}),
        }
    )
    return (builder.master(master) if master else builder).getOrCreate()


def _create_temp_folder() -> str:
    """Create a local temporary folder that is deleted on process exit."""
    temp_folder = tempfile.mkdtemp(prefix="adstrata-")
    atexit.register(shutil.rmtree, temp_folder, ignore_errors=True)
    return temp_folder


def get_shared_folder(spark: SparkSession) -> str:
    """Return the folder shared by all executors, as configured by ``spark.checkpoint.dir``.

    The setting is optional only in local mode, which falls back to a temporary folder.
    """
    sc = spark.sparkContext
    folder = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if folder is None:
        if sc.master.partition("[")[0] != "local":
            raise RuntimeError(
                f"set {CHECKPOINT_SETTING} to a folder that all executors share"
            )
        folder = _create_temp_folder()
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(folder)
    return folder.rstrip("/")


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique scratch path in the shared folder."""
    return f"{get_shared_folder(spark)}/{prefix}-{uuid.uuid4().hex}"


def get_task_slots(frame: DataFrame) -> int:
    """Return the cluster's number of task slots, taken from its default parallelism."""
    return frame.sparkSession.sparkContext.defaultParallelism


def materialize(frame: DataFrame) -> DataFrame:
    """Eagerly checkpoint a DataFrame to the shared folder so that it survives executor loss."""
    get_shared_folder(frame.sparkSession)
    return frame.checkpoint()


def write_aside(frame: DataFrame) -> DataFrame:
    """Like `materialize`, but write Parquet and read it back so the optimizer gets accurate size statistics.

    A checkpoint inherits the size estimate of its plan, and each join multiplies these estimates. With
    iterative self-joins they quickly grow to millions of digits and stall query planning.
    """
    path = new_scratch_path(frame.sparkSession, "step")
    frame.write.parquet(path)
    return frame.sparkSession.read.schema(frame.schema).parquet(path)


def store_with_observed_metric(
    frame: DataFrame,
    metric_sql: str,
    store_fn: Callable[[DataFrame], DataFrame] = materialize,
) -> tuple[DataFrame, int]:
    """Materialize a DataFrame and compute an integer SQL aggregate over it in the same pass."""
    observation = Observation()
    stored_df = store_fn(frame.observe(observation, expr(f"{metric_sql} AS total")))
    return stored_df, observation.get["total"] or 0


def collect_bounded(frame: DataFrame, limit: int, description: str) -> list[Row]:
    """Collect a small result to the driver, raising ValueError instead of truncating if it exceeds ``limit`` rows."""
    rows = frame.limit(limit + 1).collect()
    if len(rows) > limit:
        raise ValueError(f"more than {limit} {description}")
    return rows


def create_local_df(
    spark: SparkSession, rows: Iterable[Sequence[Any]], schema: str
) -> DataFrame:
    """Create a local relation from a small set of rows so the optimizer knows its exact size."""
    struct_type = StructType.fromDDL(schema)
    records = [dict(zip(struct_type.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )


def run_in_parallel(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run independent Spark actions concurrently and return their results in submission order."""
    with ThreadPoolExecutor(MAX_CONCURRENT_ACTIONS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]
