"""Helpers for intermediate storage that survives executor loss, and for managing parallelism."""

import atexit
import shutil
import tempfile
import uuid
from collections.abc import Callable, Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import ContextVar, copy_context
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from gainsmith.sources.folders import Folder

CHECKPOINT_SETTING = "spark.checkpoint.dir"
PARTITIONS_SETTING = "spark.sql.shuffle.partitions"
# Parquet v2 delta-encodes IDs, timestamps and amounts, which compresses sorted rows well.
COMPACT_PARQUET_OPTIONS = {"compression": "zstd", "parquet.writer.version": "v2"}

Result = TypeVar("Result")

_scratch_dir: ContextVar[str | None] = ContextVar("scratch", default=None)


def _is_local_mode(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def get_shared_folder(spark: SparkSession) -> str:
    """Return the directory that all executors share for checkpoints and intermediate tables.

    On a cluster it must be configured in ``spark.checkpoint.dir``. In local mode it defaults to
    a temporary directory that is deleted when the process exits.
    """
    sc = spark.sparkContext
    shared_dir = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if not shared_dir:
        if not _is_local_mode(spark):
            raise RuntimeError(
                f"Set {CHECKPOINT_SETTING} to a folder that all executors share"
            )
        shared_dir = tempfile.mkdtemp(prefix="gainsmith-")
        atexit.register(shutil.rmtree, shared_dir, ignore_errors=True)
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(shared_dir)
    return shared_dir.rstrip("/")


def generate_unique_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the active scratch directory, or else the shared directory."""
    return (
        f"{_scratch_dir.get() or get_shared_folder(spark)}/{prefix}-{uuid.uuid4().hex}"
    )


@contextmanager
def scratch_folder(spark: SparkSession) -> Iterator[Folder]:
    """Create a scratch directory for intermediate tables and delete it when the context exits.

    Intended for repeated work such as streaming micro-batches. DataFrames that read from the
    directory must not be evaluated after the context exits.
    """
    folder = Folder(spark, generate_unique_path(spark, "scratch"))
    folder.create()
    token = _scratch_dir.set(folder.path)
    try:
        yield folder
    finally:
        _scratch_dir.reset(token)
        file_system, path = folder.located()
        file_system.delete(path, True)


def checkpoint(df: DataFrame) -> DataFrame:
    """Truncate a DataFrame's lineage with an eager, reliable checkpoint that survives executor loss."""
    get_shared_folder(df.sparkSession)
    return df.checkpoint()


def materialize(df: DataFrame, *partition_by: str, compact: bool = False) -> DataFrame:
    """Write a DataFrame to Parquet and read it back.

    This has more startup overhead than :func:`checkpoint`, but uses far less space for large data.
    """
    path = generate_unique_path(df.sparkSession, "table")
    options = COMPACT_PARQUET_OPTIONS if compact else {}
    df.write.options(**options).partitionBy(*partition_by).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def materialize_buckets(
    df: DataFrame, num_buckets: int, keys: Sequence[str], sort_cols: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Write a DataFrame bucketed by ``keys`` and return a bucketed scan and a plain file scan.

    The bucketed scan can be grouped or windowed by the keys without a shuffle. Spark supports
    bucketing only for catalog tables, so a table is registered until the DataFrames are created.
    """
    spark = df.sparkSession
    path = generate_unique_path(spark, "buckets")
    table_name = f"gainsmith_{uuid.uuid4().hex}"
    file_system, hadoop_path = Folder(spark, path).located()
    writer = (
        df.write.options(**COMPACT_PARQUET_OPTIONS)
        .bucketBy(num_buckets, *keys)
        .sortBy(*keys, *sort_cols)
    )
    try:
        writer.saveAsTable(
            table_name,
            "parquet",
            path=file_system.makeQualified(hadoop_path).toString(),
        )
        return spark.table(table_name), spark.read.schema(df.schema).parquet(path)
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {table_name}")


def get_task_count(spark: SparkSession) -> int:
    """Return the partition count for shuffles that adaptive query execution does not tune."""
    num_cores = spark.sparkContext.defaultParallelism
    if _is_local_mode(spark) and spark.conf.get(PARTITIONS_SETTING, None) is None:
        return num_cores
    return max(int(spark.conf.get(PARTITIONS_SETTING)), num_cores)


def run_concurrently(
    spark: SparkSession, *actions: Callable[[], Result]
) -> list[Result]:
    """Run independent Spark actions concurrently, raising any error only after all have finished."""
    with ThreadPoolExecutor(max_workers=max(len(actions), 1)) as pool:
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(action))
            for action in actions
        ]
    return [future.result() for future in futures]
