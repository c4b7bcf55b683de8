"""Input stream reader, base class and backfill runner for the streaming jobs."""

from abc import ABC, abstractmethod
from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from gainsmith.policy import TaxPolicy
from gainsmith.sources.folders import Folder
from gainsmith.sources.keyed_table import KeyedTable
from gainsmith.sources.schemas import TABLE_SCHEMAS, to_ddl
from gainsmith.workspace import (
    COMPACT_PARQUET_OPTIONS,
    PARTITIONS_SETTING,
    scratch_folder,
    get_task_count,
)

# State holds one row per trade or position, so use RocksDB to keep it on disk and off the heap.
_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


def read_input_stream(
    spark: SparkSession,
    input_dir: str,
    table: str,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Stream Parquet files recursively from ``input_dir`` using the given table's schema."""
    reader = spark.readStream.schema(to_ddl(TABLE_SCHEMAS[table])).option(
        "recursiveFileLookup", True
    )
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(input_dir)


class StreamJob(ABC):
    """Base job that writes each micro-batch to a landing table, then updates derived tables.

    Spark's checkpoint assigns input to micro-batches, and every table applies each batch
    idempotently. Together they give exactly-once processing, so a job can stop or fail at any
    point and resume without losing or duplicating input.

    Attributes:
        table: Name of the input table whose rows the stream contains.
        arrival: Name of that table's arrival timestamp column.
    """

    table = "tradebook"
    arrival = "received_at"

    def __init__(
        self, folder: Folder, landing_table: KeyedTable, policy: TaxPolicy
    ) -> None:
        self.folder = folder
        self.landing = landing_table
        self.policy = policy

    def prepare(self) -> None:
        """Write the initial state before the first batch, unless it already exists."""

    def changes(self, stream_df: DataFrame) -> DataFrame:
        """Return the rows for the landing table. Aggregations emit only rows a batch updated."""
        return stream_df

    def derive(self, change_id: str, batch_df: DataFrame) -> None:
        """Update the derived tables from one micro-batch. Must be idempotent."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the current contents of the job's main output table."""

    def start(self, stream_df: DataFrame, **trigger) -> StreamingQuery:
        """Start or resume the job; ``trigger`` is passed to ``DataStreamWriter.trigger``."""
        self.prepare()
        writer = (
            self.changes(stream_df)
            .writeStream.outputMode("update")
            .option("checkpointLocation", (self.folder / "checkpoint").path)
            .foreachBatch(self._take)
        )
        spark = stream_df.sparkSession
        with _temporary_conf_defaults(
            spark, {**_STATE_SETTINGS, PARTITIONS_SETTING: str(get_task_count(spark))}
        ):
            return (writer.trigger(**trigger) if trigger else writer).start()

    def _take(self, batch_df: DataFrame, batch_id: int) -> None:
        change_id = f"batch-{batch_id}"
        if self.landing.has(change_id):
            # A replayed batch must still be fully evaluated, or the state store is not committed.
            batch_df.write.format("noop").mode("append").save()
        self.landing.replace(change_id, batch_df)
        # Reading the batch back gives the planner size statistics and moves the work out of the
        # streaming session, where stateful queries disable adaptive query execution.
        with scratch_folder(self.folder.spark):
            self.derive(change_id, self.landing.written_by(change_id))


@contextmanager
def _temporary_conf_defaults(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily apply the settings that are not already set on the session."""
    unset_keys = [key for key in settings if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, settings[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)


def _split_by_arrival_time(
    history_df: DataFrame, arrival_col: str, num_batches: int, folder: Folder
) -> list[Folder]:
    """Write roughly equal partitions by arrival time range and return their folders in order."""
    epoch_seconds = F.timestamp_diff(
        "SECOND", F.lit("1970-01-01").cast("timestamp_ntz"), F.col(arrival_col)
    )
    probabilities = [index / num_batches for index in range(1, num_batches)]
    bounds = history_df.select(epoch_seconds.alias("second")).approxQuantile(
        "second", probabilities, 0.01
    )
    batch_index = sum(
        ((epoch_seconds > bound).cast("int") for bound in bounds), F.lit(0)
    )
    writer = history_df.withColumn("delivery", batch_index).write.options(
        **COMPACT_PARQUET_OPTIONS
    )
    writer.partitionBy("delivery").parquet(folder.path)
    return [
        partition
        for index in range(num_batches)
        if (partition := folder / f"delivery={index}").exists()
    ]


def backfill(job: StreamJob, history_df: DataFrame, num_batches: int = 3) -> DataFrame:
    """Replay historical data through a new job in arrival order and return the job's result.

    Each batch is a separate run that resumes from the checkpoint, as a scheduled job would.
    """
    spark = history_df.sparkSession
    job.prepare()
    with scratch_folder(spark) as scratch_dir:
        input_dir = scratch_dir / "inbox"
        batch_dirs = _split_by_arrival_time(
            history_df, job.arrival, num_batches, scratch_dir / "staged"
        )
        for index, batch_dir in enumerate(batch_dirs):
            batch_dir.move_to(input_dir / str(index))
            job.start(
                read_input_stream(spark, input_dir.path, job.table), availableNow=True
            ).awaitTermination()
    return job.result()
