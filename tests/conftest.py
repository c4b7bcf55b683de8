"""Shared fixtures for the Spark session, task metrics and test data."""

import json
import os
from contextlib import contextmanager

import pytest

from gainsmith.session import build_session
from gainsmith.sources.folders import Folder
from gainsmith.sources.schemas import TABLE_SCHEMAS, to_ddl
from gainsmith.sources.tables import InputTables
from tests.made_up import make_arrow_table, generate_edge_case_tables, write_data_folder

# Test tables are tiny, so favor fast JIT compilation over peak performance.
JVM_OPTIONS = (
    "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC"
)
# Without Hadoop's native library, the default manager spawns processes for every local rename.
LOCAL_CHECKPOINT_FILE_MANAGER = "org.apache.spark.sql.execution.streaming.checkpointing.FileSystemBasedCheckpointFileManager"


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        {
            "spark.master": "local[4]",
            "spark.driver.memory": "6g",
            "spark.driver.extraJavaOptions": JVM_OPTIONS,
            "spark.sql.shuffle.partitions": "3",
            "spark.sql.session.timeZone": "America/New_York",
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
            "spark.sql.streaming.checkpointFileManagerClass": LOCAL_CHECKPOINT_FILE_MANAGER,
            "spark.ui.showConsoleProgress": "false",
            "spark.log.level": "ERROR",
        }
    )
    yield session
    session.stop()


@pytest.fixture
def settings(spark):
    """Return a context manager that temporarily overrides the Spark session config."""

    @contextmanager
    def override_conf(overrides):
        original_conf = {key: spark.conf.get(key, None) for key in overrides}
        for key, value in overrides.items():
            spark.conf.set(key, value)
        try:
            yield
        finally:
            for key, value in original_conf.items():
                spark.conf.unset(key)
                if value is not None:
                    spark.conf.set(key, value)

    return override_conf


@pytest.fixture
def task_metrics(spark, tmp_path_factory):
    """Return a function that runs an action and collects its task metrics from an event log."""

    def collect_metrics(action):
        sc = spark._jsc.sc()
        jvm = spark._jvm
        log_dir = tmp_path_factory.mktemp("events")
        listener = jvm.org.apache.spark.scheduler.EventLoggingListener(
            "measured",
            jvm.scala.Option.empty(),
            jvm.java.net.URI(log_dir.as_uri()),
            sc.getConf().set("spark.eventLog.compress", "false"),
        )
        listener.start()
        sc.listenerBus().waitUntilEmpty()
        sc.addSparkListener(listener)
        try:
            action()
        finally:
            sc.listenerBus().waitUntilEmpty()
            sc.removeSparkListener(listener)
            listener.stop()
        lines = (
            line
            for path in log_dir.rglob("events_*")
            for line in path.read_text().split("\n")
        )
        task_end_events = (
            json.loads(line) for line in lines if '"SparkListenerTaskEnd"' in line
        )
        return [event["Task Metrics"] for event in task_end_events]

    return collect_metrics


@pytest.fixture
def records_read(task_metrics):
    """Return a function that runs an action and counts the input records its tasks read."""
    return lambda action: sum(
        task["Input Metrics"]["Records Read"] for task in task_metrics(action)
    )


@pytest.fixture
def shuffled(task_metrics):
    """Return a function that runs an action and sums its shuffle write ``Bytes`` or ``Records``."""
    return lambda unit, action: sum(
        task["Shuffle Write Metrics"][f"Shuffle {unit} Written"]
        for task in task_metrics(action)
    )


@pytest.fixture
def table(spark):
    """Return a factory that builds a DataFrame from rows using the named input table's schema."""
    return lambda name, rows: spark.createDataFrame(
        make_arrow_table(name, rows), to_ddl(TABLE_SCHEMAS[name])
    )


@pytest.fixture
def books(table):
    """Return a factory that builds ``InputTables`` from trade and statement rows."""
    return lambda trades, short_term=(), long_term=(): InputTables(
        table("tradebook", list(trades)),
        table("short_term_statement", list(short_term)),
        table("long_term_statement", list(long_term)),
    )


@pytest.fixture
def store(spark, tmp_path):
    return Folder(spark, str(tmp_path / "store"))


@pytest.fixture(scope="session")
def data_root():
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            False,
        )
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def sample_dir(data_root):
    return f"{data_root}/sf0.01"


@pytest.fixture(scope="session")
def awkward():
    return generate_edge_case_tables(seed=1)


@pytest.fixture(scope="session")
def awkward_dir(awkward, tmp_path_factory):
    return write_data_folder(tmp_path_factory.mktemp("awkward"), **awkward)


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    return write_data_folder(tmp_path_factory.mktemp("empty"))
