import os
from threading import Event, Thread

import pytest

from bankaudit.session import build_session, settings
from tests.awkward import generate_edge_case_rows
from tests.support import LARGE_DATA_CONF, write_bank


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.driver.memory": "6g",
            "spark.buffer.pageSize": "2m",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
            "spark.stage.maxConsecutiveAttempts": "100",
            # Use a zone with daylight saving time to expose any dependency on the session time zone.
            "spark.sql.session.timeZone": "America/New_York",
        },
    )
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture
def spread_out(spark):
    with settings(spark, LARGE_DATA_CONF):
        yield


@pytest.fixture
def tiny_tasks(spark, monkeypatch):
    """Scale down the small-task sizes so that thousands of rows are partitioned as millions normally would be."""
    size_conf = {
        "spark.sql.files.maxPartitionBytes": 1 << 20,
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": 1024,
    }
    monkeypatch.setattr("bankaudit.session.SMALL_TASK_BYTES", size_conf, raising=False)
    monkeypatch.setattr("bankaudit.session.ROWS_PER_SMALL_TASK", 500, raising=False)
    with settings(
        spark, {"spark.sql.adaptive.coalescePartitions.minPartitionSize": "1"}
    ):
        yield


@pytest.fixture
def losing_executors(spark):
    """Simulate executor loss by unregistering all shuffle output, up to ten times during the test."""
    spark_env = spark._jvm.org.apache.spark.SparkEnv.get()
    stop_event = Event()

    def drop_shuffle_output():
        for _ in range(10):
            if stop_event.wait(0.5):
                return
            spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())

    thread = Thread(target=drop_shuffle_output)
    thread.start()
    yield
    stop_event.set()
    thread.join()


@pytest.fixture(scope="session")
def data_root():
    return os.getenv("TEST_DATA_DIR") or pytest.fail(
        "Set TEST_DATA_DIR to the folder that holds sf0.001 and sf0.01"
    )


@pytest.fixture(scope="session")
def tiny_dir(data_root):
    return os.path.join(data_root, "sf0.001")


@pytest.fixture(scope="session")
def sample_dir(data_root):
    return os.path.join(data_root, "sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory):
    return write_bank(
        tmp_path_factory.mktemp("awkward"), **generate_edge_case_rows(seed=1)
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    return write_bank(tmp_path_factory.mktemp("empty"))
