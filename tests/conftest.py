import itertools
import os
from pathlib import Path
from threading import Event, Thread

import pytest

from balancete.operators.skew import HOT_KEY_ROWS_SETTING
from balancete.session import build_session, session_settings
from tests.support.tables import write_dirty_tables, write_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.driver.memory": "4g",
            "spark.ui.showConsoleProgress": "false",
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
            # Results must not depend on the time zone, so use one with DST and a half-hour offset.
            "spark.sql.session.timeZone": "America/St_Johns",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    if not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(str(tmp_path_factory.mktemp("shared")))
    return session


@pytest.fixture(scope="session")
def data_root():
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001 and sf0.01",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def tiny_dir(data_root):
    return str(data_root / "sf0.001")


@pytest.fixture(scope="session")
def sample_dir(data_root):
    return str(data_root / "sf0.01")


@pytest.fixture(scope="session")
def rough_dir(sample_dir, tmp_path_factory):
    """Sample data with nulls, blanks, duplicate rows, and hot keys covering a third of a table."""
    return write_dirty_tables(sample_dir, tmp_path_factory.mktemp("rough"))


@pytest.fixture
def as_if_large(spark):
    """Force large-table code paths: salting, no broadcast joins, and many small batches."""
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.shuffle.partitions": "3",
        "spark.sql.execution.arrow.maxRecordsPerBatch": "50",
        HOT_KEY_ROWS_SETTING: "1",
    }
    with session_settings(spark, settings):
        yield


@pytest.fixture
def folder_with(spark, tmp_path_factory):
    """Return a factory that builds an input directory from one list of dicts per table."""
    return lambda **tables: write_tables(tmp_path_factory.mktemp("input"), tables)


@pytest.fixture
def output_dir(tmp_path):
    return str(tmp_path / "output")


@pytest.fixture
def jobs_of(spark):
    """Return a function that counts the Spark jobs triggered by an action."""
    scheduler = spark.sparkContext._jsc.sc().dagScheduler()

    def count_jobs(action):
        jobs_before = scheduler.numTotalJobs()
        action()
        return scheduler.numTotalJobs() - jobs_before

    return count_jobs


@pytest.fixture
def despite_losses(spark, as_if_large):
    """Return a function that runs an action under injected shuffle loss until a stage is retried.

    Each loss is reported to the scheduler like a real worker failure. A fetch fails only if the
    loss occurs between the start of a stage and its first read. Periodic injection can miss those
    few milliseconds on every attempt, so a final attempt targets that window.
    """
    scheduler = spark.sparkContext._jsc.sc().dagScheduler()
    host = (
        spark._jvm.org.apache.spark.SparkEnv.get()
        .blockManager()
        .blockManagerId()
        .host()
    )
    fetch_failed = Event()

    def inject_loss_periodically(finished):
        ticks = itertools.count()
        while not finished.wait(0.02):
            if scheduler.failedStages().nonEmpty():
                return fetch_failed.set()
            if next(ticks) % 10 == 0:
                scheduler.workerRemoved("worker", host, "lost on purpose")

    def inject_loss_on_job_start(finished):
        last_job_count = None
        running_stages = scheduler.runningStages()
        failed_stages = scheduler.failedStages()
        while not finished.wait(0.001):
            if failed_stages.nonEmpty():
                return fetch_failed.set()
            job_count = scheduler.numTotalJobs()
            if job_count != last_job_count and running_stages.nonEmpty():
                scheduler.workerRemoved("worker", host, "lost on purpose")
                last_job_count = job_count

    def run_with_shuffle_loss(action):
        for inject_loss in [*[inject_loss_periodically] * 5, inject_loss_on_job_start]:
            finished = Event()
            injector_thread = Thread(target=inject_loss, args=[finished])
            injector_thread.start()
            try:
                result = action()
            finally:
                finished.set()
                injector_thread.join()
            if fetch_failed.is_set():
                return result
        pytest.fail("no fetch of shuffle output has failed")

    return run_with_shuffle_loss
