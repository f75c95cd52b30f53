import os
from collections.abc import Callable, Iterator
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from millrace import limits
from millrace.session import local_session_builder
from millrace.sources.storage import Folder
from millrace.streaming.job import StreamJob

pytest.register_assert_rewrite("tests.support")


@pytest.fixture(scope="session")
def spark() -> Iterator[SparkSession]:
    # Use a time zone far from UTC to catch date arithmetic that depends on the session time zone.
    builder = local_session_builder(4, "millrace-tests")
    session = builder.config(
        "spark.sql.session.timeZone", "Asia/Kathmandu"
    ).getOrCreate()
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sample_data() -> Path:
    """Return the directory containing the sample tables for each scale factor."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture
def folder(spark, tmp_path) -> Folder:
    return Folder(spark, str(tmp_path))


@pytest.fixture
def session_settings(spark) -> Iterator[Callable[[dict], None]]:
    """Yield a function that overrides Spark settings for the duration of the test."""
    originals = {}

    def override_settings(settings: dict) -> None:
        for key, value in settings.items():
            originals.setdefault(key, spark.conf.get(key, None))
            spark.conf.set(key, value)

    yield override_settings
    for key, value in originals.items():
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)


@pytest.fixture
def tiny_limits(session_settings) -> None:
    """Lower the size thresholds so small inputs trigger split scans, salted joins, bucketing and multi-pass plans."""
    overrides = {
        limits.SPLIT_ROWS: 20,
        limits.BROADCAST_ROWS: 3,
        limits.BROADCAST_BYTES: 500,
        limits.SERIAL_CLAIMS: 6,
    }
    overrides |= {limits.BUCKET_BYTES: 1000, limits.ROLL_BATCHES: 2}
    session_settings({limit.setting: value for limit, value in overrides.items()})


@pytest.fixture
def crashes(monkeypatch):
    """Simulate every run crashing after writing its last batch but before committing it."""
    original_start = StreamJob.start

    def start_after_crash(job, **trigger):
        commits_dir = Path(job.home.path.removeprefix("file:"), "checkpoint", "commits")
        for latest_commit in sorted(
            commits_dir.glob("[0-9]*"), key=lambda path: int(path.name)
        )[-1:]:
            latest_commit.unlink()
            latest_commit.with_name(f".{latest_commit.name}.crc").unlink(
                missing_ok=True
            )
        return original_start(job, **trigger)

    monkeypatch.setattr(StreamJob, "start", start_after_crash)
