"""Shared fixtures, including the Spark session and the sample tables under ``TEST_DATA_DIR``."""

import os
import threading
from collections.abc import Callable, Iterator
from contextlib import AbstractContextManager, contextmanager
from pathlib import Path

import pytest
from pyspark.sql import DataFrameWriter, SparkSession

from kitline.session import build_session
from kitline.sources.versions import VersionLog
from tests.messy_plant import write_messy_plant
from tests.support import LARGE_DATA_SETTINGS, get_physical_plan


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    settings = {
        "spark.driver.memory": "8g",
        # On tables this small, the optimizing JIT compiler costs far more time than it saves.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
        "spark.buffer.pageSize": "1m",
        "spark.sql.ui.explainMode": "simple",
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        # Use a time zone with daylight saving to expose any dependence on the session time zone.
        "spark.sql.session.timeZone": "America/New_York",
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root() -> Path:
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def small_plant(data_root: Path) -> Path:
    return data_root / "sf0.001"


@pytest.fixture(scope="session")
def medium_plant(data_root: Path) -> Path:
    return data_root / "sf0.01"


@pytest.fixture(scope="session")
def messy_plant(tmp_path_factory: pytest.TempPathFactory) -> Path:
    return write_messy_plant(tmp_path_factory.mktemp("messy"), seed=1)


@pytest.fixture
def stop_before_publishing(
    monkeypatch: pytest.MonkeyPatch,
) -> Callable[..., AbstractContextManager]:
    """Simulate a job failure after a table version's files are written but before they are published."""
    original_publish = VersionLog.publish

    @contextmanager
    def inject_failure(table: str, version: int = 1) -> Iterator[None]:
        def publish_or_fail(self, previous, parts, **details):
            if (
                self.locate("").endswith(f"/{table}/")
                and previous.get("version", 0) + 1 == version
            ):
                raise InterruptedError("stopped by the test")
            original_publish(self, previous, parts, **details)

        with monkeypatch.context() as patch, pytest.raises(
            Exception, match="stopped by the test"
        ):
            patch.setattr(VersionLog, "publish", publish_or_fail)
            yield

    return inject_failure


@pytest.fixture
def configure(spark: SparkSession) -> Iterator[Callable[[dict[str, str]], None]]:
    """Override session settings for the duration of one test."""
    original_settings = {}

    def override_settings(settings: dict[str, str]) -> None:
        for name, value in settings.items():
            original_settings.setdefault(name, spark.conf.get(name, None))
            spark.conf.set(name, value)

    yield override_settings
    for name, value in original_settings.items():
        if value is None:
            spark.conf.unset(name)
        else:
            spark.conf.set(name, value)


@pytest.fixture
def scattered(configure: Callable[[dict[str, str]], None]) -> None:
    """Force large-data query plans on small data for the duration of one test."""
    configure(LARGE_DATA_SETTINGS)


@pytest.fixture
def stored_plans(spark: SparkSession, monkeypatch: pytest.MonkeyPatch) -> list[str]:
    """Capture the pre-execution physical plan of every DataFrame checkpointed or written during one test."""
    # Plans are captured from stdout, which all threads share, so a lock is needed.
    plans, stdout_lock = [], threading.Lock()

    def spy_on(cls: type, method_name: str) -> None:
        original_method = getattr(cls, method_name)

        def wrapper(self, *args, **kwargs):
            with stdout_lock:
                plans.append(
                    get_physical_plan(self._df if cls is DataFrameWriter else self)
                )
            return original_method(self, *args, **kwargs)

        monkeypatch.setattr(cls, method_name, wrapper)

    spy_on(type(spark.range(0)), "checkpoint")
    spy_on(DataFrameWriter, "parquet")
    spy_on(DataFrameWriter, "csv")
    return plans
