from collections.abc import Callable, Iterator
from contextlib import AbstractContextManager, contextmanager
from functools import partial
from pathlib import Path
from types import ModuleType
from uuid import uuid4

import pytest
from pyspark.sql import SparkSession

from lakeferry import Run, build_session
from lakeferry.operators import lineage
from lakeferry.sources.stored import StoredTable
from tests.odd_estate import EdgeCaseEstate
from tests.support import get_data_folder, measure_shuffle, write_estate


@pytest.fixture(scope="session")
def spark() -> Iterator[SparkSession]:
    """Yield a session with two attempts per task and a DST time zone, which must not affect any result."""
    settings = {
        "spark.driver.memory": "6g",
        "spark.sql.shuffle.partitions": "4",
        "spark.sql.session.timeZone": "America/New_York",
        "spark.ui.showConsoleProgress": "false",
    }
    session = build_session("local[*, 2]", settings)
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture
def as_if_large(spark: SparkSession) -> Iterator[None]:
    """Force large-input query plans: disable auto-broadcast and partition coalescing, and lower skew thresholds."""
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
    }
    for name, value in settings.items():
        spark.conf.set(name, value)
    yield
    for name in settings:
        spark.conf.unset(name)


@pytest.fixture
def shuffles_of(
    as_if_large: None, monkeypatch: pytest.MonkeyPatch
) -> Callable[[ModuleType, str], list[int]]:
    """Return a function that records a shuffle metric's total in a list for each DataFrame a module materializes."""

    def track_shuffles(module: ModuleType, metric: str) -> list[int]:
        totals = []

        def measure_and_materialize(df):
            totals.append(measure_shuffle(df, metric))
            return lineage.materialize(df)

        monkeypatch.setattr(module, "materialize", measure_and_materialize)
        return totals

    return track_shuffles


@pytest.fixture
def working_folder(tmp_path: Path, monkeypatch: pytest.MonkeyPatch) -> Path:
    """Redirect intermediate tables to a per-test folder, which is created on the first write."""
    monkeypatch.setattr(
        lineage, "scratch_folder", lambda *_: str(tmp_path / "working" / uuid4().hex)
    )
    return tmp_path / "working"


@pytest.fixture
def run(spark: SparkSession, tmp_path: Path) -> Run:
    return Run.start(spark, str(tmp_path / "export"), str(tmp_path / "destination"))


@pytest.fixture
def estate(spark: SparkSession, tmp_path: Path) -> Callable[..., str]:
    """Return a function that writes input tables from the given rows and returns their folder."""
    return partial(write_estate, tmp_path / "input")


@pytest.fixture
def stop_at(monkeypatch: pytest.MonkeyPatch) -> Callable[..., AbstractContextManager]:
    """Return a context manager that injects a failure at the `nth` write to the table whose path ends in `table`.

    The job must fail just before that write, or just after it if `after` is set.
    """

    @contextmanager
    def inject_write_failure(
        table: str, nth: int = 1, after: bool = False
    ) -> Iterator[None]:
        original_write, writes = StoredTable._write, []

        def write_or_fail(self: StoredTable, df, kind: str) -> StoredTable:
            if self.path.endswith(table):
                writes.append(kind)
                if len(writes) == nth:
                    if after:
                        original_write(self, df, kind)
                    raise RuntimeError("stopped by the test")
            return original_write(self, df, kind)

        with monkeypatch.context() as patch, pytest.raises(
            Exception, match="stopped by the test"
        ):
            patch.setattr(StoredTable, "_write", write_or_fail)
            yield

    return inject_write_failure


@pytest.fixture(scope="session")
def sample_dir() -> str:
    return get_data_folder("sf0.01")


@pytest.fixture(scope="session")
def odd_dir(spark: SparkSession, tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_estate(
        tmp_path_factory.mktemp("odd"), **EdgeCaseEstate(seed=1).tables()
    )


@pytest.fixture(scope="session")
def empty_dir(spark: SparkSession, tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_estate(tmp_path_factory.mktemp("empty"))


@pytest.fixture(params=["sample", "odd", "empty"])
def input_dir(request: pytest.FixtureRequest) -> str:
    return request.getfixturevalue(f"{request.param}_dir")
