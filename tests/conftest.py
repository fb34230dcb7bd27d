"""One Spark session and one market for the whole test run."""

import shutil
from collections.abc import Callable, Iterator
from functools import cache
from pathlib import Path
from typing import NamedTuple

import pandas as pd
import pyarrow as pa
import pytest

from barloom.session import build_session
from barloom.sources.folders import generate_folder_name
from barloom.sources.inputs import SCHEMAS
from tests.odd_market import write_edge_case_market
from tests.support import sample_folder


class Outcome(NamedTuple):
    """What a job returned, and the folder that it wrote to."""

    table: pa.Table
    out_dir: Path

    @property
    def rows(self) -> pd.DataFrame:
        return self.table.to_pandas()


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    settings = {
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.driver.memory": "4g",
        "spark.log.level": "ERROR",
        # Workers must manage without this package, so they may not find it in the working folder.
        "spark.executorEnv.PYTHONSAFEPATH": "1",
        # Results must depend neither on the session's zone nor on where Arrow batches end.
        "spark.sql.session.timeZone": "Europe/Berlin",
        "spark.sql.execution.arrow.maxRecordsPerBatch": "97",
    }
    with build_session(local_cores=4, settings=settings) as session:
        yield session


@pytest.fixture(scope="session")
def market(tmp_path_factory) -> str:
    """The smallest sample tables and the made-up odd market, together."""
    folder = write_edge_case_market(tmp_path_factory.mktemp("market"))
    for table in SCHEMAS:
        sample = sample_folder("sf0.001") / f"{table}.parquet"
        shutil.copyfile(sample, Path(folder, f"{table}.parquet", "sample.parquet"))
    return folder


@pytest.fixture(scope="session")
def outcome(spark, market, tmp_path_factory) -> Callable[[Callable], Outcome]:
    """Runs a job on the market with its defaults, once, however many tests look at it."""

    @cache
    def run(job: Callable) -> Outcome:
        out_dir = tmp_path_factory.mktemp(job.__name__)
        options = (
            {"out_dir": str(out_dir)} if "out_dir" in (job.__kwdefaults__ or {}) else {}
        )
        return Outcome(job(spark, market, **options).toArrow(), out_dir)

    return run


@pytest.fixture
def stages(spark) -> Iterator[Callable[[], list]]:
    """Gives Spark's figures on the stages that the test has run so far."""
    context = spark.sparkContext._jsc.sc()

    def so_far() -> list:
        context.listenerBus().waitUntilEmpty()
        tracker = spark.sparkContext.statusTracker()
        numbers = {
            n
            for job in tracker.getJobIdsForGroup(group)
            for n in tracker.getJobInfo(job).stageIds
        }
        return [
            context.statusStore().lastStageAttempt(n)
            for n in numbers
            if tracker.getStageInfo(n)
        ]

    spark.sparkContext.setLocalProperty(
        "spark.jobGroup.id", group := generate_folder_name()
    )
    yield so_far
    spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
