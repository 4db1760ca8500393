"""Utilities for building reports concurrently and writing each to its own directory."""

from collections.abc import Callable, Mapping
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from functools import cache, partial
from threading import Lock
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from tillroll.sources import folders, sinks

# Most reports end in a low-parallelism stage, so running several at once improves cluster utilisation.
MAX_CONCURRENT_REPORTS = 8

T = TypeVar("T")
BuildFn = Callable[[], DataFrame]
# WriteFn and StepFn both return the resulting row count of the report's directory.
WriteFn = Callable[[DataFrame, str], int]
StepFn = Callable[[], int]


def replace_report(report: DataFrame, path: str) -> int:
    """Overwrite `path` with the report and return the row count observed during the write."""
    observation = Observation()
    sinks.replace_table(report.observe(observation, F.count("*").alias("rows")), path)
    return observation.get["rows"]


@dataclass(frozen=True)
class ReportFolder:
    """The output location of a run.

    Each completed report gets a marker file recording its input version. A rerun skips reports whose marker
    matches the current version, so it resumes an interrupted run and never mixes stale results with new ones.
    `refresh` forces every report to be rebuilt.
    """

    spark: SparkSession
    output_dir: str
    inputs_version: str
    refresh: bool = False

    def path(self, name: str) -> str:
        """Return the output directory of the named report."""
        return folders.join_path(self.output_dir, name)

    def store(self, name: str, build_fn: BuildFn, write_fn: WriteFn) -> int:
        """Build and write one report unless it is up to date, and return its stored row count."""
        path = self.path(name)
        marker_path = folders.join_path(path, f"_inputs-{self.inputs_version}")
        if (
            not self.refresh
            and sinks.is_complete(self.spark, path)
            and folders.exists(self.spark, marker_path)
        ):
            return self.spark.read.parquet(path).count()
        row_count = write_fn(build_fn(), path)
        folders.create_marker(self.spark, marker_path)
        return row_count

    def storing(
        self, builders: Mapping[str, BuildFn], write_fn: WriteFn = replace_report
    ) -> dict[str, StepFn]:
        """Wrap each report builder in a step that builds and writes the report."""
        return {
            name: partial(self.store, name, build_fn, write_fn)
            for name, build_fn in builders.items()
        }


def shared(compute_fn: Callable[[], T]) -> Callable[[], T]:
    """Return a thread-safe, memoised getter for a value shared by concurrent steps.

    The value is computed lazily, so a rerun that skips all of those steps never computes it.
    """
    lock, cached_fn = Lock(), cache(compute_fn)

    def get_value() -> T:
        with lock:
            return cached_fn()

    return get_value


def run_steps(spark: SparkSession, steps: Mapping[str, StepFn]) -> dict[str, int]:
    """Run independent steps concurrently and return each step's stored row count.

    If a step fails, the others still finish before its error is raised, so a rerun has less work to do.
    """

    def run_step(name: str) -> int:
        spark.sparkContext.setJobDescription(name)
        return steps[name]()

    with ThreadPoolExecutor(MAX_CONCURRENT_REPORTS) as pool:
        futures = {
            name: pool.submit(inheritable_thread_target(spark)(run_step), name)
            for name in steps
        }
    return {name: future.result() for name, future in futures.items()}


def summary(spark: SparkSession, row_counts: Mapping[str, int]) -> DataFrame:
    """Return one row per `report` with its `row_count`."""
    rows = [
        F.struct(
            F.lit(name).alias("report"), F.lit(count).cast("bigint").alias("row_count")
        )
        for name, count in row_counts.items()
    ]
    return spark.tvf.inline(F.array(*rows))
