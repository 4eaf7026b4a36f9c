"""Submit independent Spark jobs concurrently, so that one job's straggler tasks do not leave the cluster idle."""

from collections.abc import Callable, Mapping
from concurrent.futures import Future, ThreadPoolExecutor
from contextvars import copy_context

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession


def run_concurrently(
    spark: SparkSession, jobs: Mapping[str, Callable[[], object]]
) -> dict[str, Future]:
    """Run all `jobs` to completion, even if some fail, and return their completed futures by name."""
    with ThreadPoolExecutor(max_workers=max(len(jobs), 1)) as pool:
        return {
            name: pool.submit(copy_context().run, inheritable_thread_target(spark)(job))
            for name, job in jobs.items()
        }


def gather_results(
    spark: SparkSession, jobs: Mapping[str, Callable[[], object]]
) -> dict:
    """Run all `jobs` to completion and return their results, or raise the exception of the first failed job."""
    return {
        name: future.result() for name, future in run_concurrently(spark, jobs).items()
    }
