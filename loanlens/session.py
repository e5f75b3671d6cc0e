"""Helpers for creating Spark sessions and running independent actions concurrently."""

import sys
from collections.abc import Callable, Iterable, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextvars import copy_context
from typing import TypeVar

from pyspark import cloudpickle, inheritable_thread_target
from pyspark.sql import SparkSession

Result = TypeVar("Result")


def get_session(app_name: str = "loanlens") -> SparkSession:
    """Get or create a session with the ``spark-submit`` configuration and the UTC time zone."""
    builder = SparkSession.builder.appName(app_name).config(
        "spark.sql.session.timeZone", "UTC"
    )
    return builder.getOrCreate()


def create_isolated_session(
    spark: SparkSession, overrides: Mapping[str, str]
) -> SparkSession:
    """Create a session configured like ``spark``, with isolated ``overrides`` and temp views."""
    session = spark.newSession()
    inherited = {
        key: value
        for key, value in spark.conf.getAll.items()
        if _is_copyable_setting(spark, key)
    }
    for key, value in {**inherited, **overrides}.items():
        session.conf.set(key, value)
    return session


def _is_copyable_setting(spark: SparkSession, key: str) -> bool:
    return spark.conf.isModifiable(key) or key.startswith(("spark.loanlens.", "fs."))


def register_pickle_by_value(module_name: str) -> None:
    """Register a module for pickling by value, so its functions are serialised with their tasks.

    Executors then don't need this package installed, unless those functions use its other modules.
    """
    cloudpickle.register_pickle_by_value(sys.modules[module_name])


def run_concurrently(
    spark: SparkSession, actions: Iterable[Callable[[], Result]]
) -> list[Result]:
    """Run independent Spark actions concurrently, waiting for all before raising any error."""
    with_job_settings = inheritable_thread_target(spark)
    with ThreadPoolExecutor() as pool:
        futures = [
            pool.submit(copy_context().run, with_job_settings(action))
            for action in actions
        ]
    return [future.result() for future in futures]
