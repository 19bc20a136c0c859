"""Spark session setup, shared staging directories and parallel execution of independent actions."""

import uuid
from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from daybook.files import Folder

Item = TypeVar("Item")
Result = TypeVar("Result")
Materializer = Callable[[DataFrame], DataFrame]

MAX_PARALLEL_ACTIONS = 8
_SHUFFLE_CLEANUP_KEY = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

SESSION_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    # Streaming state is never evicted, so it must be kept off the executor heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    # Capturing the Python call site of every column makes wide plans slow to build.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    app_name: str = "daybook", settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session. Master, memory and parallelism are left to ``spark-submit``."""
    options = {**SESSION_SETTINGS, **(settings or {})}
    return SparkSession.builder.appName(app_name).config(map=options).getOrCreate()


@contextmanager
def settings_of(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    """Temporarily override session settings, restoring the previous values on exit."""
    previous_settings = {name: spark.conf.get(name, None) for name in settings}
    for name, value in settings.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in previous_settings.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def new_staging_path(spark: SparkSession, purpose: str) -> str:
    """Return a unique staging path accessible to all executors.

    The path is under ``spark.checkpoint.dir`` or the SparkContext's checkpoint directory, falling
    back to the SQL warehouse directory. On a cluster, that fallback must not be on a local disk.
    """
    base_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    if not base_dir:
        base_dir = spark.conf.get("spark.sql.warehouse.dir")
        if (
            base_dir.startswith("file:")
            and spark.sparkContext.master.partition("[")[0] != "local"
        ):
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that all executors share."
            )
    return f"{base_dir.rstrip('/')}/daybook/{purpose}-{uuid.uuid4().hex}"


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache a DataFrame until exit. Lineage is preserved, so lost blocks are recomputed."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


def run_in_parallel(
    spark: SparkSession, action: Callable[[Item], Result], items: Iterable[Item]
) -> list[Result]:
    """Run one Spark action per item concurrently and return the results in input order."""
    inherit_job_group = inheritable_thread_target(spark)
    with ThreadPoolExecutor(MAX_PARALLEL_ACTIONS) as pool:
        futures = [pool.submit(inherit_job_group(action), item) for item in items]
        return [future.result() for future in futures]


def materialize(rows: DataFrame, purpose: str) -> DataFrame:
    """Write a DataFrame to a shared staging directory and read it back.

    This truncates the lineage in a way that survives executor loss, and gives the optimizer
    accurate size statistics.
    """
    return _stored(rows, new_staging_path(rows.sparkSession, purpose))


@contextmanager
def scratch_tables(spark: SparkSession, purpose: str) -> Iterator[Materializer]:
    """Yield a function like ``materialize`` that writes temporary tables.

    The tables go in a dedicated staging directory, which is deleted on exit. Each table's
    upstream shuffle files are cleaned up as soon as it is written.
    """
    folder = Folder(spark, new_staging_path(spark, purpose))

    def write_scratch_table(rows: DataFrame) -> DataFrame:
        with settings_of(spark, {_SHUFFLE_CLEANUP_KEY: "true"}):
            return _stored(rows, folder.child(uuid.uuid4().hex))

    try:
        yield write_scratch_table
    finally:
        folder.remove()


def _stored(rows: DataFrame, path: str) -> DataFrame:
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)
