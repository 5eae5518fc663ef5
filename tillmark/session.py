"""Spark session configuration and checkpointing of intermediate results to shared storage."""

from __future__ import annotations

import posixpath
import tempfile
import uuid
from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from queue import Empty, SimpleQueue
from threading import Thread
from typing import Any, TypeVar
from urllib.parse import urlparse

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

T = TypeVar("T")

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"
CONCURRENT_ACTIONS = 8
OBSERVATION_WAIT_SECONDS = 30

SESSION_DEFAULTS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    app_name: str = "tillmark",
    master: str | None = None,
    settings: Mapping[str, str] | None = None,
) -> SparkSession:
    """Get or create a session tuned for these jobs. Any other session gives the same results."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    return builder.config(map={**SESSION_DEFAULTS, **(settings or {})}).getOrCreate()


@contextmanager
def default_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily apply any ``settings`` that are not already set on the session."""
    unset_keys = [key for key in settings if spark.conf.get(key, None) is None]
    try:
        for key in unset_keys:
            spark.conf.set(key, settings[key])
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)


def get_shared_dir(spark: SparkSession) -> str:
    """The folder that every executor can reach, as named by ``spark.checkpoint.dir``.

    A local session without the setting gets a temporary folder. A cluster must name one, because
    a folder on one machine is lost with that machine.
    """
    sc = spark.sparkContext
    conf_dir = spark.conf.get(CHECKPOINT_DIR_KEY, None)
    active_dir = sc.getCheckpointDir()
    if conf_dir:
        if (
            active_dir is None
            or posixpath.normpath(urlparse(conf_dir).path or "/") not in active_dir
        ):
            sc.setCheckpointDir(conf_dir)
        return conf_dir.rstrip("/")
    if active_dir is None:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                f"set {CHECKPOINT_DIR_KEY} to a folder that all executors share"
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="tillmark-"))
    return sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession, label: str) -> str:
    """Return a unique scratch path in the shared directory."""
    return f"{get_shared_dir(spark)}/{label}-{uuid.uuid4().hex}"


def materialize(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``df`` to the shared directory so that it survives executor loss."""
    get_shared_dir(df.sparkSession)
    return df.checkpoint()


def materialize_with_metrics(
    df: DataFrame, **metrics: str
) -> tuple[DataFrame, dict[str, Any]]:
    """Materialize ``df`` and compute global SQL aggregates in the same pass."""
    observation = Observation()
    metric_exprs = [
        F.expr(f"{aggregate} AS {name}") for name, aggregate in metrics.items()
    ]
    materialized_df = materialize(df.observe(observation, *metric_exprs))

    # Observed metrics arrive as a listener event, which Spark can drop under load. Use a timeout.
    metrics_queue: SimpleQueue[dict[str, Any]] = SimpleQueue()
    Thread(target=lambda: metrics_queue.put(observation.get), daemon=True).start()
    try:
        return materialized_df, metrics_queue.get(timeout=OBSERVATION_WAIT_SECONDS)
    except Empty:
        return materialized_df, materialized_df.agg(*metric_exprs).first().asDict()


def ensure_min_partitions(df: DataFrame) -> DataFrame:
    """Repartition an under-partitioned scan to use all cores for expensive per-row work.

    Large inputs already have enough partitions and are not shuffled.
    """
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    return (
        df.repartition(parallelism)
        if 2 * df.rdd.getNumPartitions() < parallelism
        else df
    )


def run_concurrently(
    spark: SparkSession, actions: Iterable[Callable[[], T]]
) -> list[T]:
    """Run independent Spark actions concurrently so that small jobs do not leave executors idle."""
    with ThreadPoolExecutor(CONCURRENT_ACTIONS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]
