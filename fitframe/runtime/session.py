"""Spark session setup, the shared checkpoint directory, and concurrent execution of independent Spark actions."""

from __future__ import annotations

import io
import threading
import uuid
import weakref
import zipfile
from collections.abc import Callable, Mapping
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path
from typing import Any

from pyspark import SparkContext, SparkFiles, inheritable_thread_target
from pyspark.sql import SparkSession

from fitframe.runtime import files

SESSION_DEFAULTS = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
}
# Training runs many short Python stages, and Unix domain sockets nearly halve the per-stage overhead. They require a
# short temporary path, which not every cluster manager provides.
LOCAL_DEFAULTS = {
    "spark.python.unix.domain.socket.enabled": "true",
    "spark.sql.shuffle.partitions": "8",
}
MAX_CONCURRENT_ACTIONS = 8
_PACKAGE_DIR = Path(__file__).parents[1]
_SETUP_LOCK = threading.RLock()
_CONTEXTS_WITH_PACKAGE: weakref.WeakSet[SparkContext] = weakref.WeakSet()


def build_session(
    master: str | None = None, conf: Mapping[str, str] | None = None
) -> SparkSession:
    """Return a session tuned for this library. ``master`` defaults to the one passed to ``spark-submit``."""
    builder = SparkSession.builder.appName("fitframe").config(map=SESSION_DEFAULTS)
    if master:
        builder = builder.master(master).config(
            map=LOCAL_DEFAULTS if _is_local(master) else {}
        )
    return builder.config(map=dict(conf or {})).getOrCreate()


def get_shared_dir(spark: SparkSession) -> str:
    """Return this application's directory under ``spark.checkpoint.dir``, which all executors can access.

    The setting is optional only in local mode. The fallback is a directory under ``spark.local.dir``, which Spark
    removes when the session ends.
    """
    sc = spark.sparkContext
    with _SETUP_LOCK:
        if sc.getCheckpointDir() is None:
            configured_dir = spark.conf.get("spark.checkpoint.dir", None)
            if configured_dir is None and not _is_local(sc.master):
                raise RuntimeError(
                    "set spark.checkpoint.dir to a folder that all executors share"
                )
            sc.setCheckpointDir(
                configured_dir or f"{SparkFiles.getRootDirectory()}/checkpoints"
            )
    return sc.getCheckpointDir()


def distribute_package(spark: SparkSession) -> None:
    """Distribute this package to executors once per application, unless it was loaded from a ``--py-files`` archive."""
    with _SETUP_LOCK:
        if spark.sparkContext in _CONTEXTS_WITH_PACKAGE or not _PACKAGE_DIR.is_dir():
            return
        buffer = io.BytesIO()
        archive_path = (
            f"{get_shared_dir(spark)}/{_PACKAGE_DIR.name}-{uuid.uuid4().hex}.zip"
        )
        with zipfile.ZipFile(buffer, "w") as archive:
            for module in _PACKAGE_DIR.rglob("*.py"):
                archive.writestr(
                    module.relative_to(_PACKAGE_DIR.parent).as_posix(),
                    module.read_bytes(),
                )
        files.write(spark, archive_path, buffer.getvalue())
        spark.sparkContext.addPyFile(archive_path)
        _CONTEXTS_WITH_PACKAGE.add(spark.sparkContext)


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run independent Spark actions concurrently in the caller's job group, and return their results in order."""
    with ThreadPoolExecutor(MAX_CONCURRENT_ACTIONS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]


def _is_local(master: str) -> bool:
    return master.partition("[")[0] == "local"
