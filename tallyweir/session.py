"""Spark session utilities: UTC configuration, shared scratch storage and shipping the package to executors."""

from __future__ import annotations

import io
import tempfile
import threading
import uuid
import zipfile
from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import ContextVar, copy_context
from pathlib import Path
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from tallyweir.sources import storage

T = TypeVar("T")

CHECKPOINT_SETTING = "spark.checkpoint.dir"
DEFAULT_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    "spark.ui.enabled": "false",
    # Multi-step jobs and their micro-batches reuse generated classes; the default cache holds only 100.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Capturing the Python call site costs about ten JVM calls per column expression.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

_lock = threading.RLock()
_scratch_root_cache: dict[tuple[str, str], str] = {}
_shipped_app_ids: set[str] = set()
_scoped_root: ContextVar[str | None] = ContextVar("scoped_root", default=None)


def build_session(
    master: str | None = None, overrides: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session with the project defaults. If `master` is omitted, `spark-submit` supplies it."""
    builder = SparkSession.builder.appName("tallyweir").config(
        map={**DEFAULT_SETTINGS, **(overrides or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


@contextmanager
def settings(spark: SparkSession, values: Mapping[str, str]) -> Iterator[None]:
    """Temporarily override session settings, restoring the previous values on exit."""
    previous_values = {key: spark.conf.get(key, None) for key in values}
    for key, value in values.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in previous_values.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def set_utc_timezone(spark: SparkSession) -> None:
    """Parse, truncate and format timestamps in UTC, since the data's timezone-naive values represent UTC."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")


def is_local_mode(spark: SparkSession) -> bool:
    """Return whether all tasks run in the driver JVM."""
    master = spark.sparkContext.master
    return master == "local" or master.startswith("local[")


def get_shuffle_partition_count(spark: SparkSession) -> int:
    """Return the partition count for a shuffle whose cost cannot be estimated from its size in bytes."""
    configured_partitions = spark.conf.get("spark.sql.shuffle.partitions", None)
    return max(int(configured_partitions or 1), spark.sparkContext.defaultParallelism)


def new_scratch_path(spark: SparkSession, label: str) -> str:
    """Return a unique path accessible to all executors, valid until the application ends.

    The path is inside a per-application directory under `spark.checkpoint.dir`.
    """
    with _lock:
        checkpoint_dir = _get_checkpoint_dir(spark)
        cache_key = (spark.sparkContext.applicationId, checkpoint_dir)
        if cache_key not in _scratch_root_cache:
            _scratch_root_cache[cache_key] = storage.make_application_folder(
                spark, checkpoint_dir
            )
        return f"{_scratch_root_cache[cache_key]}/{label}-{uuid.uuid4().hex[:12]}"


@contextmanager
def temporary_tables(spark: SparkSession) -> Iterator[str]:
    """Yield a temporary directory that `materialize` writes to within this context.

    The directory is deleted on exit so that long-running streams do not accumulate scratch data.
    """
    with storage.temporary_folder(spark, _get_checkpoint_dir(spark)) as temp_dir:
        token = _scoped_root.set(temp_dir)
        try:
            yield temp_dir
        finally:
            _scoped_root.reset(token)


def _get_checkpoint_dir(spark: SparkSession) -> str:
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if not is_local_mode(spark):
        raise RuntimeError(
            f"Set {CHECKPOINT_SETTING} to a folder that every executor can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="tallyweir-"))
    return sc.getCheckpointDir()


def materialize(rows: DataFrame) -> DataFrame:
    """Write `rows` to shared storage and read them back, so they are computed only once.

    This truncates lineage and keeps generated ids stable even after executor loss. Parquet preserves
    column pruning for downstream reads and gives the optimizer accurate size statistics.
    """
    scoped_dir = _scoped_root.get()
    path = (
        f"{scoped_dir}/{uuid.uuid4().hex}"
        if scoped_dir
        else new_scratch_path(rows.sparkSession, "table")
    )
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist `rows` for reuse across multiple writes and unpersist on exit. Lost blocks are recomputed."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


def run_concurrently(
    spark: SparkSession, actions: Iterable[Callable[[], T]]
) -> list[T]:
    """Run independent Spark actions concurrently so that straggler tasks do not leave the cluster idle."""
    actions = [inheritable_thread_target(spark)(action) for action in actions]
    with ThreadPoolExecutor(max_workers=max(len(actions), 1)) as pool:
        futures = [pool.submit(copy_context().run, action) for action in actions]
        return [future.result() for future in futures]


def ship_package(spark: SparkSession) -> None:
    """Make this package importable in the executors' Python workers, once per application."""
    sc = spark.sparkContext
    with _lock:
        if sc.applicationId in _shipped_app_ids:
            return
        package_dir = Path(__file__).parent
        # A package imported from an archive has already been distributed through --py-files.
        if package_dir.is_dir():
            zip_buffer = io.BytesIO()
            with zipfile.ZipFile(zip_buffer, "w") as archive:
                for module_path in sorted(package_dir.rglob("*.py")):
                    archive.writestr(
                        module_path.relative_to(package_dir.parent).as_posix(),
                        module_path.read_bytes(),
                    )
            zip_path = new_scratch_path(spark, "code") + ".zip"
            storage.write_bytes(spark, zip_path, zip_buffer.getvalue())
            sc.addPyFile(zip_path)
        _shipped_app_ids.add(sc.applicationId)
