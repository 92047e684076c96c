"""Session setup, shared scratch space and concurrent submission of Spark jobs."""

import tempfile
import threading
import time
import uuid
from collections.abc import Callable, Iterable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import Any, Self

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from lintel.sources.files import delete_temp_dir

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_CANCEL_INTERVAL_SECONDS = 0.1

# Active ``session_option`` overrides: (session, config key) -> (reference count, original value).
_conf_overrides: dict[tuple[SparkSession, str], tuple[int, str | None]] = {}
_conf_overrides_lock = threading.Lock()


def build_session(app_name: str = "lintel") -> SparkSession:
    """Build a SparkSession for the CLI. The master and resource settings come from ``spark-submit``."""
    spark = (
        SparkSession.builder.appName(app_name)
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.cleaner.referenceTracking.cleanCheckpoints", "true")
        .config("spark.ui.enabled", "false")
        .getOrCreate()
    )
    if _is_local(spark) and not spark.sparkContext.getConf().contains(
        "spark.sql.shuffle.partitions"
    ):
        spark.conf.set(
            "spark.sql.shuffle.partitions", spark.sparkContext.defaultParallelism
        )
    return spark


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.partition("[")[0] == "local"


def get_shared_dir(spark: SparkSession) -> str:
    """Return a directory accessible to all executors. Only local mode may fall back to a temporary directory."""
    sc = spark.sparkContext
    shared_dir = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not shared_dir:
        if not _is_local(spark):
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that every executor can reach."
            )
        shared_dir = tempfile.mkdtemp(prefix="lintel-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(shared_dir)
    return shared_dir.rstrip("/")


def resolve_output_dir(spark: SparkSession, output_dir: str | None = None) -> str:
    """Return ``output_dir`` if set, otherwise a unique path under the shared directory."""
    return output_dir or f"{get_shared_dir(spark)}/lintel-{uuid.uuid4().hex}"


def checkpoint(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``rows`` to the shared directory so the result survives executor loss."""
    get_shared_dir(rows.sparkSession)
    return rows.checkpoint()


def materialize(rows: DataFrame) -> DataFrame:
    """Like ``checkpoint``, but write Parquet so Spark has accurate size statistics when planning later joins.

    The table is not deleted, because a lazy DataFrame may read it at any time. Use ``ScratchDir`` for
    intermediate tables.
    """
    return _write_and_reload(rows, resolve_output_dir(rows.sparkSession))


def _write_and_reload(rows: DataFrame, path: str) -> DataFrame:
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


@contextmanager
def session_option(spark: SparkSession, name: str, value: str) -> Iterator[None]:
    """Temporarily set a Spark config. Blocks with the same value may overlap; the last to exit restores the original."""
    with _conf_overrides_lock:
        ref_count, original_value = _conf_overrides.get((spark, name)) or (
            0,
            spark.conf.get(name, None),
        )
        _conf_overrides[spark, name] = ref_count + 1, original_value
        spark.conf.set(name, value)
    try:
        yield
    finally:
        with _conf_overrides_lock:
            ref_count, original_value = _conf_overrides.pop((spark, name))
            if ref_count > 1:
                _conf_overrides[spark, name] = ref_count - 1, original_value
            elif original_value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, original_value)


class ScratchDir:
    """A temporary directory on shared storage for intermediate tables, deleted when the ``with`` block exits.

    Within the block, Spark removes each query's shuffle files immediately instead of waiting for garbage collection.
    """

    def __init__(self, spark: SparkSession):
        self.spark = spark
        self._folder = resolve_output_dir(spark)
        self._freeing = session_option(spark, _SHUFFLE_CLEANUP_CONF, "true")

    def __enter__(self) -> Self:
        self._freeing.__enter__()
        return self

    def __exit__(self, *_) -> None:
        self._freeing.__exit__(None, None, None)
        delete_temp_dir(self.spark, self._folder)

    def new_path(self) -> str:
        return f"{self._folder}/{uuid.uuid4().hex}"

    def store(self, rows: DataFrame) -> DataFrame:
        """Write ``rows`` to the scratch directory and read them back, so the result survives executor loss."""
        return _write_and_reload(rows, self.new_path())


def run_concurrently(
    spark: SparkSession, actions: Iterable[Callable[[], Any]], parallelism: int = 8
) -> list:
    """Run independent Spark actions concurrently and return their results in input order."""
    with ThreadPoolExecutor(parallelism) as pool:
        # Each action gets its own copy of this thread's local properties, which keeps job tags isolated.
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]


def was_cancelled(error: Exception) -> bool:
    return "SPARK_JOB_CANCELLED" in str(error)


@contextmanager
def cancelled_at(spark: SparkSession, deadline: float) -> Iterator[None]:
    """Cancel the block's Spark jobs after ``deadline`` (a ``time.monotonic`` value), raising ``TimeoutError``.

    Jobs are identified by a tag, which ``run_concurrently`` propagates. Jobs from unrelated threads are unaffected.
    """
    sc = spark.sparkContext
    tag = f"deadline-{uuid.uuid4().hex}"
    stop_event = threading.Event()

    def cancel_after_deadline() -> None:
        while not stop_event.wait(
            min(
                max(deadline - time.monotonic(), _CANCEL_INTERVAL_SECONDS),
                threading.TIMEOUT_MAX,
            )
        ):
            sc.cancelJobsWithTag(tag)

    sc.addJobTag(tag)
    (watchdog := threading.Thread(target=cancel_after_deadline, daemon=True)).start()
    try:
        yield
    except Exception as error:
        if time.monotonic() >= deadline and was_cancelled(error):
            raise TimeoutError("The time is up.") from error
        raise
    finally:
        stop_event.set()
        watchdog.join()
        sc.removeJobTag(tag)
