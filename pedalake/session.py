"""SparkSession configuration, shared scratch storage and job utilities."""

import tempfile
import threading
import uuid
from collections.abc import Callable, Iterable, Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import Any, TypeVar

import pyarrow as pa
from py4j.protocol import Py4JJavaError
from pyspark import inheritable_thread_target
from pyspark.errors import PySparkException
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.types import StructType

from pedalake.files import SharedPath, literal_path

CHECKPOINT_SETTING = "spark.checkpoint.dir"

_DEFAULT_SETTINGS = {
    "spark.ui.enabled": "false",
    # Capturing the Python call site of every column expression would triple plan construction time.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Jobs have more distinct stages than the default 100-entry codegen cache holds, and rerun them for each batch.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # The default INT96 timestamp encoding is deprecated and has no statistics for data skipping.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
}

# Unless this is set, Spark launches one file listing task per input path.
_LISTING_PARALLELISM_SETTING = (
    "spark.sql.sources.parallelPartitionDiscovery.parallelism"
)

_MAX_PARTITION_BYTES_SETTING = "spark.sql.files.maxPartitionBytes"
_SMALL_SPLIT_BYTES = 32 << 20

_scratch_roots: dict[tuple[str, str], str] = {}
_scratch_lock = threading.Lock()

Item = TypeVar("Item")
Result = TypeVar("Result")


def build_session(
    app_name: str = "pedalake", settings: dict[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession. Master, memory and partition counts are left to ``spark-submit`` or ``settings``."""
    return use_utc(
        SparkSession.builder.appName(app_name)
        .config(map=_DEFAULT_SETTINGS | (settings or {}))
        .getOrCreate()
    )


def use_utc(spark: SparkSession) -> SparkSession:
    """Set the session time zone to UTC. Trip timestamps are naive, and dates and hours must not depend on the host."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    return spark


def set_default(spark: SparkSession, key: str, value: int) -> None:
    """Set a session config value unless it is already set."""
    if spark.conf.get(key, None) is None:
        spark.conf.set(key, value)


def limit_listing_tasks(spark: SparkSession) -> None:
    """Default file listing parallelism to one task per core."""
    set_default(
        spark, _LISTING_PARALLELISM_SETTING, spark.sparkContext.defaultParallelism
    )


@contextmanager
def small_splits(spark: SparkSession) -> Iterator[None]:
    """Temporarily reduce the input split size, unless the user has configured it.

    A partitioned write sorts each task's rows, which take ten times their Parquet size. Full-size splits would spill.
    """
    original_value = spark.conf.get(_MAX_PARTITION_BYTES_SETTING, None)
    set_default(spark, _MAX_PARTITION_BYTES_SETTING, _SMALL_SPLIT_BYTES)
    try:
        yield
    finally:
        if original_value is None:
            spark.conf.unset(_MAX_PARTITION_BYTES_SETTING)


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique scratch path under the shared ``spark.checkpoint.dir``, valid until the application exits.

    Falls back to a temporary directory only in local mode.
    """
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if not checkpoint_dir:
        if sc.master.split("[")[0] != "local":
            raise RuntimeError(
                f"Set {CHECKPOINT_SETTING} to a folder that every executor can reach."
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="pedalake-"))
        checkpoint_dir = sc.getCheckpointDir()
    with _scratch_lock:
        if (key := (sc.applicationId, checkpoint_dir)) not in _scratch_roots:
            _scratch_roots[key] = _create_scratch_root(spark, checkpoint_dir)
    return f"{_scratch_roots[key]}/{prefix}-{uuid.uuid4().hex}"


def _create_scratch_root(spark: SparkSession, checkpoint_dir: str) -> str:
    """Create this application's scratch directory. On a cluster, verify that executors can read a ``file:`` path."""
    root = SharedPath(spark, f"{checkpoint_dir}/pedalake-{uuid.uuid4().hex}")
    root.make_folder_until_exit()
    if root.qualified().startswith(
        "file:"
    ) and not spark.sparkContext.master.startswith("local"):
        require_shared_storage(spark, root.qualified())
    return root.qualified()


def require_shared_storage(spark: SparkSession, directory: str) -> None:
    """Raise unless executors can read what the driver writes to ``directory``, e.g. on a network mount."""
    probe_path = f"{directory}/probe-{uuid.uuid4().hex}"
    SharedPath(spark, probe_path).create_text("shared")
    read_paths = [literal_path(probe_path)] * min(
        spark.sparkContext.defaultParallelism, 32
    )
    try:
        spark.read.text(read_paths).collect()
    except (PySparkException, Py4JJavaError) as error:
        raise RuntimeError(
            f"Executors can't read {directory}. Set {CHECKPOINT_SETTING} to shared storage."
        ) from error


def materialize(df: DataFrame) -> DataFrame:
    """Truncate lineage by writing ``df`` to shared scratch storage, where it survives executor loss.

    Spark knows the size of the written files, so downstream joins broadcast the result only if it is actually small.
    """
    path = new_scratch_path(df.sparkSession, "step")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(literal_path(path))


def materialize_with_metrics(
    df: DataFrame, **metrics: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Like ``materialize``, but also collect aggregate metrics during the write to avoid a second pass."""
    observation = Observation()
    materialized = materialize(
        df.observe(
            observation, *[metric.alias(name) for name, metric in metrics.items()]
        )
    )
    return materialized, observation.get


def task_count(spark: SparkSession) -> int:
    """Return the task count for small but expensive-to-process rows, which Spark would otherwise coalesce by size."""
    return max(
        spark.sparkContext.defaultParallelism,
        int(spark.conf.get("spark.sql.shuffle.partitions")),
    )


def run_concurrently(
    spark: SparkSession, action: Callable[[Item], Result], items: Iterable[Item]
) -> list[Result]:
    """Run independent Spark jobs concurrently so that one job's straggler tasks don't leave the cluster idle."""
    with ThreadPoolExecutor(max_workers=8) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action), item)
            for item in items
        ]
        return [future.result() for future in futures]


def create_report_df(
    spark: SparkSession, rows: Sequence[Sequence], schema: str
) -> DataFrame:
    """Create a small DataFrame from rows on the driver, such as one row per model."""
    struct_type = StructType.fromDDL(schema)
    columns = {
        name: [row[i] for row in rows] for i, name in enumerate(struct_type.names)
    }
    return spark.createDataFrame(pa.table(columns), struct_type)
