"""Spark session setup and shared storage for intermediate data that must survive executor loss."""

import io
import tempfile
import uuid
import zipfile
from collections.abc import Callable, Iterator, Mapping
from contextlib import contextmanager
from pathlib import Path
from weakref import WeakSet

from pyspark.sql import DataFrame, SparkSession

from remitflow.errors import RemitflowError
from remitflow.filesystem import Folder

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"
# For loops that checkpoint every iteration: delete shuffle files as soon as each checkpoint is written.
SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}
_CHECKPOINT_INTERVAL = 2

DEFAULT_SPARK_CONF = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "64k",
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

_contexts_with_package = WeakSet()


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session tuned for the jobs. The jobs do not require these settings to run."""
    builder = SparkSession.builder.appName("remitflow").config(
        map={**DEFAULT_SPARK_CONF, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


@contextmanager
def using_settings(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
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


def get_shared_dir(spark: SparkSession) -> str:
    """Return the session's checkpoint directory, which all executors can access.

    In local mode, this defaults to a temporary directory. On a cluster it must be configured
    explicitly, because a local directory would be lost along with its node.
    """
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(CHECKPOINT_DIR_KEY, None) or sc.getCheckpointDir()
    if checkpoint_dir is None:
        if sc.master.partition("[")[0] != "local":
            raise RemitflowError(
                f"set {CHECKPOINT_DIR_KEY} to a folder that all executors share"
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="remitflow-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir


def new_temp_path(spark: SparkSession, purpose: str) -> str:
    """Return a unique temporary path under the shared directory."""
    return f"{get_shared_dir(spark).rstrip('/')}/{purpose}-{uuid.uuid4().hex}"


def materialize(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint `rows` to the shared directory, truncating the lineage."""
    get_shared_dir(rows.sparkSession)
    return rows.checkpoint()


def stored(rows: DataFrame, purpose: str) -> DataFrame:
    """Materialize `rows` as a Parquet table in the shared directory and read it back.

    Unlike a checkpoint, the table supports column pruning and gives Spark accurate size statistics.
    """
    path = new_temp_path(rows.sparkSession, purpose)
    rows.write.parquet(path, compression="zstd")
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def ship_package(spark: SparkSession) -> None:
    """Make this package importable in the executors' Python workers, whether or not it is installed there."""
    if spark.sparkContext in _contexts_with_package:
        return
    package_dir = Path(__file__).parent
    buffer = io.BytesIO()
    with zipfile.ZipFile(
        buffer, "w", zipfile.ZIP_DEFLATED, strict_timestamps=False
    ) as archive:
        for module in package_dir.rglob("*.py"):
            archive.write(module, module.relative_to(package_dir.parent))
    folder = Folder(spark, new_temp_path(spark, "code"))
    zip_name = f"{package_dir.name}-{uuid.uuid4().hex}.zip"
    folder.write(zip_name, buffer.getvalue())
    spark.sparkContext.addPyFile(folder.uri(zip_name))
    _contexts_with_package.add(spark.sparkContext)


def iterate_with_checkpoints(
    step: Callable[[DataFrame], DataFrame], state: DataFrame, iterations: int
) -> DataFrame:
    """Apply `step` repeatedly, checkpointing after every second iteration and after the last.

    Iterations between checkpoints share one query plan, so a table joined in each is shuffled only
    once. `step` must reference its input only once, or the plan size doubles with every iteration.
    """
    for iteration in range(1, iterations + 1):
        state = step(state)
        if iteration % _CHECKPOINT_INTERVAL == 0 or iteration == iterations:
            state = materialize(state)
    return state
