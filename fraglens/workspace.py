"""Helpers for persisting intermediate results and reading job settings from the Spark session."""

import atexit
import contextvars
import shutil
import tempfile
import threading
import uuid
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager, suppress
from functools import partial
from typing import Any

import pyarrow as pa
from py4j.protocol import Py4JError
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

CHECKPOINT_DIR_SETTING = "spark.checkpoint.dir"
SHUFFLE_PARTITIONS_SETTING = "spark.sql.shuffle.partitions"
BROADCAST_LIMIT_SETTING = "spark.fraglens.maxBroadcastBytes"
DEFAULT_BROADCAST_LIMIT = 64 << 20
MAX_CONCURRENT_ACTIONS = 8

_folder_lock = threading.Lock()
# Intermediate folders to clean up: those created outside any `staging` block, and those in the innermost block.
_exit_cleanup_folders: list[tuple] = []
_staging_folders = contextvars.ContextVar("made_folders", default=_exit_cleanup_folders)


def is_local(spark: SparkSession) -> bool:
    """Return whether Spark is running in local mode."""
    return spark.sparkContext.master.startswith("local")


def resolve_hadoop_path(spark: SparkSession, path: str) -> tuple:
    """Return the Hadoop `FileSystem` and `Path` for `path`, using the session's Hadoop configuration."""
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return (
        hadoop_path.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf()),
        hadoop_path,
    )


def ensure_shared_folder(spark: SparkSession) -> str:
    """Return the folder shared by all executors, and use it as the checkpoint directory if none is set.

    On a cluster it must be configured in `spark.checkpoint.dir`. Only local mode falls back to a temporary folder.
    """
    sc = spark.sparkContext
    with _folder_lock:
        folder = spark.conf.get(CHECKPOINT_DIR_SETTING, None) or sc.getCheckpointDir()
        if not folder:
            if not is_local(spark):
                raise RuntimeError(
                    f"Set {CHECKPOINT_DIR_SETTING} to a folder that all executors can reach"
                )
            folder = _get_local_temp_folder()
        if sc.getCheckpointDir() is None:
            sc.setCheckpointDir(folder)
    return folder.rstrip("/")


def _get_local_temp_folder() -> str:
    folder = tempfile.mkdtemp(prefix="fraglens-")
    atexit.register(shutil.rmtree, folder, ignore_errors=True)
    return folder


def new_folder(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the shared folder for persistent results."""
    return f"{ensure_shared_folder(spark)}/{prefix}-{uuid.uuid4().hex[:12]}"


def create_staging_folder(spark: SparkSession) -> str:
    """Create a folder for intermediate data. Return a fully qualified URI so tasks can't mistake it for a local path."""
    file_system, hadoop_path = resolve_hadoop_path(spark, new_folder(spark, "staging"))
    file_system.mkdirs(hadoop_path)
    _staging_folders.get().append((file_system, hadoop_path))
    return file_system.makeQualified(hadoop_path).toString()


@contextmanager
def staging() -> Iterator[None]:
    """Delete intermediate data created in this block on exit. Data staged outside any block is deleted at process exit.

    Also works as a decorator for jobs that return only published output.
    """
    folders = []
    token = _staging_folders.set(folders)
    try:
        yield
    finally:
        _staging_folders.reset(token)
        _delete_folders(folders)


def _delete_folders(made: list[tuple]) -> None:
    # Best-effort cleanup: leftover files are harmless, so an unavailable JVM or store must not mask the job's outcome.
    with suppress(Py4JError, OSError):
        while made:
            file_system, hadoop_path = made.pop()
            file_system.delete(hadoop_path, True)


atexit.register(_delete_folders, _exit_cleanup_folders)


def materialize(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint `rows` to the shared folder so the result survives executor loss."""
    ensure_shared_folder(rows.sparkSession)
    checkpointed = rows.checkpoint()
    _staging_folders.get().append(
        resolve_hadoop_path(
            rows.sparkSession,
            checkpointed._jdf.logicalPlan().rdd().getCheckpointFile().get(),
        )
    )
    return checkpointed


def stage_table(rows: DataFrame, folder: str | None = None) -> DataFrame:
    """Like `materialize`, but write Parquet to enable column pruning and accurate size estimates for joins.

    To retain the table after the current `staging` block, pass a folder from `create_staging_folder` that predates it.
    """
    table_path = f"{folder or create_staging_folder(rows.sparkSession)}/rows"
    rows.write.parquet(table_path)
    return rows.sparkSession.read.schema(rows.schema).parquet(table_path)


def cleanup_shuffle_files(spark: SparkSession) -> None:
    """Trigger a JVM GC so Spark deletes unused shuffle files now. Its periodic GC only runs every 30 minutes."""
    # Listeners retain the last query's plan, and therefore its shuffles, until another query runs.
    spark.range(1, numPartitions=1).collect()
    getattr(spark._jvm, "java.lang.System").gc()


def materialize_all(*dfs: DataFrame) -> list[DataFrame]:
    """Materialize independent DataFrames concurrently."""
    return run_concurrently(
        dfs[0].sparkSession, *(partial(materialize, df) for df in dfs)
    )


def create_literal_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: StructType | str
) -> DataFrame:
    """Create a small DataFrame of model results or settings, embedded in the plan so it needs no Python worker."""
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def create_isolated_session(
    spark: SparkSession, settings: Mapping[str, object]
) -> SparkSession:
    """Clone the session and apply `settings` to the clone, so jobs in other threads are unaffected."""
    # Cloning also preserves static configs that can't be set at runtime, such as the checkpoint directory.
    session = SparkSession(spark.sparkContext, spark._jsparkSession.cloneSession())
    for key, value in settings.items():
        session.conf.set(key, value)
    return session


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(spark.conf.get(SHUFFLE_PARTITIONS_SETTING))


def get_core_count(spark: SparkSession) -> int:
    """Return the number of tasks the cluster can run concurrently."""
    return spark.sparkContext.defaultParallelism


def get_broadcast_limit(spark: SparkSession) -> int:
    """Return the maximum measured size, in bytes, of a table that may be broadcast. Larger tables are shuffled."""
    return int(spark.conf.get(BROADCAST_LIMIT_SETTING, str(DEFAULT_BROADCAST_LIMIT)))


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list:
    """Run independent Spark actions concurrently and return their results in input order."""
    with ThreadPoolExecutor(MAX_CONCURRENT_ACTIONS) as pool:
        wrap_target = inheritable_thread_target(spark)
        futures = [
            pool.submit(contextvars.copy_context().run, wrap_target(action))
            for action in actions
        ]
        return [future.result() for future in futures]
