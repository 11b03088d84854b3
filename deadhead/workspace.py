"""Shared storage for intermediate results, so that losing an executor only reruns its in-flight tasks."""

import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import closing, contextmanager

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"


def is_local(spark: SparkSession) -> bool:
    """Return whether Spark is running in local mode."""
    return spark.sparkContext.master.startswith("local")


def get_shared_dir(spark: SparkSession) -> str:
    """The folder that all executors reach, as named by ``spark.checkpoint.dir``.

    Only a session on one machine may leave it unset; it then gets a temporary folder.
    """
    sc = spark.sparkContext
    shared_dir = spark.conf.get(CHECKPOINT_DIR_KEY, None) or sc.getCheckpointDir()
    if not shared_dir:
        if not is_local(spark):
            raise RuntimeError(
                f"Set {CHECKPOINT_DIR_KEY} to a folder that all executors can reach"
            )
        shared_dir = tempfile.mkdtemp(prefix="deadhead-")
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(shared_dir)
    return shared_dir.rstrip("/")


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the shared directory."""
    return f"{get_shared_dir(spark)}/{prefix}-{uuid.uuid4().hex}"


def get_hadoop_fs_and_path(spark: SparkSession, path: str):
    """Return the Hadoop ``FileSystem`` and ``Path`` objects for ``path``."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def list_paths(spark: SparkSession, pattern: str) -> list[str]:
    """Return the files and directories that match the glob ``pattern``, sorted."""
    fs, hadoop_path = get_hadoop_fs_and_path(spark, pattern)
    return sorted(
        status.getPath().toString() for status in fs.globStatus(hadoop_path) or ()
    )


def list_complete_partitions(spark: SparkSession, path: str, column: str) -> list[str]:
    """Return the values of the ``<path>/<column>=<value>`` partitions that have a ``_SUCCESS`` marker."""
    fs, marker_glob = get_hadoop_fs_and_path(spark, f"{path}/{column}=*/_SUCCESS")
    dir_names = (
        marker.getPath().getParent().getName()
        for marker in fs.globStatus(marker_glob) or ()
    )
    return [dir_name.removeprefix(f"{column}=") for dir_name in dir_names]


def read_text_file(spark: SparkSession, path: str) -> str | None:
    """Read a small text file, or return None if it doesn't exist."""
    fs, hadoop_path = get_hadoop_fs_and_path(spark, path)
    if not fs.exists(hadoop_path):
        return None
    with closing(fs.open(hadoop_path)) as stream:
        return bytes(stream.readAllBytes()).decode()


def write_text_file(spark: SparkSession, path: str, text: str) -> None:
    """Write ``text`` to a small file, overwriting any existing content."""
    fs, hadoop_path = get_hadoop_fs_and_path(spark, path)
    with closing(fs.create(hadoop_path)) as stream:
        stream.write(text.encode())


def checkpoint(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``rows`` to the shared directory, preserving partition and row order."""
    get_shared_dir(rows.sparkSession)
    return rows.checkpoint()


def materialize(rows: DataFrame) -> DataFrame:
    """Write ``rows`` to a new scratch table and read it back. The table is deleted when the application exits.

    Unlike a checkpoint, a table has accurate size statistics and supports column pruning, so Spark can decide
    whether to broadcast it.
    """
    return _write_scratch(rows, new_scratch_path(rows.sparkSession, "scratch"))


@contextmanager
def scratch_tables() -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Yield a variant of `materialize` whose tables are deleted when the block exits, for long-running jobs."""
    created_paths = []

    def materialize_temp(rows: DataFrame) -> DataFrame:
        path = new_scratch_path(rows.sparkSession, "scratch")
        created_paths.append(get_hadoop_fs_and_path(rows.sparkSession, path))
        return _write_scratch(rows, path)

    try:
        yield materialize_temp
    finally:
        for fs, hadoop_path in created_paths:
            fs.cancelDeleteOnExit(hadoop_path)
            fs.delete(hadoop_path, True)


def _write_scratch(rows: DataFrame, path: str) -> DataFrame:
    rows.write.parquet(path)
    fs, hadoop_path = get_hadoop_fs_and_path(rows.sparkSession, path)
    fs.deleteOnExit(hadoop_path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def materialize_and_count(
    rows: DataFrame, where: Column | None = None
) -> tuple[DataFrame, int]:
    """Materialize ``rows`` and count them in the same pass. If ``where`` is given, count only matching rows."""
    metrics = Observation()
    count_expr = F.count("*") if where is None else F.count_if(where)
    materialized_df = materialize(rows.observe(metrics, count_expr.alias("rows")))
    return materialized_df, metrics.get["rows"]


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache ``rows`` for the duration of the block. Lineage is preserved, so lost partitions are recomputed."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()
