"""Direct file I/O from tasks, with output committed by renaming temporary files and writing a manifest."""

import uuid
from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass

import pyarrow as pa
import pyarrow.parquet as pq
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession

from deadhead.workspace import get_hadoop_fs_and_path, new_scratch_path


@dataclass(frozen=True)
class Folder:
    """A folder on a shared mount, HDFS or an object store that tasks access through PyArrow."""

    uri: str

    @contextmanager
    def create(self, name: str) -> Iterator[pa.NativeFile]:
        """Write to a temporary file and rename it to ``name`` on success. A retried task overwrites its own file."""
        file_system, path = FileSystem.from_uri(self.uri)
        temp_path = f"{path}/_{name}.{uuid.uuid4().hex}.open"
        with file_system.open_output_stream(temp_path, compression=None) as stream:
            yield stream
        file_system.move(temp_path, f"{path}/{name}")

    def open(self, name: str) -> pa.NativeFile:
        """Open a file for random-access reads."""
        file_system, path = FileSystem.from_uri(self.uri)
        return file_system.open_input_file(f"{path}/{name}")


def read_stored_batches(
    files: Iterable[str], batch_rows: int
) -> Iterator[pa.RecordBatch]:
    """Stream a Parquet table from shared storage within a task. ``files`` are the table's ``inputFiles``."""
    for file in files:
        file_system, path = FileSystem.from_uri(file)
        with file_system.open_input_file(path) as stream:
            yield from pq.ParquetFile(stream).iter_batches(
                batch_rows, use_threads=False
            )


def resolve_folder(spark: SparkSession, path: str) -> Folder:
    """Resolve ``path`` to a fully qualified folder URI, as Spark would."""
    file_system, hadoop_path = get_hadoop_fs_and_path(spark, path)
    return Folder(file_system.makeQualified(hadoop_path).toUri().toASCIIString())


def prepare_output_folder(spark: SparkSession, path: str) -> Folder:
    """Create the output folder. Files left by an interrupted run are allowed, but committed output is an error."""
    file_system, manifest_path = get_hadoop_fs_and_path(spark, f"{path}/manifest")
    if file_system.exists(manifest_path):
        raise FileExistsError(f"{path} already holds a committed output")
    file_system.mkdirs(manifest_path.getParent())
    return resolve_folder(spark, path)


@contextmanager
def scratch_files(spark: SparkSession) -> Iterator[Folder]:
    """Create a temporary folder in shared storage and delete it on exit."""
    path = new_scratch_path(spark, "scratch")
    file_system, hadoop_path = get_hadoop_fs_and_path(spark, path)
    file_system.mkdirs(hadoop_path)
    try:
        yield resolve_folder(spark, path)
    finally:
        file_system.delete(hadoop_path, True)


def commit_manifest(entries: DataFrame, path: str) -> DataFrame:
    """Write ``entries`` to a temporary path, which runs its tasks, then commit by renaming to ``<path>/manifest``."""
    spark = entries.sparkSession
    temp_path = f"{path}/_manifest.{uuid.uuid4().hex}.open"
    entries.write.parquet(temp_path)
    file_system, temp_hadoop_path = get_hadoop_fs_and_path(spark, temp_path)
    manifest_path = get_hadoop_fs_and_path(spark, f"{path}/manifest")[1]
    if file_system.exists(manifest_path) or not file_system.rename(
        temp_hadoop_path, manifest_path
    ):
        raise OSError(f"Could not commit the manifest of {path}")
    return read_manifest(spark, path)


def read_manifest(spark: SparkSession, path: str) -> DataFrame:
    """Read the manifest of the output committed to ``path``. Readers ignore any file it does not list."""
    return spark.read.parquet(f"{path}/manifest")
