"""File manifests that let a rerun identify a table's already processed files without opening them.

A file is considered unchanged if its path, size and modification time are the same. Like Spark's own file index, a
manifest has one entry per file and is held in memory by the process that plans the job.
"""

import re
from collections.abc import Collection, Mapping
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Maps each file ID (as a string) to the file's size, modification time in milliseconds, and path.
Manifest = Mapping[str, str]

FILE_ID = "xxhash64(_metadata.file_path)"


def list_files(scans: Mapping[str, DataFrame]) -> dict[str, Manifest]:
    """Return a manifest for each plain file scan, listing only the files it will read."""
    manifests: dict[str, dict[str, str]] = {name: {} for name in scans}
    metadata_expr = "concat_ws(' ', _metadata.file_size, unix_millis(_metadata.file_modification_time), _metadata.file_path)"
    listing_df = None
    for name, scan_df in scans.items():
        if paths := [
            re.sub(r"[\\*?{}\[\]]", r"\\\g<0>", unquote(uri))
            for uri in scan_df.inputFiles()
        ]:
            files_df = scan_df.sparkSession.read.format("binaryFile").load(paths)
            files_df = files_df.select(
                F.lit(name), F.expr(FILE_ID).cast("string"), F.expr(metadata_expr)
            )
            listing_df = files_df if listing_df is None else listing_df.union(files_df)
    if listing_df is not None:
        for name, file_id, metadata in listing_df.coalesce(
            listing_df.sparkSession.sparkContext.defaultParallelism
        ).collect():
            manifests[name][file_id] = metadata
    return manifests


def find_unchanged_files(previous: Manifest, current: Manifest) -> set[str]:
    """Return the IDs of files whose metadata is identical in both manifests."""
    return {file_id for file_id, _ in previous.items() & current.items()}


def in_files(file_ids: Collection[str], id_expr: str = FILE_ID) -> Column:
    """Return a predicate matching rows from ``file_ids``. A scan with this filter skips all other files."""
    return (
        F.expr(
            f"{id_expr} IN ({', '.join(f'{int(file_id)}L' for file_id in file_ids)})"
        )
        if file_ids
        else F.lit(False)
    )
