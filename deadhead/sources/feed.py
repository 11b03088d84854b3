"""Checkpointed incremental processing of a table's files, for jobs that tolerate at-least-once delivery."""

from collections.abc import Callable

from pyspark.sql import DataFrame

from deadhead.sources.editions import Edition
from deadhead.sources.manifest import find_unchanged_files
from deadhead.sources.tables import DispatchTables


def process_new_files(
    tables: DispatchTables, name: str, path: str, consume: Callable[[DataFrame], object]
) -> None:
    """Call ``consume`` with the rows of the table's files added or modified since the checkpoint at ``path``.

    The call is skipped if there are no such files. The checkpoint advances only after ``consume`` returns, so the same
    rows are reprocessed after a failure. A table that is not a plain set of files is processed in full every time.
    """
    checkpoint = Edition.open(tables[name].sparkSession, path)
    manifest = tables.manifests([name]).get(name)
    if manifest is None:
        consume(tables[name])
        return
    processed_files = find_unchanged_files(
        checkpoint.notes.get("manifest", {}), manifest
    )
    if checkpoint.number and processed_files == manifest.keys():
        return
    consume(
        (
            tables.narrowed({name: manifest.keys() - processed_files})
            if processed_files
            else tables
        )[name]
    )
    with checkpoint.revise() as staged:
        staged.note(manifest=manifest)
