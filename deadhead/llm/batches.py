"""Helpers for running NumPy and Arrow code inside Spark tasks on size-bounded batches of text."""

from collections.abc import Callable, Iterable, Iterator, Mapping
from itertools import chain, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema

from deadhead.schemas import as_struct

Columns = Mapping[str, Iterable]
Batches = Iterator[pa.RecordBatch]

SLICE_BYTES = 2 << 20
_VALUES_PER_BLOCK = 4096
_TASKS_PER_SUM = 1024


def slices(texts: pa.Array) -> Iterator[slice]:
    """Split ``texts`` into contiguous slices of about `SLICE_BYTES`, without splitting any individual text."""
    sizes = pc.binary_length(texts).fill_null(0).to_numpy().astype(np.int64)
    starts = np.flatnonzero(
        np.diff((np.cumsum(sizes) - sizes) // SLICE_BYTES, prepend=-1)
    )
    return (
        slice(start, end) for start, end in pairwise([*starts.tolist(), len(texts)])
    )


def slice_text_batches(
    batches: Iterable[pa.RecordBatch], column: str = "text"
) -> Batches:
    """Split ``batches`` so that each holds about `SLICE_BYTES` in ``column``."""
    return (
        batch[row_slice] for batch in batches for row_slice in slices(batch[column])
    )


def group_batches(
    batches: Iterable[pa.RecordBatch], target_bytes: int
) -> Iterator[list[pa.RecordBatch]]:
    """Group consecutive ``batches`` into lists of at least ``target_bytes``. The last group may be smaller."""
    buffer, size = [], 0
    for batch in batches:
        buffer.append(batch)
        size += batch.nbytes
        if size >= target_bytes:
            yield buffer
            buffer, size = [], 0
    if buffer:
        yield buffer


def map_arrow_partitions(
    df: DataFrame, func: Callable[[Batches], Iterable[Columns]], schema: str
) -> DataFrame:
    """Apply ``func`` with ``mapInArrow``, converting the column mappings it yields to record batches of ``schema``."""
    arrow_schema = to_arrow_schema(as_struct(schema))

    def map_partition(batches: Batches) -> Batches:
        return (
            pa.RecordBatch.from_pydict(columns, arrow_schema)
            for columns in func(batches)
        )

    return df.mapInArrow(map_partition, schema)


def map_slices(
    df: DataFrame, func: Callable[[pa.RecordBatch], Columns], schema: str
) -> DataFrame:
    """Map each slice of ``df``, which must have a ``text`` column, to any number of rows of ``schema``."""
    return map_arrow_partitions(
        df, lambda batches: map(func, slice_text_batches(batches)), schema
    )


def make_text_udf(func: Callable[..., Columns], schema: str) -> Callable[..., Column]:
    """Build an Arrow UDF returning a struct of ``schema``. ``func`` receives slices of each column, text first."""
    return_type = as_struct(schema)
    arrow_schema = to_arrow_schema(return_type)

    def apply_to_slices(*columns: pa.Array) -> pa.Array:
        results = (
            func(*(column[row_slice] for column in columns))
            for row_slice in slices(columns[0])
        )
        batches = [
            pa.RecordBatch.from_pydict(result, arrow_schema) for result in results
        ]
        return pa.concat_batches(batches).to_struct_array()

    return F.arrow_udf(apply_to_slices, return_type)


def sum_over_partitions(
    df: DataFrame, aggregate: Callable[[Batches], np.ndarray], zero: np.ndarray
) -> np.ndarray:
    """Sum the arrays that ``aggregate`` returns for each partition, using the shape and dtype of ``zero``.

    Executors sum the arrays block by block in a two-level tree aggregation, so only the total is collected.
    """
    schema = "block int, branch int, values binary"
    dtype = zero.dtype

    def aggregate_partition(batches: Batches) -> Iterator[Columns]:
        if (first_batch := next(batches, None)) is not None:
            values = (
                aggregate(chain([first_batch], batches))
                .astype(dtype, copy=False)
                .ravel()
            )
            starts = range(0, len(values), _VALUES_PER_BLOCK)
            yield {
                "block": starts,
                "branch": [TaskContext.get().partitionId() // _TASKS_PER_SUM]
                * len(starts),
                "values": [
                    values[start : start + _VALUES_PER_BLOCK].tobytes()
                    for start in starts
                ],
            }

    def sum_blocks(group: pa.Table) -> pa.Table:
        values = sum(
            np.frombuffer(block.as_py(), dtype).astype(np.float64)
            for block in group["values"]
        )
        return group.slice(0, 1).set_column(
            2, "values", [[values.astype(dtype).tobytes()]]
        )

    partial_sums = (
        map_arrow_partitions(df, aggregate_partition, schema)
        .groupBy("block", "branch")
        .applyInArrow(sum_blocks, schema)
    )
    total = zero.flatten()
    for row in partial_sums.groupBy("block").applyInArrow(sum_blocks, schema).collect():
        total[row.block : row.block + _VALUES_PER_BLOCK] = np.frombuffer(
            row["values"], dtype
        )
    return total.reshape(zero.shape)


def positions_within_runs(lengths: np.ndarray) -> np.ndarray:
    """Return each element's index within its run, for consecutive runs of the given ``lengths``."""
    return np.arange(lengths.sum()) - np.repeat(np.cumsum(lengths) - lengths, lengths)
