"""Global row numbering without moving the DataFrame to a single partition."""

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from deadhead.workspace import checkpoint

# ``monotonically_increasing_id`` stores the row index in this many low bits and the partition ID in the upper bits.
_INDEX_BITS = 33


def number_rows(
    df: DataFrame, order_by: Sequence[str | Column], output_col: str = "row_no"
) -> DataFrame:
    """Sort ``df`` by ``order_by`` and add consecutive row numbers starting at 1.

    Each sorted partition numbers its own rows, offset by the sizes of the preceding partitions. The sort
    is checkpointed, because recomputing it could produce different partition boundaries.
    """
    sorted_df = checkpoint(
        df.orderBy(*order_by).withColumn("_id", F.monotonically_increasing_id())
    )
    partition_id = F.shiftright("_id", _INDEX_BITS).cast("int")
    sizes = dict(sorted_df.groupBy(partition_id).count().collect())
    offsets = list(
        accumulate(
            (sizes.get(index, 0) for index in range(max(sizes, default=0))), initial=1
        )
    )
    index = F.col("_id").bitwiseAND(2**_INDEX_BITS - 1)
    return sorted_df.withColumn(
        output_col, F.get(F.lit(offsets), partition_id) + index
    ).drop("_id")
