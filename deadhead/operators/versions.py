"""Deduplication and change data capture (CDC) for versioned rows: export lines and the leg replication feed."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from deadhead.functions.calendar import Day, is_in_dates, week_of
from deadhead.schemas import LEG_COLUMNS

# The CDC operation that deletes a leg. All other operations carry the leg's full after-image.
DELETE = "D"


def latest(df: DataFrame, keys: Sequence[str], *order_by: str) -> DataFrame:
    """Return the latest row per key by ``order_by``, with nulls ranked lowest. Also supports streaming DataFrames.

    This uses an aggregate rather than a window, so a key with many versions is partially aggregated before the
    shuffle.
    """
    value_cols = [column for column in df.columns if column not in keys]
    latest_df = df.groupBy(*keys).agg(
        F.max_by(F.struct(*value_cols), F.struct(*order_by)).alias("_newest")
    )
    return latest_df.select(*keys, "_newest.*").select(*df.columns)


def get_latest_changes(changes: DataFrame) -> DataFrame:
    """Return the last committed change per leg, regardless of arrival order or duplicate deliveries."""
    return latest(changes, ["lgh_number"], "change_id")


def apply_changes(legheader: DataFrame, changes: DataFrame) -> DataFrame:
    """Apply the change feed to ``legheader``: each changed leg is either deleted or upserted as a full row."""
    upserts = (
        get_latest_changes(changes)
        .filter(F.col("change_op") != DELETE)
        .select(*LEG_COLUMNS)
    )
    unchanged = legheader.join(
        changes.select("lgh_number").distinct(), "lgh_number", "anti"
    )
    return unchanged.unionByName(upserts)


def apply_changes_for_weeks(
    legheader: DataFrame, changes: DataFrame, weeks: Sequence[Day]
) -> DataFrame:
    """Return the legs that start in ``weeks`` after `apply_changes`."""
    legs = apply_changes(legheader, changes).withColumn(
        "week_start", week_of("lgh_startdate")
    )
    return legs.filter(is_in_dates("week_start", weeks)).drop("week_start")
