"""Point-in-time replay of past daily audits, from legheader and the replication feed."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from deadhead.functions.calendar import RUN_DAYS
from deadhead.operators.gaps import (
    DRIVER_WEEK_KEYS,
    DRIVING_ORDER,
    find_gaps,
    filter_reported_gaps,
)
from deadhead.operators.scope import Scope
from deadhead.operators.sequences import RunningAggregate, Sequences
from deadhead.operators.versions import DELETE, latest
from deadhead.sources.tables import DispatchTables, rename_leg_columns
from deadhead.workspace import materialize

_AUDITED_COLUMNS = (
    *DRIVER_WEEK_KEYS,
    *DRIVING_ORDER,
    "leg_order",
    "start_city",
    "end_city",
)


def replay_gaps_per_run(tables: DispatchTables, scope: Scope) -> DataFrame:
    """Return the gaps reported on each ``run_date``, for the seven runs that cover each week.

    Legs are not duplicated per run. All versions of a driver's legs are sorted once, and a version's
    successor in each run is the first following version visible to that run.
    """
    versions = scope.select(
        _build_leg_versions(tables), tables["tractorprofile"]
    ).dropna(subset="driver_name")
    versions = materialize(
        versions.select(
            *_AUDITED_COLUMNS, "tractor_branch", "change_id", "seen_from", "seen_until"
        )
    )
    leg = F.struct(*DRIVING_ORDER, "start_city", "leg_order")
    successors = {
        f"next_on_{day}": RunningAggregate.min(F.when(_is_visible_on(day), leg))
        for day in RUN_DAYS
    }
    versions = (
        Sequences.of(versions, DRIVER_WEEK_KEYS, [*DRIVING_ORDER, "change_id"])
        .with_later(**successors)
        .rows
    )
    runs = [
        F.struct(
            _run_date(day).alias("run_date"),
            F.when(_is_visible_on(day), F.col(name)).alias("successor"),
        )
        for day, name in zip(RUN_DAYS, successors)
    ]
    pairs = versions.select("*", F.inline(F.array(*runs))).withColumns(
        {
            "next_start_city": F.col("successor.start_city"),
            "next_leg_order": F.col("successor.leg_order"),
        }
    )
    return filter_reported_gaps(find_gaps(pairs, tables["city"]), tables["orderheader"])


def _build_leg_versions(tables: DispatchTables) -> DataFrame:
    """Return each leg version with its validity interval in run dates: [``seen_from``, ``seen_until``)."""
    columns = (*_AUDITED_COLUMNS, "tractor", "status", "seen_from")
    changes = rename_leg_columns(tables["leg_changes"]).withColumn(
        "seen_from", _next_day("changed_at")
    )
    # Only a leg's last change of the day is visible to any run, which limits the window below to one row per day.
    daily = latest(
        changes.select(*columns, "change_id", "change_op"),
        ["leg_number", "seen_from"],
        "change_id",
    )
    window = (
        Window.partitionBy("leg_number")
        .orderBy(F.desc("change_id"))
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    upserts = daily.withColumn("seen_until", F.min("seen_from").over(window)).filter(
        F.col("change_op") != DELETE
    )

    first_changes = changes.groupBy("leg_number").agg(
        F.min("seen_from").alias("seen_until")
    )
    snapshot = tables.legs.withColumn("seen_from", _next_day("last_update")).select(
        *columns
    )
    return snapshot.join(first_changes, "leg_number", "left").unionByName(
        upserts, allowMissingColumns=True
    )


def _next_day(time_col: str) -> Column:
    return F.date_add(F.to_date(time_col), 1)


def _run_date(day_offset: int) -> Column:
    return F.date_add("week_start", day_offset)


def _is_visible_on(day_offset: int) -> Column:
    has_started = F.col("seen_from").isNull() | (
        F.col("seen_from") <= _run_date(day_offset)
    )
    return has_started & (
        F.col("seen_until").isNull() | (_run_date(day_offset) < F.col("seen_until"))
    )
