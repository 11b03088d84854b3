"""Propose gap corrections and track whether they are applied."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from deadhead.functions.calendar import RUN_DAYS
from deadhead.operators.audit import Audit
from deadhead.operators.gaps import (
    DRIVER_WEEK_KEYS,
    DRIVING_ORDER,
    compare_cities,
    gap_and_driver_counts,
    sequence_legs,
)
from deadhead.operators.lookups import with_miles
from deadhead.operators.replay import replay_gaps_per_run
from deadhead.operators.scope import ALL_WEEKS, Scope
from deadhead.operators.sequences import RunningAggregate
from deadhead.operators.versions import DELETE, apply_changes, get_latest_changes
from deadhead.sources.files import replace_table
from deadhead.sources.ledger import GapLedger
from deadhead.sources.stamps import bind_output_scope
from deadhead.sources.tables import Source, rename_leg_columns, resolve_tables
from deadhead.workspace import materialize, new_scratch_path

# Maps each proposed segment column to its source gap column.
_SEGMENT_COLUMN_MAP = {
    "after_leg": "leg_number",
    "before_leg": "next_leg_number",
    "order_number": "missing_order",
    "move_number": "next_move_number",
    "driver_name": "driver_name",
    "tractor": "next_tractor",
    "from_city": "end_city",
    "from_site": "end_location",
    "to_city": "next_start_city",
    "to_site": "next_start_location",
    "earliest_start": "end_time",
    "latest_end": "next_start_time",
    "miles": "miles",
}


def propose_empty_segments(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    scope: Scope = ALL_WEEKS,
) -> DataFrame:
    """Write a proposed empty segment that would close each reported gap."""
    output = output or new_scratch_path(spark, "empty-segments")
    audit = Audit.of(spark, source, scope)
    gaps = with_miles(audit.reported_gaps, audit.tables["lane_miles"])
    return replace_table(
        gaps.select(*_SEGMENT_COLUMN_MAP.values()).toDF(*_SEGMENT_COLUMN_MAP),
        f"{output}/proposals",
    )


def gap_ledger_merge(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    scope: Scope = ALL_WEEKS,
) -> DataFrame:
    """Upsert gaps into the ledger after applying staff edits, marking each as open, changed, closed or new.

    A new ledger is initialized with the gaps from all weeks of legheader, before the change feed is applied. Each run
    then updates the weeks in ``scope`` and leaves entries for other weeks unchanged.
    """
    output = output or new_scratch_path(spark, "gap-ledger")
    bind_output_scope(spark, output, scope)
    tables = resolve_tables(spark, source)
    ledger = GapLedger(spark, f"{output}/ledger")
    if ledger.is_new():
        ledger.open(Audit(tables, scope.over_all_weeks()).gaps)
    changes = tables["leg_changes"]
    updated_tables = tables.replacing(
        legheader=apply_changes(tables["legheader"], changes)
    )
    upserted_legs = rename_leg_columns(
        get_latest_changes(changes).filter(F.col("change_op") != DELETE)
    )
    out_of_scope_legs = (
        None if scope.weeks is None else upserted_legs.filter(~scope.in_weeks())
    )
    ledger.merge(Audit(updated_tables, scope).gaps, scope.weeks, out_of_scope_legs)
    return ledger.read()


def daily_report_replay(
    spark: SparkSession, source: Source, scope: Scope = ALL_WEEKS
) -> DataFrame:
    """Count gaps per branch for each past daily report, using the data as of its run date."""
    gaps = replay_gaps_per_run(resolve_tables(spark, source), scope)
    return gaps.groupBy("run_date", "week_start", "tractor_branch").agg(
        *gap_and_driver_counts()
    )


def gap_aging(
    spark: SparkSession, source: Source, scope: Scope = ALL_WEEKS
) -> DataFrame:
    """Count the daily reports each gap appeared in, and flag gaps still open in their week's last report."""
    gaps = replay_gaps_per_run(resolve_tables(spark, source), scope)
    gap_ages = gaps.groupBy("week_start", "leg_number").agg(
        F.min("run_date").alias("first_run"),
        F.max("run_date").alias("last_run"),
        F.count("*").alias("run_count"),
    )
    return gap_ages.withColumn(
        "left_open", F.col("last_run") == F.date_add("week_start", RUN_DAYS[-1])
    )


def reconcile_added_miles(
    spark: SparkSession, source: Source, scope: Scope = ALL_WEEKS
) -> DataFrame:
    """Reconcile each reported gap's miles with those added by staff edits, since a gap can close without adding any.

    A gap's *span* runs from its leg through its original next leg, in the driver's week after the edits. The
    ``outcome`` is the first that applies:

    * ``withdrawn``: one of the two legs is no longer in that week's sequence, or their order is reversed.
    * ``open``: the span still contains a gap.
    * ``leg_added``: there are now legs between the two.
    * ``leg_edited``: the two legs are now continuous.

    ``added_miles`` is the mileage of the intermediate legs plus the change in the next leg's mileage, or null if
    withdrawn. ``short_miles`` is the road distance minus ``added_miles``. Both are computed from running totals, which
    avoids enumerating the legs in each span.
    """
    audit_before = Audit.of(spark, source, scope)
    tables = audit_before.tables
    audit_after = Audit(
        tables.replacing(
            legheader=apply_changes(tables["legheader"], tables["leg_changes"])
        ),
        scope,
    )
    aggs = {
        "legs": RunningAggregate.count(F.lit(True)),
        "gaps": RunningAggregate.count(F.col("is_gap")),
        "miles": RunningAggregate.sum("own"),
    }
    legs = audit_after.legs.dropna(subset="driver_name").withColumn(
        "own", F.zeroifnull("leg_miles").cast("long")
    )
    legs = materialize(
        legs.select(*DRIVER_WEEK_KEYS, *DRIVING_ORDER, "start_city", "end_city", "own")
    )
    compared = (
        sequence_legs(legs)
        .with_next("start_city")
        .transform(partial(compare_cities, cities=tables["city"]))
    )
    running_totals = materialize(
        compared.with_earlier(**aggs).rows.select(
            *DRIVER_WEEK_KEYS, "leg_number", *aggs, "own"
        )
    )
    running_totals = running_totals.select(
        *DRIVER_WEEK_KEYS, "leg_number", F.struct(*aggs, "own")
    )

    gaps = with_miles(audit_before.reported_gaps, tables["lane_miles"])
    for leg_key, endpoint in (("leg_number", "first"), ("next_leg_number", "last")):
        gaps = gaps.join(
            running_totals.toDF(*DRIVER_WEEK_KEYS, leg_key, endpoint),
            [*DRIVER_WEEK_KEYS, leg_key],
            "left",
        )
    leg_offset, open_gaps, span_miles = (
        F.col("last")[metric] - F.col("first")[metric] for metric in aggs
    )
    outcome = (
        F.when(F.zeroifnull(leg_offset) <= 0, "withdrawn")
        .when(open_gaps > 0, "open")
        .when(leg_offset > 1, "leg_added")
        .otherwise("leg_edited")
    )
    added_miles = F.when(
        leg_offset > 0,
        span_miles
        - F.col("first.own")
        + F.col("last.own")
        - F.zeroifnull("next_leg_miles"),
    )
    return gaps.select(
        *(
            "week_start",
            "leg_number",
            "next_leg_number",
            "driver_name",
            "missing_order",
            "miles",
        ),
        outcome.alias("outcome"),
        added_miles.alias("added_miles"),
        (F.col("miles") - added_miles).alias("short_miles"),
    )
