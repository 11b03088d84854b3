"""Historical legs and reports, partitioned by week so that each week can be read or rebuilt independently.

Each job keeps an `Inventory` of its input and commits each week's fingerprint together with its results. A rerun
therefore reads only new files and the weeks they may affect, and reads no legs if nothing has changed.
"""

from dataclasses import replace
from datetime import date
from itertools import batched

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from deadhead.functions.calendar import (
    NULL_WEEK_PARTITION,
    is_in_dates,
    midnight,
    week_of,
)
from deadhead.functions.numbers import total
from deadhead.operators.audit import Audit
from deadhead.operators.layout import DETAIL_COLUMNS, GAP_COLUMNS, SUMMARY_COLUMNS
from deadhead.operators.scope import ALL_WEEKS, COMPLETED, Scope
from deadhead.operators.versions import apply_changes_for_weeks
from deadhead.plans.delivery import DATABASE_TABLES, Report
from deadhead.schemas import LEG_COLUMNS, TABLES
from deadhead.sources.editions import Edition
from deadhead.sources.files import check_no_path_overlap
from deadhead.sources.inventory import Inventory, drop_undated_week, find_stale_weeks
from deadhead.sources.landing import (
    LEGS,
    compute_bucket_count,
    read_landed_legs,
    write_landed,
)
from deadhead.sources.tables import DispatchTables, Source, resolve_tables
from deadhead.workspace import new_scratch_path, scratch_tables

_REPORT_INPUT = {name: TABLES[name].names for name in (*DATABASE_TABLES, "lane_miles")}
# The input columns that determine reported gaps. Changes to other columns don't affect a week's fingerprint.
_GAP_INPUT = {
    **{
        name: DATABASE_TABLES[name]
        for name in ("legheader", "orderheader", "tractorprofile", "city")
    },
    "leg_changes": ("change_id", "change_op", *DATABASE_TABLES["legheader"]),
}
_STORED_GAP = ("week_start", "leg_number", "driver_name", *GAP_COLUMNS)


class ReconciliationError(RuntimeError):
    """Raised when the row count of a stored copy doesn't match its source."""


def land_legs_by_week(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    buckets: int | None = None,
) -> DataFrame:
    """Copy legheader into weekly partitions, validate the row count, and return totals per week.

    The copy, ``<output>/legheader.parquet``, is a drop-in replacement for legheader. A daily run then reads only one
    week's files, with legs already bucketed by driver. A rerun writes only the weeks that have changed, and readers
    see the previous snapshot until the new one passes validation. ``buckets`` is the number of files per week; by
    default it is chosen on the first run, and changing it rewrites all weeks.
    """
    snapshot = _land_legs(
        resolve_tables(spark, source),
        output or new_scratch_path(spark, "landed-legs"),
        buckets,
    )
    return (
        snapshot.read(LEGS)
        .groupBy("week_start")
        .agg(
            F.count("*").alias("leg_count"),
            F.count_if(F.col("lgh_outstatus") == COMPLETED).alias("completed_count"),
            total("lgh_miles").alias("total_miles"),
            F.min("lgh_startdate").alias("first_start"),
            F.max("lgh_startdate").alias("last_start"),
        )
    )


def gaps_of_landed_legs(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    scope: Scope = ALL_WEEKS,
) -> DataFrame:
    """Refresh the landed copy in ``output`` and compute reported gaps from it without shuffling legs."""
    tables = resolve_tables(spark, source)
    snapshot = _land_legs(
        tables, output or new_scratch_path(spark, "landed-legs"), buckets=None
    )
    gaps = Audit(
        tables.replacing(legheader=read_landed_legs(snapshot)), scope
    ).reported_gaps
    return gaps.select(*_STORED_GAP, "next_leg_number")


def report_backfill(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    scope: Scope = ALL_WEEKS,
    weeks_per_pass: int = 26,
) -> DataFrame:
    """Backfill the summary and detail tables for every week, and return the stored summaries.

    A week is recomputed if ``scope`` lists it, or if its legs, the scope filters, or lookup rows near those it uses
    have changed. It is rewritten only if the resulting rows differ. Each batch commits both tables atomically, so a
    restart loses at most one batch.
    """
    output = output or new_scratch_path(spark, "report-backfill")
    inventory = Inventory.take(
        resolve_tables(spark, source), f"{output}/inventory", _REPORT_INPUT
    )
    snapshot = Edition.open(spark, output)
    fingerprints = {
        week: f"{fp} {scope.describe_tests()}"
        for week, fp in inventory.stamps().items()
    }
    pending_weeks = (
        drop_undated_week(
            find_stale_weeks(_get_stored_fingerprints(snapshot), fingerprints)
        )
        if scope.weeks is None
        else list(map(str, scope.weeks))
    )
    for weeks in (
        batched(pending_weeks, weeks_per_pass)
        if pending_weeks or snapshot.number
        else [()]
    ):
        report = Report.of(
            Audit(inventory.tables_for(weeks), replace(scope, weeks=weeks))
        )
        other_fingerprints = {
            week: fp
            for week, fp in _get_stored_fingerprints(snapshot).items()
            if week not in weeks
        }
        with snapshot.revise() as txn:
            txn.update_weeks(
                "detail", report.detail.select("week_start", *DETAIL_COLUMNS), weeks
            )
            txn.update_weeks(
                "summary",
                report.summary.select("week_start", "leg_number", *SUMMARY_COLUMNS),
                weeks,
            )
            txn.note(
                stamps=other_fingerprints
                | {week: fingerprints[week] for week in weeks if week in fingerprints}
            )
        snapshot = txn.edition
    return snapshot.read("summary")


def refresh_changed_weeks(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    until: date | None = None,
) -> DataFrame:
    """Incrementally refresh the reported gaps table with changes made before ``until`` (default: today).

    A new table is first loaded from legheader. Later runs recompute only the previous and current weeks of changed
    legs and of legs with nearby leg numbers, and rewrite only the weeks whose gaps differ. The change feed checkpoint
    is committed with the data, so a run can be interrupted at any point and changes may arrive arbitrarily late.
    """
    output = output or new_scratch_path(spark, "weekly-gaps")
    inventory = Inventory.take(
        resolve_tables(spark, source), f"{output}/inventory", _GAP_INPUT
    )
    snapshot = Edition.open(spark, output)
    if not snapshot.number:
        snapshot = _refresh_stored_gaps(snapshot, inventory, until=None)
    return _refresh_stored_gaps(snapshot, inventory, until or date.today()).read("gaps")


def _refresh_stored_gaps(
    snapshot: Edition, inventory: Inventory, until: date | None
) -> Edition:
    checkpoint = {"inventory": inventory.version, "until": until and until.isoformat()}
    if snapshot.notes.get("position") == checkpoint:
        return snapshot
    fingerprints = inventory.stamps(until)
    weeks = drop_undated_week(
        find_stale_weeks(_get_stored_fingerprints(snapshot), fingerprints)
    )
    with snapshot.revise() as txn, scratch_tables() as materialize_temp:
        if weeks or not snapshot.number:
            tables = inventory.tables_for(weeks, until)
            if until:
                changes = tables["leg_changes"].filter(
                    F.col("changed_at") < midnight(until)
                )
                legs = apply_changes_for_weeks(
                    tables["legheader"], changes, weeks
                ).select(*_GAP_INPUT["legheader"])
                tables = tables.replacing(
                    legheader=materialize_temp(legs).to(TABLES["legheader"])
                )
            txn.update_weeks(
                "gaps",
                Audit(tables, Scope(weeks)).reported_gaps.select(*_STORED_GAP),
                weeks,
            )
        txn.note(stamps=fingerprints, position=checkpoint)
    return txn.edition


def _land_legs(tables: DispatchTables, output: str, buckets: int | None) -> Edition:
    source_df = tables["legheader"]
    path = f"{output}/legheader.parquet"
    check_no_path_overlap(source_df, path)
    inventory = Inventory.take(
        tables, f"{output}/inventory", {"legheader": LEG_COLUMNS}
    )
    snapshot = Edition.open(source_df.sparkSession, path)
    buckets = (
        buckets or snapshot.notes.get("buckets") or compute_bucket_count(tables.legs)
    )
    fingerprints = {
        week: f"{fp} in {buckets} buckets" for week, fp in inventory.stamps().items()
    }
    weeks = find_stale_weeks(_get_stored_fingerprints(snapshot), fingerprints)
    if snapshot.number and not weeks:
        return snapshot
    legs = inventory.tables_for(weeks)["legheader"].withColumn(
        "week_start", week_of("lgh_startdate")
    )
    legs = legs.filter(
        is_in_dates("week_start", drop_undated_week(weeks))
        | (F.isnull("week_start") & F.lit(NULL_WEEK_PARTITION in weeks))
    )
    with snapshot.revise() as txn:
        write_landed(txn, legs, weeks, buckets)
        source_count = source_df.count()
        stored_count = txn.edition.read(LEGS).count()
        if stored_count != source_count:
            raise ReconciliationError(
                f"legheader has {source_count} rows, but {stored_count} were stored"
            )
        txn.note(stamps=fingerprints)
    return txn.edition


def _get_stored_fingerprints(snapshot: Edition) -> dict[str, str]:
    return snapshot.notes.get("stamps", {})
