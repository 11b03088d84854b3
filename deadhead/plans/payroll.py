"""Jobs that calculate back pay for drivers' unrecorded drives."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from deadhead.functions.calendar import Day, is_in_dates
from deadhead.functions.numbers import is_finite, total
from deadhead.operators.audit import Audit
from deadhead.operators.lookups import with_fleet_manager
from deadhead.operators.scope import ALL_WEEKS, BRANCHES, Scope
from deadhead.operators.versions import apply_changes_for_weeks, latest
from deadhead.plans.triage import TOP_MPH, triaged_gaps
from deadhead.schemas import TABLES
from deadhead.sources.editions import Edition
from deadhead.sources.inventory import (
    END_OF_FEED,
    Inventory,
    drop_undated_week,
    find_stale_weeks,
)
from deadhead.sources.pay_ledger import PayLedger
from deadhead.sources.stamps import bind_output_scope
from deadhead.sources.tables import Source, resolve_tables
from deadhead.sources.weekly import collect_distinct_weeks
from deadhead.workspace import materialize, new_scratch_path

_STATEMENT_KEY = ["week_start", "driver_name"]
_GAP_COLUMNS = (
    "week_start",
    "leg_number",
    "driver_name",
    "missing_start",
    "missing_end",
    "miles",
)
_PAYMENT_COLUMNS = (*_GAP_COLUMNS, "miles_source", "rate_id", "rate_per_mile", "amount")
_HOLD_COLUMNS = (*_GAP_COLUMNS, "reason", "cause", "rate_id", "rate_per_mile")
_HOLD_REASONS = ("doubtful", "unmeasured", "unrated")
_PAY_INPUT_TABLES = (
    "legheader",
    "leg_changes",
    "tractorprofile",
    "city",
    "lane_miles",
    "pay_rates",
)


def driver_back_pay(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    scope: Scope = ALL_WEEKS,
    top_mph: float = TOP_MPH,
) -> DataFrame:
    """Run payroll: pay each genuine unrecorded drive at the driver's rate in effect at the time and hold the rest.

    Causes and miles match `gap_triage`. A gap is held as ``doubtful`` if it has another explanation, otherwise as
    ``unmeasured`` or ``unrated`` if its miles or rate are null, negative or non-finite. ``payments`` has one row per
    paid gap, ``holds`` one row per held gap, and ``statements``, which is returned, has the unrounded totals per
    week and driver. All three tables are committed atomically as one `Edition`, so they are always consistent.

    A run overwrites the weeks in ``scope``. If a leg has moved into those weeks but still has a row in another week,
    only that stale row is removed from the other week. This prevents double payment without repricing anything else.
    """
    output = output or new_scratch_path(spark, "back-pay")
    bind_output_scope(spark, output, scope)
    tables = resolve_tables(spark, source)
    edition = Edition.open(spark, output)
    weeks = scope.weeks
    priced_gaps = price_gaps(Audit(tables, scope), top_mph)
    statements = with_fleet_manager(
        _aggregate_statement_totals(priced_gaps), tables["manpowerprofile"]
    )
    if edition.number and weeks is not None:
        existing = edition.read("payments").unionByName(
            edition.read("holds"), allowMissingColumns=True
        )
        out_of_scope = existing.filter(~is_in_dates("week_start", weeks)).select(
            "week_start", "leg_number"
        )
        moved = materialize(
            out_of_scope.join(
                tables.legs.filter(scope.in_weeks()), "leg_number", "semi"
            )
        )
        if affected_weeks := collect_distinct_weeks(moved):
            retained = existing.filter(is_in_dates("week_start", affected_weeks)).join(
                moved, moved.columns, "anti"
            )
            managers = edition.read("statements", affected_weeks).select(
                *_STATEMENT_KEY, "fleet_manager"
            )
            statements = statements.unionByName(
                _aggregate_statement_totals(retained).join(managers, _STATEMENT_KEY)
            )
            priced_gaps = priced_gaps.unionByName(retained)
            weeks = [*weeks, *affected_weeks]
    with edition.revise() as draft:
        draft.write_weeks(
            "payments",
            priced_gaps.filter(F.isnull("reason")).select(*_PAYMENT_COLUMNS),
            weeks,
        )
        draft.write_weeks(
            "holds",
            priced_gaps.filter(F.isnotnull("reason")).select(*_HOLD_COLUMNS),
            weeks,
        )
        draft.write_weeks(
            "statements",
            statements.select(*_STATEMENT_KEY, "fleet_manager", *_sums()),
            weeks,
        )
    return draft.edition.read("statements")


def back_pay_adjustments(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    branches: Sequence[str] = BRANCHES,
    top_mph: float = TOP_MPH,
) -> DataFrame:
    """Reconcile back pay after staff edits by appending ledger adjustments, leaving existing entries unchanged.

    A new `PayLedger` is initialized with the `driver_back_pay` payments for the legheader snapshot. Each run then
    applies the change feed, reprices only the weeks whose input changed, and records each difference as ``new``,
    ``reversed`` or ``repriced``. Returns each payment's net adjustment relative to its opening entry.
    """
    output = output or new_scratch_path(spark, "pay-ledger")
    bind_output_scope(spark, output, Scope(branches=branches))
    tracked_columns = {name: TABLES[name].names for name in _PAY_INPUT_TABLES}
    inventory = Inventory.take(
        resolve_tables(spark, source), f"{output}/inventory", tracked_columns
    )

    def get_fingerprints(until: Day | None) -> dict[str, str]:
        return {
            week: f"{fingerprint} at {top_mph} mph"
            for week, fingerprint in inventory.stamps(until).items()
        }

    def get_payments(audit: Audit) -> DataFrame:
        return price_gaps(audit, top_mph).filter(F.isnull("reason"))

    ledger = PayLedger(Edition.open(spark, output))
    if ledger.is_new():
        ledger = ledger.opened(
            get_payments(Audit(inventory.tables, Scope(branches=branches))),
            get_fingerprints(until=None),
        )
    fingerprints = get_fingerprints(until=END_OF_FEED)
    if weeks := drop_undated_week(find_stale_weeks(ledger.stamps, fingerprints)):
        tables = inventory.tables_for(weeks, until=END_OF_FEED)
        legs = materialize(
            apply_changes_for_weeks(tables["legheader"], tables["leg_changes"], weeks)
        )
        updated_tables = tables.replacing(legheader=legs)
        ledger = ledger.settled(
            get_payments(Audit(updated_tables, Scope(weeks, branches))),
            weeks,
            fingerprints,
        )
    return ledger.adjustments()


def price_gaps(audit: Audit, top_mph: float) -> DataFrame:
    """Return all gaps, materialized, each with its rate and either an ``amount`` or a hold ``reason``."""
    checks = (
        F.col("cause") != "unpaid_drive",
        ~_is_finite_non_negative("miles"),
        ~_is_finite_non_negative("rate_per_mile"),
    )
    hold_reason = F.coalesce(*map(F.when, checks, _HOLD_REASONS))
    amount = F.when(F.isnull(hold_reason), F.col("miles") * F.col("rate_per_mile"))
    gaps = with_rate(
        materialize(triaged_gaps(audit, top_mph)), audit.tables["pay_rates"]
    ).drop("next_start_time")
    return materialize(gaps.withColumns({"reason": hold_reason, "amount": amount}))


def with_rate(gaps: DataFrame, rates: DataFrame) -> DataFrame:
    """Add ``rate_id`` and ``rate_per_mile`` from the driver's most recently entered rate valid at ``next_start_time``.

    Rate periods are first joined to the days on which a driver has gaps, so each gap joins only to that day's rates,
    however many periods a shared driver ID has. To handle skew, a day's gaps are salted across all shuffle partitions.
    Its rates are replicated only to the salt values in use, so at most once per gap. ``gaps`` should be materialized.
    """

    def overlaps(start: Column, is_effective: Column) -> Column:
        return (F.isnull("valid_from") | is_effective) & (
            F.isnull("valid_to") | (F.col("valid_to") > start)
        )

    next_start = F.col("next_start_time")
    day_key = ["driver_name", "day"]
    salt = F.pmod(
        F.xxhash64("leg_number"),
        int(gaps.sparkSession.conf.get("spark.sql.shuffle.partitions")),
    )
    salted = gaps.select(
        "leg_number",
        "driver_name",
        next_start,
        F.to_date(next_start).alias("day"),
        salt.alias("salt"),
    )
    salts = (
        salted.select(*day_key, "salt")
        .distinct()
        .groupBy(*day_key)
        .agg(F.collect_list("salt").alias("salts"))
    )
    day_rates = salts.join(rates, F.col("driver_name") == F.col("mpp_id"))
    day_rates = day_rates.filter(
        overlaps(
            F.col("day").cast("timestamp_ntz"), F.to_date("valid_from") <= F.col("day")
        )
    )
    replicated = day_rates.withColumn("salt", F.explode("salts")).drop("salts")
    matched = salted.join(replicated, [*day_key, "salt"]).filter(
        overlaps(next_start, F.col("valid_from") <= next_start)
    )
    latest_rates = latest(
        matched.select("leg_number", "rate_id", "rate_per_mile"),
        ["leg_number"],
        "rate_id",
    )
    return gaps.join(latest_rates, "leg_number", "left")


def _is_finite_non_negative(column: str) -> Column:
    return (is_finite(column) & (F.col(column) >= 0)).eqNullSafe(True)


def _aggregate_statement_totals(priced_gaps: DataFrame) -> DataFrame:
    return priced_gaps.groupBy(*_STATEMENT_KEY).agg(
        *(expr.alias(name) for name, expr in _sums().items())
    )


def _sums() -> dict[str, Column]:
    is_paid = F.isnull("reason")
    return {
        "gap_count": F.count("*"),
        **{
            f"{reason}_gaps": F.count_if(F.col("reason") == reason)
            for reason in _HOLD_REASONS
        },
        "paid_gaps": F.count_if(is_paid),
        "paid_miles": total(F.when(is_paid, F.col("miles"))),
        "back_pay": total("amount"),
    }
