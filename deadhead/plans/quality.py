"""Faults in the dispatch tables that hide gaps or invent them."""

from functools import reduce
from operator import and_

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from deadhead.functions.calendar import nullify_end_sentinel
from deadhead.functions.numbers import total
from deadhead.functions.text import loosely
from deadhead.operators.audit import Audit
from deadhead.operators.gaps import DRIVING_ORDER, DUPLICATE_LEG_KEYS, sequence_legs
from deadhead.operators.joins import join_null_safe, aggregate_per_key
from deadhead.operators.lookups import (
    NO_ORDER,
    with_branch,
    with_city_labels,
    with_order,
)
from deadhead.operators.scope import ALL_WEEKS, Scope, filter_completed_legs
from deadhead.operators.sequences import RunningAggregate
from deadhead.schemas import KEYS, TABLES, TEXT
from deadhead.sources.files import replace_table
from deadhead.sources.tables import DispatchTables, Source, resolve_tables
from deadhead.workspace import materialize, new_scratch_path


class KeyCheckError(ValueError):
    """Raised when a table has a null or duplicate key."""


def lookup_key_check(
    spark: SparkSession, source: Source, strict: bool = False
) -> DataFrame:
    """Count null and duplicate keys per table, since a duplicate key fans out a leg and creates a false gap.

    ``loose_repeated_keys`` counts duplicates as a case-insensitive database would; it doesn't fail the check.
    With ``strict``, a failed check raises `KeyCheckError`.
    """
    tables = resolve_tables(spark, source)
    checks = reduce(DataFrame.unionByName, (_check_keys(tables, name) for name in KEYS))
    if strict:
        checks = materialize(checks)
        if failed_tables := sorted(
            check.table_name for check in checks.filter(~F.col("passed")).collect()
        ):
            raise KeyCheckError(f"Null or repeated keys in {', '.join(failed_tables)}")
    return checks


def _check_keys(tables: DispatchTables, table_name: str) -> DataFrame:
    keys, row_count = KEYS[table_name], F.col("rows")
    keys_not_null = reduce(and_, (F.col(key).isNotNull() for key in keys))
    counts = tables[table_name].groupBy(*keys).agg(F.count("*").alias("rows"))
    counts = counts.withColumn("repeated", (row_count > 1).cast("int"))
    if TABLES[table_name][keys[0]].dataType == TEXT:
        counts = counts.groupBy(*(loosely(key).alias(key) for key in keys)).agg(
            F.sum(row_count).alias("rows"), F.sum("repeated").alias("repeated")
        )
    check = counts.select(
        F.lit(table_name).alias("table_name"),
        total(row_count).alias("row_count"),
        total(F.when(~keys_not_null, row_count)).alias("null_keys"),
        total(F.when(keys_not_null, F.col("repeated"))).alias("repeated_keys"),
        F.count_if(keys_not_null & (row_count > 1)).alias("loose_repeated_keys"),
    )
    return check.withColumn(
        "passed", (F.col("null_keys") == 0) & (F.col("repeated_keys") == 0)
    )


def unmatched_lookup_keys(spark: SparkSession, source: Source) -> DataFrame:
    """Find order, tractor, driver and city keys that are referenced by legs but missing from the lookup tables.

    Legs are pre-aggregated by key before joining, so a hot key with millions of legs becomes a single row.
    """
    tables = resolve_tables(spark, source)
    legs = tables.legs.withColumns(
        {"leg_count": F.lit(1), "first_leg": F.col("leg_number")}
    )
    orders = _sum_leg_counts(legs, "leg_order")
    order_cities = with_order(orders, tables["orderheader"])

    def find_unmatched_keys(
        df: DataFrame, table_name: str, **lookups: str
    ) -> DataFrame:
        keys_df = df.select(
            "leg_count",
            "first_leg",
            *(F.col(column).alias(name) for name, column in lookups.items()),
        )
        counts = _sum_leg_counts(
            keys_df.unpivot(["leg_count", "first_leg"], None, "lookup", "key"),
            "lookup",
            "key",
        )
        unmatched = counts.join(
            tables[table_name].select(*KEYS[table_name]).toDF("key"), "key", "anti"
        )
        return unmatched.select(
            "lookup",
            F.col("key").cast(TEXT).alias("key_value"),
            "leg_count",
            "first_leg",
        )

    findings = (
        find_unmatched_keys(orders, "orderheader", order="leg_order"),
        find_unmatched_keys(legs, "tractorprofile", tractor="tractor"),
        find_unmatched_keys(legs, "manpowerprofile", driver="driver_name"),
        find_unmatched_keys(legs, "city", start_city="start_city", end_city="end_city"),
        find_unmatched_keys(
            order_cities, "city", origin_city="shipper_city", dest_city="delivery_city"
        ),
    )
    return reduce(DataFrame.unionByName, findings)


def _sum_leg_counts(df: DataFrame, *keys: str) -> DataFrame:
    non_null = df.dropna(subset=keys)
    return non_null.groupBy(*keys).agg(
        F.sum("leg_count").alias("leg_count"), F.min("first_leg").alias("first_leg")
    )


def validate_legs(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Write the rule violations that hide a completed leg from the audit or make its ordering ambiguous."""
    output = output or new_scratch_path(spark, "leg-findings")
    tables = resolve_tables(spark, source)
    legs = filter_completed_legs(tables.legs)
    keys = ["driver_name", "start_time"]
    ties = aggregate_per_key(
        legs.dropna(subset=keys), keys, (F.count("*") > 1).alias("is_tied")
    ).filter("is_tied")
    legs = with_branch(legs.join(ties, keys, "left"), tables["tractorprofile"])
    legs = with_city_labels(legs, tables["city"], "start_city", "end_city")
    rules = {
        "no_driver": F.isnull("driver_name"),
        "no_start_time": F.isnull("start_time"),
        "no_branch": F.isnull("tractor_branch"),
        "no_start_label": F.isnull("start_city_state"),
        "no_end_label": F.isnull("end_city_state"),
        "ends_before_start": F.col("end_time") < F.col("start_time"),
        "tied_start": F.col("is_tied"),
    }
    violated_rule = F.explode(
        F.array(*(F.when(is_violated, rule) for rule, is_violated in rules.items()))
    )
    findings = legs.select(
        "leg_number", violated_rule.alias("rule"), "driver_name", "update_user"
    )
    return replace_table(findings.dropna(subset="rule"), f"{output}/findings")


def overlapping_legs(
    spark: SparkSession, source: Source, scope: Scope = ALL_WEEKS
) -> DataFrame:
    """Find legs that overlap the driver's earlier legs, each with the blocking leg that ends last.

    ``scope`` selects the weeks to report; the earlier legs may have started in any week.
    """
    legs = Audit.of(spark, source, scope.over_all_weeks()).legs.dropna(
        subset="driver_name"
    )
    leg_end = F.struct(
        nullify_end_sentinel("end_time").alias("busy_until"),
        F.col("leg_number").alias("blocking_leg"),
    )
    legs = (
        sequence_legs(legs, ["driver_name"])
        .with_earlier(longest=RunningAggregate.max(leg_end))
        .rows
    )
    overlapping = legs.filter(
        scope.in_weeks() & (F.col("start_time") < F.col("longest.busy_until"))
    )
    return overlapping.select("leg_number", "driver_name", "start_time", "longest.*")


def duplicate_legs(spark: SparkSession, source: Source) -> DataFrame:
    """Find legs duplicated under another leg number. Each sorts after its original, creating a false gap."""
    legs = filter_completed_legs(
        resolve_tables(spark, source).legs, having=["driver_name", "start_time"]
    )
    groups = aggregate_per_key(
        legs,
        DUPLICATE_LEG_KEYS,
        F.min("leg_number").alias("kept_leg"),
        F.count("*").alias("copies"),
    )
    matched = join_null_safe(
        legs, groups.filter(F.col("copies") > 1), DUPLICATE_LEG_KEYS
    )
    duplicates = matched.filter(F.col("leg_number") != F.col("kept_leg"))
    return duplicates.select(
        "leg_number", "kept_leg", "driver_name", "start_time", "copies"
    )


def order_destination_check(spark: SparkSession, source: Source) -> DataFrame:
    """Find orders whose last completed leg does not end at the destination, which suggests a missing leg."""
    tables = resolve_tables(spark, source)
    legs = filter_completed_legs(tables.legs, having=["start_time"]).filter(
        F.col("leg_order") != NO_ORDER
    )
    orders = legs.groupBy("leg_order").agg(
        F.count("*").alias("leg_count"),
        F.max(F.struct(*DRIVING_ORDER, "end_city")).alias("last"),
    )
    orders = orders.withColumns(
        {"last_leg": F.col("last.leg_number"), "end_city": F.col("last.end_city")}
    )
    orders = with_city_labels(
        with_order(orders, tables["orderheader"]),
        tables["city"],
        "end_city",
        "delivery_city",
    )
    return orders.filter(
        F.col("end_city_state") != F.col("delivery_city_state")
    ).select(
        "order_number",
        "bill_to",
        "leg_count",
        "last_leg",
        "end_city_state",
        "delivery_city_state",
    )
