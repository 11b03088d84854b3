"""Gap metrics by branch, lane, customer, dispatcher, driver and city."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from deadhead.functions.calendar import day_number
from deadhead.functions.numbers import total
from deadhead.operators.audit import Audit
from deadhead.operators.gaps import (
    DRIVER_WEEK_KEYS,
    DRIVING_ORDER,
    LANE_KEYS,
    NO_ORDER,
    rename_to_lane_keys,
    compare_cities,
    gap_and_driver_counts,
    is_reported,
    sequence_legs,
    with_missing_order,
)
from deadhead.operators.lookups import (
    with_fleet_manager,
    with_city_labels,
    with_miles,
    with_order,
)
from deadhead.operators.scope import ALL_WEEKS, Scope
from deadhead.operators.sequences import RunningAggregate
from deadhead.sources.tables import Source
from deadhead.workspace import materialize

# Scorecard levels, indexed by how many of the three grouping columns are rolled up.
_ROLLUP_LEVELS = ("manager", "branch", "week", "total")


def branch_scorecard(
    spark: SparkSession, source: Source, scope: Scope = ALL_WEEKS
) -> DataFrame:
    """Aggregate audited legs, gaps and unrecorded miles by week, branch and fleet manager, with subtotals."""
    audit = Audit.of(spark, source, scope)
    tables = audit.tables
    driver_keys = ("week_start", "tractor_branch", "driver_name")
    # Only gaps need the order and mileage joins, so pre-aggregate each driver's other legs into one row.
    gap_cols = {
        "next_leg_order": "next_leg_order",
        "missing_start": "end_city_state",
        "missing_end": "next_start_city_state",
    }
    legs = audit.compared.withColumns(
        {name: F.when(F.col("is_gap"), F.col(src)) for name, src in gap_cols.items()}
    )
    facts = with_missing_order(
        legs.groupBy(*driver_keys, *gap_cols).count(), audit.lookups["orderheader"]
    )
    facts = with_miles(facts, tables["lane_miles"])
    count = F.col("count")
    measures = {
        "leg_count": total(count),
        "gap_count": total(F.when(F.isnotnull("missing_start"), count)),
        "reported_count": total(F.when(is_reported(), count)),
        "gap_miles": total(count * F.col("miles")),
    }
    driver_totals = facts.groupBy(*driver_keys).agg(
        *(measure.alias(name) for name, measure in measures.items())
    )
    group_cols = ("week_start", "tractor_branch", "fleet_manager")
    level = F.get(F.lit(list(_ROLLUP_LEVELS)), F.bit_count(F.grouping_id()))
    scorecard = (
        with_fleet_manager(driver_totals, tables["manpowerprofile"])
        .rollup(*group_cols)
        .agg(level.alias("level"), *(F.sum(name).alias(name) for name in measures))
    )
    return scorecard.select("level", *group_cols, *measures, _gap_rate("leg_count"))


def branch_gap_trend(
    spark: SparkSession, source: Source, scope: Scope = ALL_WEEKS
) -> DataFrame:
    """Return weekly gap counts per branch, with the week-over-week change and rolling four-week gap rate."""
    legs = Audit.of(spark, source, scope).compared
    weekly_counts = legs.groupBy("tractor_branch", "week_start").agg(
        F.count("*").alias("leg_count"), F.count_if("is_gap").alias("gap_count")
    )
    # Use range frames in days: a week without legs has no row, so the previous row may not be the previous week.
    branch_window = Window.partitionBy("tractor_branch").orderBy(
        day_number("week_start")
    )
    previous_week = branch_window.rangeBetween(-7, -7)
    last_four_weeks = branch_window.rangeBetween(-21, 0)
    return weekly_counts.withColumns(
        {
            "gap_change": F.col("gap_count") - F.sum("gap_count").over(previous_week),
            "rate_4w": F.sum("gap_count").over(last_four_weeks)
            / F.sum("leg_count").over(last_four_weeks),
        }
    )


def top_gap_lanes(
    spark: SparkSession, source: Source, scope: Scope = ALL_WEEKS, top_n: int = 10
) -> DataFrame:
    """Return each branch's ``top_n`` lanes by gap count."""
    audit = Audit.of(spark, source, scope)
    lanes = (
        rename_to_lane_keys(audit.gaps)
        .groupBy("tractor_branch", *LANE_KEYS)
        .agg(*gap_and_driver_counts())
    )
    rank_window = Window.partitionBy("tractor_branch").orderBy(
        F.desc("gap_count"), *LANE_KEYS
    )
    top_lanes = lanes.withColumn("lane_rank", F.row_number().over(rank_window)).filter(
        F.col("lane_rank") <= top_n
    )
    total_miles = (F.col("gap_count") * F.col("miles")).alias("total_miles")
    return with_miles(top_lanes, audit.tables["lane_miles"], *LANE_KEYS).select(
        "tractor_branch",
        "lane_rank",
        *LANE_KEYS,
        "gap_count",
        "driver_count",
        total_miles
    )


def bill_to_gap_miles(
    spark: SparkSession, source: Source, scope: Scope = ALL_WEEKS
) -> DataFrame:
    """Aggregate reported gap miles by the bill-to customer of the next leg's order."""
    audit = Audit.of(spark, source, scope)
    gaps = with_miles(audit.gaps, audit.tables["lane_miles"])
    orders = gaps.groupBy("next_leg_order").agg(
        F.count("*").alias("gaps"), total("miles").alias("miles")
    )
    orders = with_order(orders, audit.lookups["orderheader"], "next_leg_order")
    customer_totals = materialize(
        orders.filter(F.col("order_number") != NO_ORDER)
        .groupBy("bill_to")
        .agg(
            F.sum("gaps").alias("gap_count"),
            F.count("*").alias("order_count"),
            F.sum("miles").alias("gap_miles"),
        )
    )
    total_miles = customer_totals.select(F.sum("gap_miles")).scalar()
    return customer_totals.withColumn(
        "miles_share", F.try_divide("gap_miles", total_miles)
    )


def editor_gap_rates(
    spark: SparkSession, source: Source, scope: Scope = ALL_WEEKS
) -> DataFrame:
    """Return how often each dispatch user closes a leg without recording the empty drive that precedes it."""
    compared_pairs = Audit.of(spark, source, scope).compared.dropna(subset="is_gap")
    editor_counts = compared_pairs.groupBy(
        F.col("next_update_user").alias("update_user")
    ).agg(F.count("*").alias("pair_count"), F.count_if("is_gap").alias("gap_count"))
    return editor_counts.select("*", _gap_rate("pair_count"))


def driver_gap_streaks(
    spark: SparkSession, source: Source, scope: Scope = ALL_WEEKS
) -> DataFrame:
    """Find each driver's streaks of two or more consecutive weeks with a gap."""
    weekly_counts = (
        Audit.of(spark, source, scope).gaps.groupBy(*DRIVER_WEEK_KEYS).count()
    )
    # Gaps and islands: within a streak the week and its rank increase together, so their difference is the streak key.
    rank = F.row_number().over(Window.partitionBy("driver_name").orderBy("week_start"))
    weekly_counts = weekly_counts.withColumn(
        "streak", F.date_sub("week_start", 7 * rank)
    )
    streaks = weekly_counts.groupBy("driver_name", "streak").agg(
        F.min("week_start").alias("first_week"),
        F.max("week_start").alias("last_week"),
        F.count("*").alias("week_count"),
        F.sum("count").alias("gap_count"),
    )
    return streaks.filter(F.col("week_count") > 1).drop("streak")


def driver_tours(
    spark: SparkSession, source: Source, scope: Scope = ALL_WEEKS
) -> DataFrame:
    """Sessionize each driver's weekly legs into continuous tours, starting a new tour after each gap."""
    audit = Audit.of(spark, source, scope)
    cities = audit.tables["city"]
    legs = (
        sequence_legs(audit.legs.dropna(subset="driver_name"))
        .with_next("start_city")
        .transform(lambda pairs: compare_cities(pairs, cities))
        .with_earlier(gaps_before=RunningAggregate.count(F.col("is_gap")))
        .rows
    )
    sort_key = F.struct(*DRIVING_ORDER)
    tours = legs.groupBy(
        *DRIVER_WEEK_KEYS, (F.col("gaps_before") + 1).alias("tour_no")
    ).agg(
        F.min_by("leg_number", sort_key).alias("first_leg"),
        F.max_by("leg_number", sort_key).alias("last_leg"),
        F.min_by("start_city", sort_key).alias("start_city"),
        F.max_by("end_city", sort_key).alias("end_city"),
        F.count("*").alias("leg_count"),
        total("leg_miles").alias("recorded_miles"),
    )
    endpoint_cols = ("first_leg", "last_leg", "start_city_state", "end_city_state")
    tours = with_city_labels(tours, cities, "start_city", "end_city")
    return tours.select(
        *DRIVER_WEEK_KEYS, "tour_no", *endpoint_cols, "leg_count", "recorded_miles"
    )


def city_gap_balance(
    spark: SparkSession, source: Source, scope: Scope = ALL_WEEKS
) -> DataFrame:
    """Count inbound and outbound gaps and recorded legs per city."""
    audit = Audit.of(spark, source, scope)
    legs = with_city_labels(audit.compared, audit.tables["city"], "start_city")
    endpoints = legs.select(
        F.col("start_city_state").alias("legs_out"),
        F.col("end_city_state").alias("legs_in"),
        F.when(F.col("is_gap"), F.col("end_city_state")).alias("gaps_out"),
        F.when(F.col("is_gap"), F.col("next_start_city_state")).alias("gaps_in"),
    )
    city_counts = (
        endpoints.unpivot([], None, "kind", "city_state")
        .dropna()
        .groupBy("city_state")
        .agg(
            *(
                F.count_if(F.col("kind") == kind).alias(kind)
                for kind in endpoints.columns
            )
        )
    )
    return city_counts.withColumn("net_gaps", F.col("gaps_in") - F.col("gaps_out"))


def _gap_rate(denominator_col: str) -> Column:
    return (F.col("gap_count") / F.col(denominator_col)).alias("gap_rate")
