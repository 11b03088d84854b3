"""Forecast next week's gap counts per branch and day."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from deadhead.functions.numbers import total
from deadhead.operators.audit import Audit
from deadhead.operators.scope import ALL_WEEKS, Scope
from deadhead.sources.tables import Source


def branch_gap_forecast(
    spark: SparkSession,
    source: Source,
    scope: Scope = ALL_WEEKS,
    first_day: date | None = None,
    decay: float = 0.8,
) -> DataFrame:
    """Return forecast and actual gap counts per branch for the seven days starting at ``first_day``.

    The forecast is the branch's weekly level times the weekday's share of fleet-wide gaps, because a
    single branch has too few gaps to estimate weekly seasonality. Both are exponentially weighted averages
    over the legs before ``first_day``, with each week weighted ``decay`` (below 1) times the following week.

    ``first_day`` defaults to the earliest week start in ``scope``, or today if it has no weeks. All earlier
    weeks are used as history.
    """
    first_day = F.to_date(F.lit(str(first_day or min(scope.weeks or [date.today()]))))
    days_ahead = F.datediff(F.to_date("start_time"), first_day)
    gaps = Audit.of(spark, source, scope.over_all_weeks()).gaps.select(
        "tractor_branch",
        F.pmod(days_ahead, F.lit(7)).alias("day"),
        days_ahead.between(0, 6).alias("is_forecast"),
        F.when(
            F.to_date("next_start_time") < first_day, F.floor((-1 - days_ahead) / 7)
        ).alias("age"),
    )
    gap_stats = gaps.groupBy("tractor_branch", "day").agg(
        F.count_if("is_forecast").alias("actual_gaps"),
        total(F.pow(F.lit(decay), "age")).alias("weighted"),
        F.max("age").alias("oldest"),
    )
    branches = F.explode(F.lit(sorted(set(scope.branches))).cast("array<string>"))
    calendar = spark.range(7).select(
        branches.alias("tractor_branch"), F.col("id").cast("int").alias("day")
    )
    branch_days = calendar.join(gap_stats, ["tractor_branch", "day"], "left").fillna(0)

    branch_window = Window.partitionBy("tractor_branch")
    weekday_window = Window.partitionBy("day")
    branch_days = branch_days.withColumns(
        {
            "fleet": F.sum("weighted").over(weekday_window),
            "oldest": F.max("oldest").over(branch_window),
        }
    )
    total_weight = (1 - F.pow(F.lit(decay), F.col("oldest") + 1)) / (1 - decay)
    weekly_level = F.sum("weighted").over(branch_window) / total_weight
    weekday_share = F.try_divide("fleet", F.sum("fleet").over(branch_window))
    return branch_days.select(
        "tractor_branch",
        F.date_add(first_day, "day").alias("start_day"),
        "actual_gaps",
        F.zeroifnull(weekly_level * weekday_share).alias("forecast_gaps"),
    )
