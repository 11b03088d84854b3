"""Reproducible runs of the jobs that default to the current date, for the sample data ending in March 2024.

Each function runs the job of the same name with a fixed date. Used by demos and the SQL parity checks.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from deadhead.models import forecast, risk
from deadhead.operators.scope import Scope
from deadhead.plans import delivery, history, report, steps
from deadhead.sources.tables import Source

MID_JANUARY = date(2024, 1, 17)
TRACED_DRIVERS = ("D0000001", "D0000002", "D0000003", "D0000004", "POOL")


def scope_legs(spark: SparkSession, source: Source) -> DataFrame:
    return report.scope_legs(spark, source, MID_JANUARY)


def enrich_legs(spark: SparkSession, source: Source) -> DataFrame:
    return report.enrich_legs(spark, source, Scope.of_run(MID_JANUARY))


def flag_gaps(spark: SparkSession, source: Source) -> DataFrame:
    return report.flag_gaps(spark, source, Scope.of_run(MID_JANUARY))


def gap_detail(spark: SparkSession, source: Source) -> DataFrame:
    return report.gap_detail(spark, source, Scope.of_run(MID_JANUARY))


def gap_detail_sorted(spark: SparkSession, source: Source) -> DataFrame:
    return report.gap_detail_sorted(spark, source, Scope.of_run(MID_JANUARY))


def gap_summary(spark: SparkSession, source: Source) -> DataFrame:
    return report.gap_summary(spark, source, Scope.of_run(MID_JANUARY))


def gap_miles(spark: SparkSession, source: Source) -> DataFrame:
    return report.gap_miles(spark, source, Scope.of_run(MID_JANUARY))


def gap_count(spark: SparkSession, source: Source) -> DataFrame:
    return report.gap_count(spark, source, Scope.of_run(MID_JANUARY))


def flagged_orders(spark: SparkSession, source: Source) -> DataFrame:
    return report.flagged_orders(spark, source, Scope.of_run(MID_JANUARY))


def gaps_ignoring_case(spark: SparkSession, source: Source) -> DataFrame:
    return report.gaps_ignoring_case(spark, source, Scope.of_run(MID_JANUARY))


def driver_gap_trace(spark: SparkSession, source: Source) -> DataFrame:
    return report.driver_gap_trace(
        spark, source, TRACED_DRIVERS, Scope.of_run(MID_JANUARY)
    )


def filter_week(spark: SparkSession, source: Source) -> DataFrame:
    return steps.filter_week(spark, source, Scope.of_run(MID_JANUARY))


def filter_driver(spark: SparkSession, source: Source) -> DataFrame:
    return steps.filter_driver(spark, source, TRACED_DRIVERS)


def daily_report(spark: SparkSession, source: Source) -> DataFrame:
    return delivery.daily_report(spark, source, as_of=MID_JANUARY)


def report_sink(spark: SparkSession, source: Source) -> DataFrame:
    return delivery.report_sink(spark, source, scope=Scope.of_run(MID_JANUARY))


def operations_report(spark: SparkSession, source: Source) -> DataFrame:
    return delivery.operations_report(spark, source, as_of=date(2024, 2, 12))


def report_csv_export(spark: SparkSession, source: Source) -> DataFrame:
    return delivery.report_csv_export(
        spark, source, scope=Scope.of_run(date(2024, 3, 13))
    )


def manager_worklists(spark: SparkSession, source: Source) -> DataFrame:
    return delivery.manager_worklists(
        spark, source, scope=Scope.of_run(date(2024, 2, 29))
    )


def report_from_extract(spark: SparkSession, source: Source) -> DataFrame:
    return delivery.report_from_extract(
        spark, source, scope=Scope.of_run(date(2024, 3, 26))
    )


def report_from_database(spark: SparkSession, source: Source) -> DataFrame:
    return delivery.report_from_database(spark, source, Scope.of_run(date(2024, 1, 9)))


def refresh_changed_weeks(spark: SparkSession, source: Source) -> DataFrame:
    return history.refresh_changed_weeks(spark, source, until=date(2024, 1, 24))


def branch_gap_forecast(spark: SparkSession, source: Source) -> DataFrame:
    return forecast.branch_gap_forecast(spark, source, first_day=date(2024, 3, 10))


def gap_risk_model(spark: SparkSession, source: Source) -> DataFrame:
    return risk.gap_risk_model(spark, source, train_before=date(2024, 2, 18))
