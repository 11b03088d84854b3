"""Helpers for weeks and wall-clock timestamps.

Weeks run from Sunday to Saturday. Spark's ``date_format``, ``date_trunc`` and ``timestamp_diff`` convert
through the session time zone, which shifts timestamps that fall in a daylight saving gap. The functions here
avoid all three.
"""

from collections.abc import Iterable
from datetime import date, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

# A date or ISO date string. Dates from the data are passed as strings, since outliers may be outside Python's range.
Day = date | str

# Weekdays are numbered from Sunday = 1. A week is reported from its Wednesday through the next Tuesday.
WEDNESDAY = 4
RUN_DAYS = range(WEDNESDAY - 1, WEDNESDAY + 6)

# The dispatch database counts days from EPOCH_DATE and stores one of two sentinel dates for unknown timestamps.
EPOCH_DATE = date(1900, 1, 1)
NO_START_DATE = date(1950, 1, 1)
NO_END_DATE = date(2049, 12, 31)

# Spark's partition value for null, used as the week of legs with no start time.
NULL_WEEK_PARTITION = "__HIVE_DEFAULT_PARTITION__"


def midnight(day: Day) -> Column:
    """Return the start of ``day`` as a ``timestamp_ntz`` literal."""
    return F.lit(str(day)).cast("timestamp_ntz")


def is_in_dates(column: str, days: Iterable[Day]) -> Column:
    """Check whether ``column`` is in ``days``, in a form that allows partition pruning and row group skipping."""
    return F.col(column).isin([F.to_date(F.lit(str(day))) for day in days])


def week_of(timestamp: Column | str) -> Column:
    """Return the Sunday on or before the date of ``timestamp``."""
    day = F.to_date(timestamp)
    return F.date_sub(day, F.dayofweek(day) - 1)


def week_partition_value(week_start: str) -> Column:
    """Return the string partition value for a week."""
    return F.coalesce(F.col(week_start).cast("string"), F.lit(NULL_WEEK_PARTITION))


def week_reported(as_of: Column | str) -> Column:
    """Return the Sunday that starts the reporting week for a run on ``as_of``."""
    return week_of(F.date_sub(as_of, RUN_DAYS[0]))


def reporting_week_for_date(as_of: date) -> date:
    """Compute `week_reported` for a Python date: the current week from Wednesday on, otherwise the previous week."""
    day = as_of - timedelta(days=RUN_DAYS[0])
    return day - timedelta(days=day.isoweekday() % 7)


def day_number(timestamp: Column | str) -> Column:
    """Return the number of days since `EPOCH_DATE`."""
    return F.datediff(F.to_date(timestamp), F.lit(EPOCH_DATE))


def day_from_number(epoch_day: Column | str) -> Column:
    """Convert days since `EPOCH_DATE` to a date. Inverse of `day_number`."""
    return F.date_add(F.lit(EPOCH_DATE), epoch_day)


def truncate_to_hour(timestamp: Column | str) -> Column:
    """Truncate ``timestamp`` to the hour."""
    return F.to_date(timestamp).cast("timestamp_ntz") + F.make_dt_interval(
        hours=F.hour(timestamp)
    )


def hours_between(start: Column, end: Column) -> Column:
    """Return the wall-clock hours from ``start`` to ``end``, unrounded and possibly negative."""
    return (end - start).cast("decimal(24, 6)").cast("double") / 3600


def nullify_end_sentinel(column: str) -> Column:
    """Replace end timestamps on or after the `NO_END_DATE` sentinel with null."""
    return F.when(F.col(column) < midnight(NO_END_DATE), F.col(column))


def nullify_time_sentinels(column: str) -> Column:
    """Replace timestamps on or before `NO_START_DATE`, or on or after `NO_END_DATE`, with null."""
    return F.when(
        F.col(column) >= midnight(NO_START_DATE + timedelta(days=1)),
        nullify_end_sentinel(column),
    )


def day_key(column: str) -> Column:
    """Format a timestamp's date as a sortable ``yyyy.MM.dd`` string."""
    return _format_time(column, "{year} || '.' || {month} || '.' || {day}")


def format_report_time(column: str) -> Column:
    """Format a timestamp as ``MM/dd/yyyy HH:mm`` for the report, preserving nulls."""
    return _format_time(
        column,
        "{month} || '/' || {day} || '/' || {year} || ' ' || {hour} || ':' || {minute}",
    )


def _format_time(column: str, layout: str) -> Column:
    widths = {"year": 4, "month": 2, "day": 2, "hour": 2, "minute": 2}
    field_exprs = {
        field: f"lpad(string({field}(`{column}`)), {width}, '0')"
        for field, width in widths.items()
    }
    return F.expr(layout.format(**field_exprs))
