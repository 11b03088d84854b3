"""Filters that select the legs to audit."""

from __future__ import annotations

import json
from collections.abc import Sequence
from dataclasses import dataclass, replace
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from deadhead.functions.calendar import (
    Day,
    is_in_dates,
    midnight,
    reporting_week_for_date,
)
from deadhead.functions.text import loosely
from deadhead.operators.lookups import with_branch

# The branches that the report covers, and the status of a completed leg.
BRANCHES = ("570", "571", "572", "573", "574", "580", "581")
COMPLETED = "CMP"


@dataclass(frozen=True)
class Scope:
    """Filter criteria for an audit. An out-of-scope leg is excluded entirely, even as another leg's successor.

    ``weeks`` holds Sundays. ``None`` for ``weeks`` or ``drivers`` means all. Strings are compared exactly,
    unless a filter is called with ``normalize``, which ignores case and trailing spaces.
    """

    weeks: Sequence[Day] | None = None
    branches: Sequence[str] = BRANCHES
    status: str = COMPLETED
    drivers: Sequence[str] | None = None

    def __post_init__(self) -> None:
        for week in self.weeks or ():
            if isinstance(week, date) and week.isoweekday() != 7:
                raise ValueError(f"A week starts on a Sunday, which {week} is not")

    @classmethod
    def of_run(cls, as_of: date | None = None, **options) -> Scope:
        """Create a scope for the reporting week of a run on ``as_of``, which defaults to today."""
        return cls(weeks=(reporting_week_for_date(as_of or date.today()),), **options)

    def over_all_weeks(self) -> Scope:
        """Return a copy covering all weeks, for jobs that must read beyond the weeks they report."""
        return replace(self, weeks=None)

    def describe_tests(self) -> str:
        """Serialize all filters except the weeks as canonical JSON, so equivalent filters compare equal."""
        drivers = None if self.drivers is None else sorted(set(self.drivers))
        return json.dumps(
            {
                "branches": sorted(set(self.branches)),
                "status": self.status,
                "drivers": drivers,
            }
        )

    def in_weeks(self) -> Column:
        """Return whether a leg starts in one of the weeks."""
        start = F.col("start_time")
        if self.weeks is None:
            return start.isNotNull()
        if not self.weeks:
            return F.lit(False)
        # The raw timestamp range is pushed down to the scan; the week predicate enables partition pruning.
        lower = midnight(min(self.weeks))
        upper = midnight(max(self.weeks)) + F.expr("INTERVAL 7 DAYS")
        return (
            (start >= lower) & (start < upper) & is_in_dates("week_start", self.weeks)
        )

    def in_branches(self, normalize: bool = False) -> Column:
        """Return whether a leg's tractor belongs to one of the branches."""
        return _is_one_of("tractor_branch", self.branches, normalize)

    def has_status(self, normalize: bool = False) -> Column:
        """Return whether a leg has the audited status."""
        return _is_one_of("status", [self.status], normalize)

    def of_drivers(self, normalize: bool = False) -> Column:
        """Return whether a leg's driver is in ``drivers``. If unset, all legs match, even those with no driver."""
        return (
            F.lit(True)
            if self.drivers is None
            else _is_one_of("driver_name", self.drivers, normalize)
        )

    def candidates(self, legs: DataFrame, normalize: bool = False) -> DataFrame:
        """Filter ``legs`` by week, status and driver, none of which needs a lookup."""
        return legs.filter(
            self.in_weeks() & self.has_status(normalize) & self.of_drivers(normalize)
        )

    def select(
        self, legs: DataFrame, tractors: DataFrame, normalize: bool = False
    ) -> DataFrame:
        """Filter ``legs`` by week, status, driver and branch, adding ``tractor_branch``."""
        return with_branch(
            self.candidates(legs, normalize), tractors, normalize
        ).filter(self.in_branches(normalize))


def _is_one_of(column: str, values: Sequence[str], normalize: bool) -> Column:
    return (
        loosely(column).isin([loosely(F.lit(v)) for v in values])
        if normalize
        else F.col(column).isin(list(values))
    )


ALL_WEEKS = Scope()


def filter_completed_legs(legs: DataFrame, having: Sequence[str] = ()) -> DataFrame:
    """Return completed legs from any branch and week, requiring any columns in ``having`` to be non-null."""
    for column in having:
        legs = legs.filter(F.col(column).isNotNull())
    return legs.filter(F.col("status") == COMPLETED)
