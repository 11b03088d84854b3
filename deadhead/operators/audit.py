"""The audit pipeline, from leg selection to the report's summary and detail tables."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from deadhead.functions.text import loosely
from deadhead.operators.gaps import (
    DRIVER_WEEK_KEYS,
    compare_cities,
    find_gaps,
    is_reported,
    pair_legs,
    filter_reported_gaps,
    with_missing_order,
    with_report_flags,
)
from deadhead.operators.joins import aggregate_per_key
from deadhead.operators.layout import GAP_COLUMNS
from deadhead.operators.lookups import prefilter_orders
from deadhead.operators.scope import ALL_WEEKS, Scope
from deadhead.sources.tables import DispatchTables, Source, resolve_tables
from deadhead.workspace import materialize


@dataclass(frozen=True)
class Audit:
    """The stages of the continuity audit of ``tables`` within ``scope``.

    Leg sequences are partitioned by ``keys``: driver and week by default, though tractor and week or
    driver alone also work. ``ignore_case`` compares city labels as a case-insensitive
    database would, and ``loose_ids`` does the same for statuses, branches, drivers and tractors.
    """

    tables: DispatchTables
    scope: Scope = ALL_WEEKS
    keys: Sequence[str] = DRIVER_WEEK_KEYS
    ignore_case: bool = False
    loose_ids: bool = False

    @classmethod
    def of(
        cls,
        spark: SparkSession,
        source: Source,
        scope: Scope | None = ALL_WEEKS,
        **options,
    ) -> Audit:
        """Create an audit from a job's ``source``. If ``scope`` is None, use the reporting week due today."""
        return cls(resolve_tables(spark, source), scope or Scope.of_run(), **options)

    @cached_property
    def legs(self) -> DataFrame:
        """The audited legs, with ``tractor_branch``."""
        return self.scope.select(
            self.tables.legs, self.tables["tractorprofile"], self.loose_ids
        )

    @cached_property
    def lookups(self) -> DispatchTables:
        """Lookup tables. With a week or driver filter, orders are prefiltered to roughly those of the audited legs."""
        if self.scope.weeks is None and self.scope.drivers is None:
            return self.tables
        legs = self.scope.candidates(self.tables.legs, self.loose_ids)
        return self.tables.replacing(
            orderheader=prefilter_orders(legs, self.tables["orderheader"])
        )

    @cached_property
    def pairs(self) -> DataFrame:
        """Every audited leg with the next leg's columns; see `pair_legs`."""
        if not self.loose_ids:
            return pair_legs(self.legs, self.keys)
        entity_key, *period_keys = self.keys
        normalized_key = f"loose_{entity_key}"
        return pair_legs(
            self.legs.withColumn(normalized_key, loosely(entity_key)),
            [normalized_key, *period_keys],
        ).drop(normalized_key)

    @cached_property
    def compared(self) -> DataFrame:
        """Every audited leg with its continuity check result; see `compare_cities`."""
        return compare_cities(self.pairs, self.tables["city"], self.ignore_case)

    @cached_property
    def gaps(self) -> DataFrame:
        """Legs followed by an unrecorded drive, with or without an order to correct; see `find_gaps`."""
        return find_gaps(self.pairs, self.tables["city"], self.ignore_case)

    @cached_property
    def reported_gaps(self) -> DataFrame:
        """Gaps that have an order to correct, as listed in the report's summary table."""
        return filter_reported_gaps(self.gaps, self.lookups["orderheader"])

    @cached_property
    def detail_legs(self) -> DataFrame:
        """Legs in the report's detail table, with the three ``missing_...`` columns.

        Includes the reported gaps and the same week's audited legs for each order to correct, regardless of
        driver. Rows are selected on a narrow projection, so the full-width legs are joined only once.
        """
        gaps = with_missing_order(self.gaps, self.lookups["orderheader"])
        gaps = materialize(gaps.select("week_start", "leg_number", *GAP_COLUMNS))
        orders_to_correct = aggregate_per_key(
            gaps.filter(is_reported()).withColumnRenamed("missing_order", "leg_order"),
            ["week_start", "leg_order"],
        )
        order_legs = self.legs.join(
            orders_to_correct, ["week_start", "leg_order"], "semi"
        )
        selected_legs = order_legs.select(
            "leg_number", F.lit(True).alias("_follows")
        ).join(gaps, "leg_number", "full")
        selected_legs = selected_legs.filter(is_reported() | F.col("_follows")).select(
            "leg_number", *GAP_COLUMNS
        )
        legs = self.legs.join(selected_legs, "leg_number")
        return with_report_flags(legs, F.col("missing_start").isNotNull())
