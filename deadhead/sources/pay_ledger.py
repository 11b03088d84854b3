"""An append-only ledger of back pay."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from deadhead.functions.calendar import Day, is_in_dates
from deadhead.operators.versions import latest
from deadhead.sources.editions import Edition

OPENING = "opening"
# In dollars. Smaller differences are treated as rounding error and are not recorded.
TOLERANCE = 1e-6

_LEDGER_TABLE = "ledger"
_PAYMENT_KEYS = ["driver_name", "leg_number"]


@dataclass(frozen=True)
class PayLedger:
    """A ledger whose lines each record a payment's ``adjustment`` from its ``paid_...`` to ``due_...`` week and amount.

    A driver's adjustments therefore sum to their back pay. Lines from the same run share a ``booking`` number and are
    committed atomically with the fingerprints (``stamps``) of the input they settle.
    """

    _stored: Edition

    def is_new(self) -> bool:
        """Return True if the ledger has not been initialized."""
        return not self._stored.number

    @property
    def stamps(self) -> Mapping[str, str]:
        """The input fingerprint that each week was last settled against."""
        return self._stored.notes["stamps"]

    def lines(self) -> DataFrame:
        """Return the full history of ledger lines."""
        return self._stored.read(_LEDGER_TABLE)

    def opened(self, payments_df: DataFrame, stamps: Mapping[str, str]) -> PayLedger:
        """Initialize the ledger from payments with ``driver_name``, ``leg_number``, ``week_start`` and ``amount``."""
        due_df = _as_due(payments_df)
        return self._booked(
            _compute_adjustments(_as_paid(due_df.limit(0)), due_df, "right").withColumn(
                "kind", F.lit(OPENING)
            ),
            stamps,
        )

    def settled(
        self, payments_df: DataFrame, weeks: Sequence[Day], stamps: Mapping[str, str]
    ) -> PayLedger:
        """Append the adjustments that reconcile the ledger with ``payments_df``, the complete payments for ``weeks``.

        A payment that only moves to another week gets no new line, unless an earlier adjustment references its week.
        """
        latest_df = latest(self.lines(), _PAYMENT_KEYS, "booking")
        adjustments_df = _compute_adjustments(
            _as_paid(latest_df, (F.col("kind") != OPENING).alias("adjusted")),
            _as_due(payments_df),
            "full",
        )
        is_in_scope = F.isnotnull("due_week") | is_in_dates("paid_week", weeks)
        has_moved = F.col("adjusted") & ~F.col("paid_week").eqNullSafe(
            F.col("due_week")
        )
        return self._booked(
            adjustments_df.filter(
                is_in_scope & (_exceeds_tolerance() | has_moved)
            ).drop("adjusted"),
            stamps,
        )

    def adjustments(self) -> DataFrame:
        """Return the net adjustment for each payment that differs from its opening amount."""
        opening_part, *later_parts = self._stored.parts(_LEDGER_TABLE)
        due_df = latest(
            self._stored.read(_LEDGER_TABLE, later_parts), _PAYMENT_KEYS, "booking"
        ).select(*_PAYMENT_KEYS, "due_week", "due_amount")
        return _compute_adjustments(
            _as_paid(self._stored.read(_LEDGER_TABLE, [opening_part])), due_df, "right"
        ).filter(_exceeds_tolerance())

    def _booked(self, lines_df: DataFrame, stamps: Mapping[str, str]) -> PayLedger:
        with self._stored.revise() as draft:
            booking_id = draft.edition.number
            draft.write(
                _LEDGER_TABLE,
                lines_df.withColumn("booking", F.lit(booking_id)),
                part=f"{booking_id:06}",
            )
            draft.note(stamps=stamps)
        return PayLedger(draft.edition)


def _as_due(payments_df: DataFrame) -> DataFrame:
    return payments_df.select(
        *_PAYMENT_KEYS,
        F.col("week_start").alias("due_week"),
        F.col("amount").alias("due_amount"),
    )


def _as_paid(lines_df: DataFrame, *extra_cols: Column) -> DataFrame:
    paid_cols = F.col("due_week").alias("paid_week"), F.col("due_amount").alias(
        "paid_amount"
    )
    return lines_df.select(*_PAYMENT_KEYS, *paid_cols, *extra_cols)


def _compute_adjustments(paid_df: DataFrame, due_df: DataFrame, how: str) -> DataFrame:
    joined_df = paid_df.join(due_df, _PAYMENT_KEYS, how).fillna(
        0.0, ["paid_amount", "due_amount"]
    )
    kind = (
        F.when(F.isnull("paid_week"), "new")
        .when(F.isnull("due_week"), "reversed")
        .otherwise("repriced")
    )
    value_cols = ("paid_week", "due_week", "paid_amount", "due_amount")
    adjustment = (F.col("due_amount") - F.col("paid_amount")).alias("adjustment")
    return joined_df.select(
        *_PAYMENT_KEYS,
        kind.alias("kind"),
        *value_cols,
        adjustment,
        *joined_df.drop(*_PAYMENT_KEYS, *value_cols).columns,
    )


def _exceeds_tolerance() -> Column:
    return F.abs("adjustment") > TOLERANCE
