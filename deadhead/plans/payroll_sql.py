"""DuckDB SQL equivalents of the `deadhead.plans.payroll` jobs, with default parameters."""

from deadhead.operators.audit_sql import audit, replica
from deadhead.plans.triage_sql import GAP_TRIAGE

_RATED_GAPS = f"""
WITH times AS (WITH {audit()} SELECT leg_number, fleet_manager, nxt.lgh_startdate AS due FROM gaps)
SELECT *, CASE
        WHEN cause <> 'unpaid_drive' THEN 'doubtful'
        WHEN (isfinite(miles) AND miles >= 0) IS NOT TRUE THEN 'unmeasured'
        WHEN (isfinite(rate_per_mile) AND rate_per_mile >= 0) IS NOT TRUE THEN 'unrated'
        ELSE 'paid'
    END AS kind
FROM ({GAP_TRIAGE}) JOIN times USING (leg_number)
LEFT JOIN pay_rates ON mpp_id = driver_name AND coalesce(valid_from <= due, true) AND coalesce(due < valid_to, true)
QUALIFY row_number() OVER (PARTITION BY leg_number ORDER BY rate_id DESC) = 1"""

_PAYMENTS = f"""
SELECT driver_name, leg_number, week_start, miles * rate_per_mile AS amount FROM ({_RATED_GAPS}) WHERE kind = 'paid'"""

DRIVER_BACK_PAY = f"""
SELECT week_start, driver_name, fleet_manager, count(*) AS gap_count,
    count(*) FILTER (kind = 'doubtful') AS doubtful_gaps, count(*) FILTER (kind = 'unmeasured') AS unmeasured_gaps,
    count(*) FILTER (kind = 'unrated') AS unrated_gaps, count(*) FILTER (kind = 'paid') AS paid_gaps,
    sum(if(kind = 'paid', miles, 0)) AS paid_miles, sum(if(kind = 'paid', miles * rate_per_mile, 0)) AS back_pay
FROM ({_RATED_GAPS}) GROUP BY ALL"""

BACK_PAY_ADJUSTMENTS = f"""
WITH {replica()}, paid AS ({_PAYMENTS}), owed AS ({_PAYMENTS.replace("legheader", "replica")})
SELECT driver_name, leg_number,
    CASE WHEN paid.amount IS NULL THEN 'new' WHEN owed.amount IS NULL THEN 'reversed' ELSE 'repriced' END AS kind,
    paid.week_start AS paid_week, owed.week_start AS due_week,
    coalesce(paid.amount, 0) AS paid_amount, coalesce(owed.amount, 0) AS due_amount,
    due_amount - paid_amount AS adjustment
FROM paid FULL JOIN owed USING (driver_name, leg_number)
WHERE abs(adjustment) > 0.000001"""
