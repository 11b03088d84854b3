"""DuckDB reference queries for `deadhead.plans.history`, using the dates in `deadhead.sample_runs`."""

from deadhead.operators.audit_sql import audit, replica
from deadhead.plans.report_sql import GAP_FIELDS, SUMMARY_FIELDS

LAND_LEGS_BY_WEEK = f"""
WITH {audit()}
SELECT week_start, count(*) AS leg_count, count(*) FILTER (lgh_outstatus = 'CMP') AS completed_count,
    coalesce(sum(lgh_miles), 0)::BIGINT AS total_miles,
    min(lgh_startdate) AS first_start, max(lgh_startdate) AS last_start
FROM legs GROUP BY ALL"""

GAPS_OF_LANDED_LEGS = f"""
WITH {audit()}
SELECT week_start, leg_number, driver_name, {GAP_FIELDS}, nxt.leg_number AS next_leg_number FROM reported"""

REPORT_BACKFILL = (
    f"WITH {audit()} SELECT week_start, leg_number, {SUMMARY_FIELDS} FROM reported"
)

REFRESH_CHANGED_WEEKS = f"""
WITH {replica("changed_at < DATE '2024-01-24'")}, {audit("replica")}
SELECT week_start, leg_number, driver_name, {GAP_FIELDS} FROM reported"""
