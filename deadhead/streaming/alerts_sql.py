"""DuckDB SQL equivalents of the final results of `deadhead.streaming.alerts`, with default parameters."""

from deadhead.operators.audit_sql import audit, replica

STREAM_GAP_ALERTS = f"""
WITH {audit()}
SELECT week_start, leg_number, driver_name, tractor_branch, nxt.leg_number AS next_leg_number,
    missing_order, missing_start, missing_end
FROM reported"""

STREAM_OPEN_GAPS = f"""
WITH {replica()}, {audit("replica")}
SELECT week_start, tractor_branch, count(*) AS gap_count, count(DISTINCT driver_name) AS driver_count
FROM reported GROUP BY ALL"""
