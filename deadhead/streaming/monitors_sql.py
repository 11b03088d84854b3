"""DuckDB SQL equivalents of the final results of `deadhead.streaming.monitors`."""

from deadhead.operators.audit_sql import audit

STREAM_BRANCH_ACTIVITY = f"""
WITH {audit()}
SELECT lgh_startdate::DATE AS start_day, tractor_branch, count(*) AS leg_count,
    count(*) FILTER (lgh_outstatus = 'CMP') AS completed_count,
    coalesce(sum(lgh_miles) FILTER (lgh_outstatus = 'CMP'), 0)::BIGINT AS completed_miles
FROM legs WHERE lgh_startdate IS NOT NULL GROUP BY ALL"""

STREAM_DRIVER_POSITION = f"""
WITH {audit()}
SELECT driver_name, leg_number, tractor, lgh_startdate AS start_time, lgh_enddate AS end_time, end_city_state,
    count(*) OVER (PARTITION BY driver_name) AS leg_count
FROM legs WHERE lgh_outstatus = 'CMP' AND driver_name IS NOT NULL AND lgh_startdate IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY driver_name ORDER BY lgh_startdate DESC, leg_number DESC) = 1"""

STREAM_CHANGE_COUNTS = """
SELECT date_trunc('hour', changed_at) AS hour_start, change_op, count(DISTINCT change_id) AS change_count,
    count(*) AS delivery_count, count(DISTINCT lgh_number) AS leg_count
FROM leg_changes GROUP BY ALL"""
