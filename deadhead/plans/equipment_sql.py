"""DuckDB reference queries for `deadhead.plans.equipment`, using default parameters."""

from deadhead.operators.audit_sql import audit

TRACTOR_GAPS = f"""
WITH {audit(keys="lgh_tractor, week_start")}
SELECT week_start, tractor, leg_number, driver_name, nxt.leg_number AS next_leg_number,
    nxt.driver_name AS next_driver_name, missing_start, missing_end, miles
FROM gaps"""

TRAILER_GAPS = f"""
WITH {audit()},
hauls AS (
    SELECT *, lead(legs) OVER (PARTITION BY lgh_primary_trailer ORDER BY lgh_startdate, lgh_number) AS nxt
    FROM legs WHERE lgh_outstatus = 'CMP' AND lgh_startdate IS NOT NULL AND lgh_primary_trailer <> 'UNKNOWN'
)
SELECT lgh_primary_trailer AS trailer, leg_number, nxt.leg_number AS next_leg_number,
    end_city_state AS missing_start, nxt.start_city_state AS missing_end,
    lgh_enddate AS dropped_at, nxt.lgh_startdate AS picked_up_at
FROM hauls WHERE end_city_state <> nxt.start_city_state"""

MOVE_HANDOFFS = f"""
WITH {audit()},
moves AS (
    SELECT *, lead(legs) OVER (PARTITION BY mov_number ORDER BY lgh_startdate, lgh_number) AS nxt
    FROM legs WHERE lgh_outstatus = 'CMP' AND lgh_startdate IS NOT NULL AND mov_number IS NOT NULL
)
SELECT mov_number AS move_number, leg_number, driver_name, end_city_state, nxt.leg_number AS next_leg_number,
    nxt.driver_name AS next_driver_name, nxt.start_city_state AS next_start_city_state,
    CASE end_city_state = nxt.start_city_state WHEN true THEN 'met' WHEN false THEN 'broken' ELSE 'unknown' END
        AS verdict
FROM moves WHERE driver_name <> nxt.driver_name"""
