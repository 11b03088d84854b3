"""DuckDB SQL equivalents of the `deadhead.plans.mileage` jobs, with default parameters."""

from deadhead.operators.audit_sql import audit

DRIVER_MILES_OWED = f"""
WITH {audit()}
SELECT week_start, driver_name, fleet_manager, count(*) AS leg_count,
    coalesce(sum(lgh_miles), 0)::BIGINT AS recorded_miles, count(*) FILTER (is_gap) AS gap_count,
    count(*) FILTER (is_gap AND miles IS NULL) AS unmeasured_gaps, coalesce(sum(miles), 0) AS owed_miles
FROM flagged GROUP BY ALL HAVING gap_count > 0"""

GAP_MILES_FALLBACK = f"""
WITH {audit()},
points AS (
    SELECT cty_code, [
        cos(radians(cty_latitude)) * cos(radians(cty_longitude)),
        cos(radians(cty_latitude)) * sin(radians(cty_longitude)),
        sin(radians(cty_latitude))
    ] AS point
    FROM city WHERE isfinite(cty_latitude) AND isfinite(cty_longitude)
),
figures AS (
    SELECT leg_number, missing_start, missing_end, g.miles AS lane, back.miles AS reverse,
        2 * 3958.8 * asin(list_distance(a.point, b.point) / 2) AS great_circle
    FROM gaps g
    LEFT JOIN lane_miles back ON back.origin = missing_end AND back.destination = missing_start
    LEFT JOIN points a ON a.cty_code = lgh_endcity
    LEFT JOIN points b ON b.cty_code = nxt.lgh_startcity
)
SELECT leg_number, missing_start, missing_end, coalesce(lane, reverse, great_circle) AS miles,
    CASE
        WHEN lane IS NOT NULL THEN 'lane'
        WHEN reverse IS NOT NULL THEN 'reverse'
        WHEN great_circle IS NOT NULL THEN 'great_circle'
        ELSE 'none'
    END AS miles_source
FROM figures"""

GAP_IMPLIED_SPEED = f"""
WITH {audit()}
SELECT leg_number, driver_name, miles,
    CASE WHEN lgh_enddate < DATE '2049-12-31' THEN (epoch_us(nxt.lgh_startdate) - epoch_us(lgh_enddate)) / 3.6e9 END
        AS idle_hours,
    CASE WHEN idle_hours > 0 THEN miles / idle_hours END AS implied_mph
FROM gaps"""

UNKNOWN_LANES = f"""
WITH {audit()}
SELECT missing_start AS origin, missing_end AS destination, lane.origin IS NOT NULL AS listed,
    count(*) AS gap_count, count(DISTINCT driver_name) AS driver_count,
    min(week_start) AS first_week, max(week_start) AS last_week
FROM gaps LEFT JOIN lane_miles lane ON lane.origin = missing_start AND lane.destination = missing_end
WHERE lane.miles IS NULL GROUP BY 1, 2, 3"""

LANE_MILES_UPSERT = f"""
WITH {audit()},
evidence AS (
    SELECT start_city_state AS origin, end_city_state AS destination, count(*) AS leg_count,
        median(lgh_miles::DOUBLE) AS observed
    FROM legs WHERE lgh_outstatus = 'CMP' AND lgh_miles > 0 AND start_city_state <> end_city_state GROUP BY ALL
)
SELECT origin, destination, CASE WHEN l.miles IS NULL AND e.leg_count >= 3 THEN observed ELSE l.miles END AS miles,
    CASE WHEN l.miles IS NULL AND e.leg_count >= 3 THEN 'filled' ELSE 'kept' END AS action,
    coalesce(e.leg_count, 0) AS leg_count
FROM lane_miles l LEFT JOIN evidence e USING (origin, destination)
UNION ALL
SELECT origin, destination, observed, 'inserted', leg_count
FROM evidence ANTI JOIN lane_miles USING (origin, destination) WHERE leg_count >= 3"""
