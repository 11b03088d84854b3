"""DuckDB reference queries for `deadhead.plans.blind_spots`, using default parameters."""

from deadhead.operators.audit_sql import audit

AUDIT_COVERAGE = f"""
WITH {audit()}
SELECT l.week_start,
    CASE
        WHEN l.lgh_startdate IS NULL THEN 'no_start_time'
        WHEN l.lgh_outstatus IS DISTINCT FROM 'CMP' THEN 'not_completed'
        WHEN l.trc_number IS NULL THEN 'unknown_tractor'
        WHEN p.leg_number IS NULL THEN 'other_branch'
        WHEN l.driver_name IS NULL THEN 'no_driver'
        WHEN p.nxt.leg_number IS NULL THEN 'last_of_week'
        WHEN is_gap THEN 'gap'
        WHEN NOT is_gap THEN 'continuous'
        ELSE 'no_label'
    END AS outcome,
    count(*) AS leg_count
FROM legs l LEFT JOIN paired p ON p.leg_number = l.leg_number GROUP BY ALL"""

UNREPORTED_GAPS = f"""
WITH {audit()}
SELECT week_start, leg_number, driver_name, nxt.leg_number AS next_leg_number,
    CASE
        WHEN nxt.ord_hdrnumber IS NULL THEN 'no_order'
        WHEN nxt.ord_hdrnumber = 0 THEN 'order_zero'
        ELSE 'unknown_order'
    END AS reason,
    missing_start, missing_end, miles
FROM gaps ANTI JOIN reported USING (leg_number)"""

CROSS_WEEK_GAPS = f"""
WITH {audit(keys="lgh_driver1")}
SELECT week_start, leg_number, driver_name, nxt.week_start AS next_week_start,
    nxt.leg_number AS next_leg_number, missing_start, missing_end, miles
FROM gaps WHERE nxt.week_start > week_start"""

SITE_MOVES = f"""
WITH {audit()}
SELECT end_city_state AS city_state, cmp_id_end AS from_site, nxt.cmp_id_start AS to_site,
    count(*) AS move_count, count(DISTINCT driver_name) AS driver_count
FROM paired WHERE NOT is_gap AND from_site <> to_site AND 'UNKNOWN' NOT IN (from_site, to_site) GROUP BY ALL"""

LATE_LEGS = f"""
WITH {audit()}
SELECT week_start, leg_number, driver_name, lgh_updatedby AS update_user,
    (lgh_updatedon::DATE - (week_start + 9))::INT AS days_late,
    leg_number IN (SELECT leg_number FROM gaps UNION SELECT nxt.leg_number FROM gaps) AS touches_gap
FROM audited WHERE days_late >= 1"""
