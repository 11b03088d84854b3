"""DuckDB reference queries for `deadhead.plans.corrections`, using default parameters."""

from deadhead.operators.audit_sql import audit, replica

PROPOSE_EMPTY_SEGMENTS = f"""
WITH {audit()}
SELECT leg_number AS after_leg, nxt.leg_number AS before_leg, missing_order AS order_number,
    nxt.mov_number AS move_number, driver_name, nxt.tractor AS tractor,
    lgh_endcity AS from_city, cmp_id_end AS from_site, nxt.lgh_startcity AS to_city, nxt.cmp_id_start AS to_site,
    lgh_enddate AS earliest_start, nxt.lgh_startdate AS latest_end, miles
FROM reported"""

GAP_LEDGER_MERGE = f"""
WITH earlier AS (WITH {audit()} SELECT * FROM gaps),
later AS (WITH {replica()}, {audit("replica")} SELECT * FROM gaps)
SELECT l.leg_number,
    CASE
        WHEN e.leg_number IS NULL THEN 'new'
        WHEN e.missing_start = l.missing_start AND e.missing_end = l.missing_end THEN 'open'
        ELSE 'changed'
    END AS state,
    l.week_start, l.driver_name, l.missing_start, l.missing_end
FROM later l LEFT JOIN earlier e ON e.leg_number = l.leg_number
UNION ALL
SELECT leg_number, 'closed', week_start, driver_name, missing_start, missing_end
FROM earlier ANTI JOIN later USING (leg_number)"""

_REPORTS_PER_RUN_CTES = f"""candidates AS (
    SELECT *, lgh_startdate::DATE - dayofweek(lgh_startdate)::INT + unnest([3, 4, 5, 6, 7, 8, 9]) AS run_date
    FROM (SELECT DISTINCT * FROM leg_changes WHERE change_op <> 'D' UNION ALL BY NAME FROM legheader)
),
seen AS (
    SELECT * FROM candidates v
    WHERE coalesce(v.changed_at, v.lgh_updatedon, '-infinity') < run_date AND NOT EXISTS (
        FROM leg_changes c
        WHERE c.lgh_number = v.lgh_number AND c.changed_at < run_date
            AND (v.change_id IS NULL OR c.change_id > v.change_id)
    )
),
{audit("seen", keys="lgh_driver1, run_date")}"""

DAILY_REPORT_REPLAY = f"""
WITH {_REPORTS_PER_RUN_CTES}
SELECT run_date, week_start, tractor_branch, count(*) AS gap_count, count(DISTINCT driver_name) AS driver_count
FROM reported GROUP BY ALL"""

GAP_AGING = f"""
WITH {_REPORTS_PER_RUN_CTES}
SELECT week_start, leg_number, min(run_date) AS first_run, max(run_date) AS last_run, count(*) AS run_count,
    dayname(max(run_date)) = 'Tuesday' AS left_open
FROM reported GROUP BY ALL"""

RECONCILE_ADDED_MILES = f"""
WITH earlier AS (WITH {audit()} FROM reported), later AS (WITH {replica()}, {audit("replica")} FROM paired),
stretches AS (
    SELECT g.leg_number, count(*) AS legs, bool_or(s.is_gap) AS has_gap,
        coalesce(sum(s.lgh_miles) FILTER (s.leg_number <> a.leg_number), 0)
            + coalesce(max(z.lgh_miles), 0) - coalesce(max(g.nxt.lgh_miles), 0) AS added
    FROM earlier g
    JOIN later a USING (leg_number, driver_name, week_start)
    JOIN later z ON z.leg_number = g.nxt.leg_number AND z.driver_name = g.driver_name AND z.week_start = g.week_start
    JOIN later s ON s.driver_name = g.driver_name AND s.week_start = g.week_start
    WHERE (s.lgh_startdate, s.leg_number) >= (a.lgh_startdate, a.leg_number)
        AND (s.lgh_startdate, s.leg_number) < (z.lgh_startdate, z.leg_number)
    GROUP BY g.leg_number
)
SELECT week_start, leg_number, nxt.leg_number AS next_leg_number, driver_name, missing_order, miles,
    CASE WHEN legs IS NULL THEN 'withdrawn' WHEN has_gap THEN 'open' WHEN legs > 1 THEN 'leg_added'
        ELSE 'leg_edited' END AS outcome,
    added::BIGINT AS added_miles, miles - added AS short_miles
FROM earlier LEFT JOIN stretches USING (leg_number)"""
