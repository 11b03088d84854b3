"""DuckDB SQL equivalents of `deadhead.plans.scorecards`, using default parameters."""

from deadhead.operators.audit_sql import audit

BRANCH_SCORECARD = f"""
WITH {audit()}
SELECT
    CASE grouping(week_start, tractor_branch, fleet_manager)
        WHEN 0 THEN 'manager' WHEN 1 THEN 'branch' WHEN 3 THEN 'week' ELSE 'total'
    END AS level,
    week_start, tractor_branch, fleet_manager, count(*) AS leg_count, count(*) FILTER (is_gap) AS gap_count,
    count(*) FILTER (missing_order <> 0) AS reported_count, coalesce(sum(miles), 0) AS gap_miles,
    gap_count / leg_count AS gap_rate
FROM flagged GROUP BY ROLLUP (week_start, tractor_branch, fleet_manager) HAVING leg_count > 0"""

BRANCH_GAP_TREND = f"""
WITH {audit()},
weeks AS (
    SELECT tractor_branch, week_start, count(*) AS leg_count, count(*) FILTER (is_gap) AS gap_count
    FROM paired GROUP BY ALL
)
SELECT w.*, w.gap_count - max(past.gap_count) FILTER (past.week_start = w.week_start - 7) AS gap_change,
    sum(past.gap_count) / sum(past.leg_count) AS rate_4w
FROM weeks w JOIN weeks past ON past.tractor_branch = w.tractor_branch
WHERE past.week_start BETWEEN w.week_start - 21 AND w.week_start GROUP BY 1, 2, 3, 4"""

TOP_GAP_LANES = f"""
WITH {audit()}
SELECT tractor_branch,
    (row_number() OVER (PARTITION BY tractor_branch ORDER BY count(*) DESC, missing_start, missing_end))::INT
        AS lane_rank,
    missing_start AS origin, missing_end AS destination, count(*) AS gap_count,
    count(DISTINCT driver_name) AS driver_count, count(*) * miles AS total_miles
FROM gaps GROUP BY tractor_branch, missing_start, missing_end, miles QUALIFY lane_rank <= 10"""

BILL_TO_GAP_MILES = f"""
WITH {audit()}
SELECT nxt.bill_to AS bill_to, count(*) AS gap_count, count(DISTINCT missing_order) AS order_count,
    coalesce(sum(miles), 0) AS gap_miles, gap_miles / nullif((SELECT sum(miles) FROM reported), 0) AS miles_share
FROM reported GROUP BY 1"""

EDITOR_GAP_RATES = f"""
WITH {audit()}
SELECT nxt.lgh_updatedby AS update_user, count(*) AS pair_count, count(*) FILTER (is_gap) AS gap_count,
    gap_count / pair_count AS gap_rate
FROM paired WHERE is_gap IS NOT NULL GROUP BY 1"""

DRIVER_GAP_STREAKS = f"""
WITH {audit()},
weeks AS (
    SELECT driver_name, week_start, count(*) AS gaps,
        lag(week_start) OVER (PARTITION BY driver_name ORDER BY week_start) IS DISTINCT FROM week_start - 7
            AS starts_streak
    FROM gaps GROUP BY driver_name, week_start
),
streaks AS (
    SELECT *, max(week_start) FILTER (starts_streak) OVER (PARTITION BY driver_name ORDER BY week_start)
        AS first_week
    FROM weeks
)
SELECT driver_name, first_week, max(week_start) AS last_week, count(*) AS week_count,
    sum(gaps)::BIGINT AS gap_count
FROM streaks GROUP BY ALL HAVING week_count >= 2"""

DRIVER_TOURS = f"""
WITH {audit()},
numbered AS (
    SELECT *, row_number() OVER earlier AS position, 1 + count(*) FILTER (is_gap) OVER earlier AS tour_no
    FROM paired WHERE driver_name IS NOT NULL
    WINDOW earlier AS (
        PARTITION BY driver_name, week_start ORDER BY lgh_startdate, leg_number
        ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
    )
)
SELECT driver_name, week_start, tour_no,
    first(leg_number ORDER BY position) AS first_leg, last(leg_number ORDER BY position) AS last_leg,
    first(start_city_state ORDER BY position) AS start_city_state,
    last(end_city_state ORDER BY position) AS end_city_state,
    count(*) AS leg_count, coalesce(sum(lgh_miles), 0)::BIGINT AS recorded_miles
FROM numbered GROUP BY ALL"""

CITY_GAP_BALANCE = f"""
WITH {audit()},
counted AS (
    SELECT DISTINCT label AS city_state,
        (SELECT count(*) FROM audited WHERE start_city_state = label) AS legs_out,
        (SELECT count(*) FROM audited WHERE end_city_state = label) AS legs_in,
        (SELECT count(*) FROM gaps WHERE missing_start = label) AS gaps_out,
        (SELECT count(*) FROM gaps WHERE missing_end = label) AS gaps_in
    FROM labels
)
SELECT *, gaps_in - gaps_out AS net_gaps FROM counted WHERE legs_out + legs_in > 0"""
