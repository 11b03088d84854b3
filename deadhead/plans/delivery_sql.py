"""DuckDB reference queries for `deadhead.plans.delivery`, using the dates in `deadhead.sample_runs`."""

from deadhead.operators.audit_sql import PARSED_EXTRACT_CTES, audit
from deadhead.plans.report_sql import GAP_DETAIL, GAP_FIELDS, SUMMARY_FIELDS

DAILY_REPORT = f"""
WITH {audit(week="2024-01-14")}
SELECT 'summary' AS dataset, {SUMMARY_FIELDS} FROM reported
UNION ALL
SELECT 'detail', {SUMMARY_FIELDS} FROM (SELECT * REPLACE (NULL AS miles) FROM detail)"""

REPORT_SINK = GAP_DETAIL

REPORT_CSV_EXPORT = f"""
WITH {audit(week="2024-03-10")}
SELECT leg_number, order_number, driver_name, start_date, ref_number,
    lgh_updatedby AS update_user, lgh_updatedon AS last_update, {GAP_FIELDS}
FROM detail"""

MANAGER_WORKLISTS = f"""
WITH {audit(week="2024-02-25")}
SELECT tractor_branch, fleet_manager, count(*) AS gap_count,
    count(DISTINCT driver_name) AS driver_count, count(DISTINCT missing_order) AS order_count
FROM reported GROUP BY ALL"""

REPORT_FROM_EXTRACT = f"""
WITH {PARSED_EXTRACT_CTES}, {audit("newest", week="2024-03-17")} SELECT leg_number, {SUMMARY_FIELDS} FROM reported"""

REPORT_FROM_DATABASE = f"""
WITH {audit(week="2023-12-31")}
SELECT leg_number, tractor_branch, fleet_manager, driver_name, lgh_startdate AS start_time, {GAP_FIELDS}
FROM reported"""

JDBC_SOURCE = "SELECT * FROM legheader"

OPERATIONS_REPORT = f"""
WITH {audit()},
branches AS (SELECT rtrim(lower(trc_number), ' ') AS id, first(trc_branch ORDER BY trc_number) AS branch
    FROM tractorprofile GROUP BY ALL),
managers AS (SELECT rtrim(lower(mpp_id), ' ') AS id, first(mpp_teamleader ORDER BY mpp_id) AS manager
    FROM manpowerprofile GROUP BY ALL),
seen AS (
    SELECT legs.* REPLACE (branch AS tractor_branch, manager AS fleet_manager),
        lead(legs) OVER (PARTITION BY rtrim(lower(driver_name), ' ') ORDER BY lgh_startdate, leg_number) AS nxt
    FROM legs JOIN branches ON branches.id = rtrim(lower(tractor), ' ')
    LEFT JOIN managers ON managers.id = rtrim(lower(driver_name), ' ')
    WHERE week_start = DATE '2024-02-04' AND rtrim(lower(lgh_outstatus), ' ') = 'cmp'
        AND rtrim(branch, ' ') IN ('570', '571', '572', '573', '574', '580', '581')
),
marked AS (
    SELECT *,
        driver_name NOTNULL AND rtrim(lower(end_city_state), ' ') <> rtrim(lower(nxt.start_city_state), ' ') AS gap,
        if(gap, nxt.order_number, 0) AS missing_order,
        if(gap, end_city_state, '') AS missing_start, if(gap, nxt.start_city_state, '') AS missing_end
    FROM seen
)
SELECT 'summary' AS dataset, NULL::BIGINT AS leg_number, {SUMMARY_FIELDS}
FROM marked LEFT JOIN lane_miles ON origin = missing_start AND destination = missing_end WHERE missing_order <> 0
UNION ALL
SELECT 'detail', leg_number, {SUMMARY_FIELDS} FROM (SELECT *, NULL AS miles FROM marked)
WHERE missing_order <> 0 OR order_number IN (SELECT missing_order FROM marked WHERE missing_order <> 0)"""
