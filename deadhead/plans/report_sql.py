"""DuckDB SQL equivalents of the `deadhead.plans.report` jobs, with the dates from `deadhead.sample_runs`."""

from deadhead.operators.audit_sql import LEG_COLUMN_LIST, REPORT_TIME_FORMAT_SQL, audit

_WEEK_AUDIT_CTES = audit(week="2024-01-14")

GAP_FIELDS = "missing_order, missing_start, missing_end"
DESCRIPTIVE_FIELDS = f"""
    tractor_branch, tractor, driver_name, lgh_primary_trailer AS trailer, bill_to, order_number, leg_number,
    mov_number AS move_number, stop_count, start_date, cmp_id_start AS start_location, start_city_state,
    strftime(lgh_rstartdate, {REPORT_TIME_FORMAT_SQL}) AS pickup_date, cmp_id_rstart AS shipper, shipper_city_state,
    strftime(lgh_renddate, {REPORT_TIME_FORMAT_SQL}) AS delivery_date, cmp_id_rend AS consignee, delivery_city_state,
    strftime(lgh_enddate, {REPORT_TIME_FORMAT_SQL}) AS end_date, cmp_id_end AS end_location, end_city_state,
    lgh_miles AS leg_miles, ref_number, lgh_updatedby AS update_user, lgh_updatedon AS last_update,
    fleet_manager"""
SUMMARY_FIELDS = """
    tractor_branch, fleet_manager, tractor, driver_name, order_number, missing_order, start_date,
    missing_start, missing_end, miles"""

REPORTING_WEEK = """
WITH days AS (SELECT DISTINCT lgh_startdate::DATE AS as_of FROM legheader WHERE lgh_startdate IS NOT NULL),
runs AS (
    SELECT as_of, dayofweek(as_of)::INT + 1 AS weekday,
        as_of - (weekday - 1) - CASE WHEN weekday < 4 THEN 7 ELSE 0 END AS week_start,
        week_start + 6 AS week_end
    FROM days
)
SELECT *, strftime(as_of, '%Y.%m.%d') AS day_key, (as_of - DATE '1900-01-01')::INT AS day_number,
    (SELECT count(*) FROM legheader WHERE lgh_startdate::DATE BETWEEN week_start AND week_end) AS week_legs
FROM runs"""

SCOPE_LEGS = f"WITH {_WEEK_AUDIT_CTES} SELECT {LEG_COLUMN_LIST}, tractor_branch AS trc_branch FROM audited"

ENRICH_LEGS = f"WITH {_WEEK_AUDIT_CTES} SELECT {DESCRIPTIVE_FIELDS} FROM audited"

FLAG_GAPS = f"""
WITH {_WEEK_AUDIT_CTES}
SELECT leg_number, driver_name, end_city_state, nxt.leg_number AS next_leg_number,
    nxt.start_city_state AS next_start_city_state, {GAP_FIELDS}
FROM flagged"""

GAP_DETAIL = (
    f"WITH {_WEEK_AUDIT_CTES} SELECT {DESCRIPTIVE_FIELDS}, {GAP_FIELDS} FROM detail"
)

GAP_DETAIL_SORTED = f"""
WITH {_WEEK_AUDIT_CTES}
SELECT row_number() OVER (ORDER BY driver_name NULLS FIRST, lgh_startdate, lgh_number) AS row_no,
    {DESCRIPTIVE_FIELDS}, {GAP_FIELDS}
FROM detail"""

GAP_SUMMARY = f"""
WITH {_WEEK_AUDIT_CTES}
SELECT row_number() OVER (ORDER BY tractor_branch, driver_name, lgh_startdate, lgh_number) AS row_no,
    {SUMMARY_FIELDS}
FROM reported"""

GAP_MILES = f"WITH {_WEEK_AUDIT_CTES} SELECT leg_number, missing_start, missing_end, miles FROM reported"

GAP_COUNT = f"WITH {_WEEK_AUDIT_CTES} SELECT count(*) AS gap_count FROM reported"

FLAGGED_ORDERS = f"""
WITH {_WEEK_AUDIT_CTES},
counted AS (
    SELECT missing_order, nxt.bill_to AS bill_to, nxt.ref_number AS ref_number, count(*) AS gap_count
    FROM reported GROUP BY ALL
)
SELECT *, (SELECT count(*) FROM audited WHERE order_number = missing_order) AS leg_count FROM counted"""

DRIVER_GAP_TRACE = f"""
WITH {_WEEK_AUDIT_CTES}
SELECT row_number() OVER (ORDER BY driver_name, lgh_startdate, lgh_number) AS row_no,
    driver_name, leg_number, order_number, start_date, start_city_state, end_city_state, {GAP_FIELDS}
FROM detail WHERE driver_name IN ('D0000001', 'D0000002', 'D0000003', 'D0000004', 'POOL')"""

GAPS_IGNORING_CASE = f"""
WITH {_WEEK_AUDIT_CTES}
SELECT leg_number, driver_name, {GAP_FIELDS}
FROM reported WHERE rtrim(lower(missing_start), ' ') <> rtrim(lower(missing_end), ' ')"""
