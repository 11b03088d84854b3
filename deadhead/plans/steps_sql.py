"""DuckDB SQL equivalents of `deadhead.plans.steps`, using the dates from `deadhead.sample_runs`."""

from deadhead.operators.audit_sql import LABELS_CTE, REPORT_TIME_FORMAT_SQL, audit

SCAN_LEGS = "SELECT * FROM legheader"

FILTER_WEEK = """
SELECT lgh_number AS leg_number, lgh_startdate AS start_time
FROM legheader WHERE lgh_startdate::DATE BETWEEN DATE '2024-01-14' AND DATE '2024-01-20'"""

FILTER_BRANCH = f"""
WITH {audit()}
SELECT leg_number, tractor, tractor_branch
FROM legs WHERE tractor_branch IN ('570', '571', '572', '573', '574', '580', '581')"""

FILTER_STATUS = "SELECT lgh_number AS leg_number, lgh_outstatus AS status FROM legheader WHERE status = 'CMP'"

FILTER_DRIVER = """
SELECT lgh_number AS leg_number, lgh_driver1 AS driver_name
FROM legheader WHERE lgh_driver1 IN ('D0000001', 'D0000002', 'D0000003', 'D0000004', 'POOL')"""

JOIN_TRACTOR = f"WITH {audit()} SELECT leg_number, tractor, tractor_branch FROM legs"

JOIN_DRIVER = f"WITH {audit()} SELECT leg_number, driver_name, fleet_manager FROM legs"

JOIN_ORDER = f"""
WITH {audit()}
SELECT leg_number, ord_hdrnumber AS leg_order, order_number, bill_to, stop_count, ref_number FROM legs"""

JOIN_LEG_CITIES = (
    f"WITH {audit()} SELECT leg_number, start_city_state, end_city_state FROM legs"
)

JOIN_ORDER_CITIES = f"""
WITH {audit()} SELECT leg_number, order_number, shipper_city_state, delivery_city_state FROM legs"""

CITY_LABEL = f"""
WITH {LABELS_CTE}
SELECT cty_code, label AS city_state, count(lgh_number) AS legs_in
FROM labels LEFT JOIN legheader ON lgh_endcity = cty_code GROUP BY ALL"""

NEXT_LEG = f"""
WITH {audit()}
SELECT week_start, leg_number, driver_name, nxt.leg_number AS next_leg_number,
    nxt.start_city_state AS next_start_city_state, nxt.order_number AS next_order_number
FROM paired"""

FORMAT_TIMES = f"""
SELECT lgh_number AS leg_number,
    strftime(lgh_startdate, {REPORT_TIME_FORMAT_SQL}) AS start_date, strftime(lgh_rstartdate, {REPORT_TIME_FORMAT_SQL}) AS pickup_date,
    strftime(lgh_renddate, {REPORT_TIME_FORMAT_SQL}) AS delivery_date, strftime(lgh_enddate, {REPORT_TIME_FORMAT_SQL}) AS end_date,
    strftime(lgh_startdate, '%Y.%m.%d') AS day_key
FROM legheader"""

DATE_ARITHMETIC = """
SELECT lgh_number AS leg_number, dayofweek(lgh_startdate)::INT + 1 AS weekday,
    (lgh_startdate::DATE - DATE '1900-01-01')::INT AS day_number, lgh_startdate::DATE AS start_day,
    start_day + 1 - weekday AS week_start, start_day + 7 - weekday AS week_end,
    week_start - 7 AS previous_week_start, week_start + 7 AS next_week_start
FROM legheader"""
