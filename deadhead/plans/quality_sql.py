"""DuckDB SQL equivalents of the `deadhead.plans.quality` jobs, with default parameters."""

from deadhead.operators.audit_sql import audit

LOOKUP_KEY_CHECK = """
WITH keys AS (
    SELECT 'legheader' AS table_name, lgh_number::TEXT AS one, '' AS two FROM legheader
    UNION ALL SELECT 'orderheader', ord_hdrnumber::TEXT, '' FROM orderheader
    UNION ALL SELECT 'tractorprofile', trc_number, '' FROM tractorprofile
    UNION ALL SELECT 'manpowerprofile', mpp_id, '' FROM manpowerprofile
    UNION ALL SELECT 'city', cty_code::TEXT, '' FROM city
    UNION ALL SELECT 'lane_miles', origin, destination FROM lane_miles
),
filled AS (SELECT * FROM keys WHERE one IS NOT NULL AND two IS NOT NULL),
repeated AS (SELECT table_name FROM filled GROUP BY table_name, one, two HAVING count(*) > 1),
loose AS (
    SELECT table_name FROM filled
    GROUP BY table_name, rtrim(lower(one), ' '), rtrim(lower(two), ' ') HAVING count(*) > 1
)
SELECT name AS table_name,
    (SELECT count(*) FROM keys WHERE keys.table_name = name) AS row_count,
    (SELECT count(*) FROM keys WHERE keys.table_name = name AND one || two IS NULL) AS null_keys,
    (SELECT count(*) FROM repeated WHERE repeated.table_name = name) AS repeated_keys,
    (SELECT count(*) FROM loose WHERE loose.table_name = name) AS loose_repeated_keys,
    name NOT IN (SELECT table_name FROM keys WHERE one || two IS NULL UNION ALL FROM repeated) AS passed
FROM unnest(['legheader', 'orderheader', 'tractorprofile', 'manpowerprofile', 'city', 'lane_miles']) t(name)"""

UNMATCHED_LOOKUP_KEYS = """
WITH legs AS (SELECT * FROM legheader LEFT JOIN orderheader USING (ord_hdrnumber)),
unmatched AS (
    SELECT 'order' AS lookup, ord_hdrnumber::TEXT AS key_value, lgh_number
    FROM legheader ANTI JOIN orderheader USING (ord_hdrnumber)
    UNION ALL
    SELECT 'tractor', lgh_tractor, lgh_number FROM legs ANTI JOIN tractorprofile ON trc_number = lgh_tractor
    UNION ALL
    SELECT 'driver', lgh_driver1, lgh_number FROM legs ANTI JOIN manpowerprofile ON mpp_id = lgh_driver1
    UNION ALL
    SELECT 'start_city', lgh_startcity::TEXT, lgh_number FROM legs ANTI JOIN city ON cty_code = lgh_startcity
    UNION ALL
    SELECT 'end_city', lgh_endcity::TEXT, lgh_number FROM legs ANTI JOIN city ON cty_code = lgh_endcity
    UNION ALL
    SELECT 'origin_city', ord_origincity::TEXT, lgh_number FROM legs ANTI JOIN city ON cty_code = ord_origincity
    UNION ALL
    SELECT 'dest_city', ord_destcity::TEXT, lgh_number FROM legs ANTI JOIN city ON cty_code = ord_destcity
)
SELECT lookup, key_value, count(*) AS leg_count, min(lgh_number) AS first_leg
FROM unmatched WHERE key_value IS NOT NULL GROUP BY ALL"""

VALIDATE_LEGS = f"""
WITH {audit()},
tested AS (
    SELECT leg_number, driver_name, lgh_updatedby AS update_user,
        driver_name IS NULL AS no_driver,
        lgh_startdate IS NULL AS no_start_time,
        tractor_branch IS NULL AS no_branch,
        start_city_state IS NULL AS no_start_label,
        end_city_state IS NULL AS no_end_label,
        lgh_enddate < lgh_startdate AS ends_before_start,
        driver_name IS NOT NULL AND lgh_startdate IS NOT NULL
            AND count(*) OVER (PARTITION BY driver_name, lgh_startdate) > 1 AS tied_start
    FROM legs WHERE lgh_outstatus = 'CMP'
)
SELECT leg_number, rule, driver_name, update_user
FROM tested UNPIVOT (
    broken FOR rule IN (
        no_driver, no_start_time, no_branch, no_start_label, no_end_label, ends_before_start, tied_start
    )
)
WHERE broken"""

OVERLAPPING_LEGS = f"""
WITH {audit()},
busy AS (
    SELECT *, max(CASE WHEN lgh_enddate < DATE '2049-12-31' THEN {{ends: lgh_enddate, leg: leg_number}} END) OVER (
        PARTITION BY driver_name ORDER BY lgh_startdate, leg_number
        ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
    ) AS longest
    FROM audited WHERE driver_name IS NOT NULL
)
SELECT leg_number, driver_name, lgh_startdate AS start_time, longest.ends AS busy_until, longest.leg AS blocking_leg
FROM busy WHERE lgh_startdate < longest.ends"""

DUPLICATE_LEGS = """
SELECT lgh_number AS leg_number, min(lgh_number) OVER alike AS kept_leg, lgh_driver1 AS driver_name,
    lgh_startdate AS start_time, count(*) OVER alike AS copies
FROM legheader WHERE lgh_outstatus = 'CMP' AND lgh_driver1 IS NOT NULL AND lgh_startdate IS NOT NULL
WINDOW alike AS (PARTITION BY lgh_driver1, lgh_startdate, lgh_tractor, ord_hdrnumber, lgh_startcity, lgh_endcity)
QUALIFY lgh_number > kept_leg"""

ORDER_DESTINATION_CHECK = f"""
WITH {audit()}
SELECT order_number, bill_to, count(*) OVER (PARTITION BY order_number) AS leg_count, leg_number AS last_leg,
    end_city_state, delivery_city_state
FROM legs WHERE order_number <> 0 AND lgh_outstatus = 'CMP' AND lgh_startdate IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY order_number ORDER BY lgh_startdate DESC, leg_number DESC) = 1
    AND end_city_state <> delivery_city_state"""
