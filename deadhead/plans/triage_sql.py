"""DuckDB SQL equivalents of `deadhead.plans.triage`, using default parameters."""

from deadhead.operators.audit_sql import audit
from deadhead.plans.groups_sql import CITY_MERGE_GROUPS
from deadhead.plans.mileage_sql import GAP_IMPLIED_SPEED, GAP_MILES_FALLBACK
from deadhead.plans.quality_sql import DUPLICATE_LEGS

GAPS_WITH_HIDDEN_LEGS = f"""
WITH {audit()},
hidden AS (SELECT * FROM legs ANTI JOIN audited USING (leg_number))
SELECT g.leg_number, g.driver_name, count(*) AS hidden_legs,
    first(h.leg_number ORDER BY h.lgh_startdate, h.leg_number) AS first_hidden_leg,
    coalesce(
        first(h.start_city_state = missing_start ORDER BY h.lgh_startdate, h.leg_number)
            AND last(h.end_city_state = missing_end ORDER BY h.lgh_startdate, h.leg_number),
        false
    ) AS bridged
FROM gaps g JOIN hidden h ON h.driver_name = g.driver_name AND h.week_start = g.week_start
WHERE (h.lgh_startdate, h.leg_number) > (g.lgh_startdate, g.leg_number)
    AND (h.lgh_startdate, h.leg_number) < (g.nxt.lgh_startdate, g.nxt.leg_number)
GROUP BY ALL"""

GAPS_DRIVEN_BY_OTHERS = f"""
WITH {audit()}
SELECT g.leg_number, g.driver_name, g.tractor, count(*) AS other_legs,
    first(o.leg_number ORDER BY o.lgh_startdate, o.leg_number) AS first_other_leg,
    first(o.driver_name ORDER BY o.lgh_startdate, o.leg_number) AS first_other_driver
FROM gaps g JOIN audited o ON o.tractor = g.tractor
WHERE o.driver_name IS DISTINCT FROM g.driver_name
    AND o.lgh_startdate > g.lgh_startdate AND o.lgh_startdate < g.nxt.lgh_startdate
GROUP BY ALL"""

GAP_TRIAGE = f"""
WITH {audit()},
originals AS (SELECT leg_number AS copy, kept_leg FROM ({DUPLICATE_LEGS})),
places AS ({CITY_MERGE_GROUPS})
SELECT week_start, leg_number, g.driver_name, g.missing_start, g.missing_end, best.miles, miles_source,
    CASE
        WHEN next_one.kept_leg = coalesce(this_one.kept_leg, leg_number) THEN 'duplicate_leg'
        WHEN departed.main_code = reached.main_code THEN 'same_place'
        WHEN bridged THEN 'hidden_legs'
        WHEN other_legs > 0 THEN 'driven_by_other'
        WHEN idle_hours <= 0 OR best.miles / idle_hours > 80 THEN 'no_time'
        ELSE 'unpaid_drive'
    END AS cause
FROM gaps g
JOIN ({GAP_MILES_FALLBACK}) best USING (leg_number)
JOIN ({GAP_IMPLIED_SPEED}) USING (leg_number)
LEFT JOIN ({GAPS_WITH_HIDDEN_LEGS}) USING (leg_number)
LEFT JOIN ({GAPS_DRIVEN_BY_OTHERS}) USING (leg_number)
LEFT JOIN originals this_one ON this_one.copy = leg_number
LEFT JOIN originals next_one ON next_one.copy = nxt.leg_number
JOIN places departed ON departed.cty_code = lgh_endcity
JOIN places reached ON reached.cty_code = nxt.lgh_startcity"""
