"""Shared DuckDB CTEs that the ``*_sql`` modules use to define each job's results.

They favor readability over scalability: all lookups run first, followed by standard window functions.
"""

from deadhead.schemas import LEG_COLUMNS, LEGHEADER, TEXT, TIME

LEG_COLUMN_LIST = ", ".join(LEG_COLUMNS)
REPORT_TIME_FORMAT_SQL = "'%m/%d/%Y %H:%M'"

LABELS_CTE = "labels AS (SELECT *, cty_name || ', ' || cty_state AS label FROM city)"


def audit(
    legs_table: str = "legheader",
    week: str | None = None,
    keys: str = "lgh_driver1, week_start",
) -> str:
    """Build the ``legs``, ``audited``, ``paired``, ``gaps``, ``reported``, ``flagged`` and ``detail`` CTEs.

    Covers the week starting on ``week``, or all weeks if omitted. Leg sequences are partitioned by ``keys``.
    """
    week_filter = f"week_start = DATE '{week}'" if week else "week_start IS NOT NULL"
    return f"""{LABELS_CTE},
legs AS (
    SELECT l.*,
        l.lgh_number AS leg_number, l.lgh_driver1 AS driver_name, l.lgh_tractor AS tractor,
        l.lgh_startdate::DATE - dayofweek(l.lgh_startdate)::INT AS week_start,
        strftime(l.lgh_startdate, {REPORT_TIME_FORMAT_SQL}) AS start_date,
        t.trc_number, t.trc_branch AS tractor_branch, m.mpp_teamleader AS fleet_manager,
        o.ord_hdrnumber AS order_number, o.ord_billto AS bill_to, o.ord_refnum AS ref_number,
        coalesce(o.ord_stopcount, 0) AS stop_count,
        (SELECT label FROM labels WHERE cty_code = l.lgh_startcity) AS start_city_state,
        (SELECT label FROM labels WHERE cty_code = l.lgh_endcity) AS end_city_state,
        (SELECT label FROM labels WHERE cty_code = o.ord_origincity) AS shipper_city_state,
        (SELECT label FROM labels WHERE cty_code = o.ord_destcity) AS delivery_city_state
    FROM {legs_table} l
    LEFT JOIN tractorprofile t ON t.trc_number = l.lgh_tractor
    LEFT JOIN manpowerprofile m ON m.mpp_id = l.lgh_driver1
    LEFT JOIN orderheader o ON o.ord_hdrnumber = l.ord_hdrnumber
),
audited AS (
    SELECT * FROM legs
    WHERE {week_filter} AND lgh_outstatus = 'CMP'
        AND tractor_branch IN ('570', '571', '572', '573', '574', '580', '581')
),
paired AS (
    SELECT *, end_city_state <> nxt.start_city_state AS is_gap
    FROM (
        SELECT *, CASE WHEN {keys.split(",")[0]} IS NOT NULL THEN lead(audited) OVER in_order END AS nxt
        FROM audited
        WINDOW in_order AS (PARTITION BY {keys} ORDER BY lgh_startdate, lgh_number)
    )
),
gaps AS (
    SELECT paired.*, nxt.order_number AS missing_order, miles,
        end_city_state AS missing_start, nxt.start_city_state AS missing_end
    FROM paired LEFT JOIN lane_miles ON origin = end_city_state AND destination = nxt.start_city_state
    WHERE is_gap
),
reported AS (SELECT * FROM gaps WHERE missing_order <> 0),
flagged AS (
    SELECT * FROM gaps
    UNION ALL BY NAME
    SELECT *, 0 AS missing_order, '' AS missing_start, '' AS missing_end FROM paired WHERE is_gap IS NOT TRUE
),
detail AS (
    SELECT * FROM flagged f
    WHERE missing_order <> 0
        OR EXISTS (FROM reported r WHERE r.missing_order = f.order_number AND r.week_start = f.week_start)
)"""


def replica(condition: str = "true") -> str:
    """Build the ``replica`` CTE by applying the changes that match ``condition`` to legheader."""
    return f"""deciding AS (
    SELECT * FROM leg_changes WHERE {condition}
    QUALIFY row_number() OVER (PARTITION BY lgh_number ORDER BY change_id DESC) = 1
),
replica AS (
    SELECT *, NULL::BIGINT AS last_change_id FROM legheader ANTI JOIN deciding USING (lgh_number)
    UNION ALL
    SELECT {LEG_COLUMN_LIST}, change_id FROM deciding WHERE change_op <> 'D'
)"""


def _cast_field_sql(position: int) -> str:
    column = LEGHEADER[position - 1]
    raw_field = f"fields[{position}]"
    if column.dataType == TEXT:
        return f"nullif({raw_field}, '') AS {column.name}"
    if column.dataType == TIME:
        cast_expr = f"try_cast({raw_field} AS TIMESTAMP)"
        format_check = f"length({raw_field}) = 23 AND {raw_field} >= '0001' AND strftime({cast_expr}, '%Y-%m-%d %H:%M:%S.%g') = {raw_field}"
    else:
        cast_expr = f"try_cast({raw_field} AS {column.dataType.simpleString()})"
        format_check = f"regexp_full_match({raw_field}, '-?[0-9]+')"
    return f"CASE WHEN {format_check} THEN {cast_expr} END AS {column.name}"


def _first_invalid_column_sql(times: bool) -> str:
    when_clauses = (
        f"WHEN fields[{position}] <> '' AND {column.name} IS NULL THEN '{column.name}'"
        for position, column in enumerate(LEGHEADER, 1)
        if column.dataType != TEXT and (column.dataType == TIME) == times
    )
    return f"CASE {' '.join(when_clauses)} END"


# ``lines``: each export line with typed columns and a validation result. ``newest``: the latest valid line per leg.
PARSED_EXTRACT_CTES = f"""typed AS (
    SELECT *, {", ".join(_cast_field_sql(position) for position in range(1, 21))}
    FROM (SELECT *, string_split(raw_line, '|') AS fields FROM leg_extract)
),
lines AS (
    SELECT *, {_first_invalid_column_sql(times=False)} AS bad_number, {_first_invalid_column_sql(times=True)} AS bad_time,
        CASE
            WHEN starts_with(raw_line, 'lgh_number|') THEN 'header'
            WHEN coalesce(replace(raw_line, ' ', ''), '') = '' THEN 'blank'
            WHEN len(fields) <> 20 THEN 'field_count'
            WHEN fields[1] = '' THEN 'no_key'
            WHEN bad_number IS NOT NULL THEN 'bad_number'
            WHEN bad_time IS NOT NULL THEN 'bad_time'
            ELSE 'loaded'
        END AS verdict
    FROM typed
),
newest AS (
    SELECT {LEG_COLUMN_LIST}, line_id FROM lines WHERE verdict = 'loaded'
    QUALIFY row_number() OVER (PARTITION BY lgh_number ORDER BY lgh_updatedon DESC NULLS LAST, line_id DESC) = 1
)"""
