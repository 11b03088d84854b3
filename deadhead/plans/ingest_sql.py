"""DuckDB SQL equivalents of the `deadhead.plans.ingest` jobs."""

from deadhead.operators.audit_sql import PARSED_EXTRACT_CTES, replica

LEG_EXTRACT_REJECTS = f"""
WITH {PARSED_EXTRACT_CTES}
SELECT line_id, file_name, raw_line, verdict AS reason,
    CASE verdict WHEN 'bad_number' THEN bad_number WHEN 'bad_time' THEN bad_time END AS bad_column
FROM lines WHERE verdict NOT IN ('header', 'loaded')"""

LOAD_LEG_EXTRACT = f"WITH {PARSED_EXTRACT_CTES} SELECT * FROM newest"

UPSERT_LEG_EXTRACT = f"""
WITH {PARSED_EXTRACT_CTES},
taken AS (
    SELECT n.* EXCLUDE (line_id), CASE WHEN l.lgh_number IS NULL THEN 'inserted' ELSE 'updated' END AS action
    FROM newest n LEFT JOIN legheader l ON l.lgh_number = n.lgh_number
    WHERE l.lgh_number IS NULL OR n.lgh_updatedon > coalesce(l.lgh_updatedon, '-infinity')
)
SELECT * FROM taken UNION ALL SELECT *, 'kept' FROM legheader ANTI JOIN taken USING (lgh_number)"""

MERGE_LEG_CHANGES = f"WITH {replica()} SELECT * FROM replica"

LEG_VERSION_HISTORY = """
WITH entries AS (
    SELECT DISTINCT *, changed_at AS valid_from FROM leg_changes
    UNION ALL BY NAME
    SELECT *, lgh_updatedon AS valid_from FROM legheader
),
ended AS (
    SELECT *, lead(valid_from) OVER (PARTITION BY lgh_number ORDER BY change_id NULLS FIRST) AS valid_to
    FROM entries
)
SELECT lgh_number, (row_number() OVER (PARTITION BY lgh_number ORDER BY change_id NULLS FIRST))::INT AS version,
    change_id, valid_from, valid_to,
    lgh_driver1, lgh_tractor, lgh_startdate, lgh_startcity, lgh_endcity, lgh_miles, lgh_outstatus
FROM ended WHERE change_op IS DISTINCT FROM 'D'"""
