"""DuckDB SQL equivalents of the final results of `deadhead.streaming.feeds`."""

from deadhead.operators.audit_sql import PARSED_EXTRACT_CTES, replica

STREAM_LEG_REPLICA = f"WITH {replica()} SELECT * FROM replica"

STREAM_EXTRACT_LOAD = f"""
WITH {PARSED_EXTRACT_CTES}
SELECT file_name, count(*) AS line_count, count(*) FILTER (verdict = 'header') AS header_lines,
    count(*) FILTER (verdict = 'loaded') AS loaded_lines,
    line_count - header_lines - loaded_lines AS rejected_lines,
    count(DISTINCT lgh_number) FILTER (verdict = 'loaded') AS leg_count,
    max(lgh_updatedon) FILTER (verdict = 'loaded') AS newest_update
FROM lines GROUP BY file_name"""
