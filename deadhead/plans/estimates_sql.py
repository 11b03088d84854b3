"""DuckDB reference query for the only exact result in `deadhead.plans.estimates`."""

from deadhead.operators.audit_sql import audit

APPROX_FREQUENT_LANES = f"""
WITH {audit()}
SELECT missing_start AS origin, missing_end AS destination, count(*) AS gap_estimate,
    (sum(count(*)) OVER ())::BIGINT AS total_gaps
FROM gaps GROUP BY missing_start, missing_end QUALIFY gap_estimate > 0.005 * total_gaps"""
