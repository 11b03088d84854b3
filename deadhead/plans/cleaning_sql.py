"""DuckDB reference query for `deadhead.plans.cleaning`."""

from deadhead.plans.groups_sql import CITY_MERGE_GROUPS
from deadhead.plans.quality_sql import DUPLICATE_LEGS
from deadhead.schemas import LEG_COLUMNS

_CANONICAL_ID_TEMPLATE = """coalesce(
    (SELECT if(count(*) = 1, min({1}), NULL) FROM {2} WHERE rtrim(lower({1}), ' ') = rtrim(lower({0}), ' ')), {0}
) AS {0}"""
_CANONICAL_CITY_TEMPLATE = (
    "coalesce((SELECT main_code FROM places WHERE cty_code = {0}), {0}) AS {0}"
)
_VALID_TIME_TEMPLATE = (
    "if({0} >= '1950-01-02' AND {0} < '2049-12-31', {0}, NULL) AS {0}"
)

CLEAN_LEG_TABLE = f"""
WITH places AS MATERIALIZED ({CITY_MERGE_GROUPS}),
repaired AS (
    SELECT * REPLACE (
        if(rtrim(lower(lgh_outstatus), ' ') = 'cmp', 'CMP', lgh_outstatus) AS lgh_outstatus,
        {_CANONICAL_ID_TEMPLATE.format("lgh_driver1", "mpp_id", "manpowerprofile")},
        {_CANONICAL_ID_TEMPLATE.format("lgh_tractor", "trc_number", "tractorprofile")},
        {", ".join(map(_CANONICAL_CITY_TEMPLATE.format, ["lgh_startcity", "lgh_endcity"]))},
        {", ".join(map(_VALID_TIME_TEMPLATE.format, ["lgh_startdate", "lgh_rstartdate", "lgh_renddate", "lgh_enddate"]))}
    ) FROM legheader
)
SELECT r.*, {" + ".join(f"(r.{name} IS DISTINCT FROM l.{name})::INT" for name in LEG_COLUMNS)} AS repair_count
FROM repaired r JOIN legheader l USING (lgh_number)
WHERE lgh_number NOT IN (SELECT leg_number FROM ({DUPLICATE_LEGS.replace("legheader", "repaired")}))"""
