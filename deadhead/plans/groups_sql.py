"""DuckDB reference queries for `deadhead.plans.groups`, using brute-force pairwise comparison."""

LINKED_ORDER_GROUPS = """
WITH RECURSIVE legs AS (SELECT ord_hdrnumber AS id, mov_number FROM legheader WHERE ord_hdrnumber <> 0),
links AS (SELECT DISTINCT a.id AS one, b.id AS other FROM legs a JOIN legs b USING (mov_number)),
reach AS (
    SELECT id AS order_number, id FROM legs
    UNION
    SELECT order_number, other FROM reach JOIN links ON one = id
)
SELECT order_number, min(id) AS group_id, count(DISTINCT id) AS group_orders, count(*) AS group_legs
FROM reach JOIN legs USING (id) GROUP BY ALL"""

CITY_MERGE_GROUPS = """
WITH RECURSIVE folded AS (
    SELECT cty_code, trim(lower(cty_name), ' ') AS name, trim(lower(cty_state), ' ') AS state,
        cty_latitude AS latitude, cty_longitude AS longitude
    FROM city WHERE isfinite(cty_latitude) AND isfinite(cty_longitude)
),
near AS (
    SELECT a.cty_code AS one, b.cty_code AS other, a.name AS x, b.name AS y,
        unnest(range(length(a.name) + 1)) AS common
    FROM folded a JOIN folded b USING (state)
    WHERE abs(a.latitude - b.latitude) < 0.125 AND abs(a.longitude - b.longitude) < 0.125
),
links AS (
    SELECT DISTINCT one, other FROM near
    WHERE left(x, common) = left(y, common)
        AND (x[common + 2:] IN (y[common + 1:], y[common + 2:]) OR x[common + 1:] = y[common + 2:])
),
reach AS (
    SELECT cty_code, cty_code AS member FROM city
    UNION
    SELECT cty_code, other FROM reach JOIN links ON one = member
),
uses AS (
    SELECT cty_code AS code,
        (SELECT count(*) FROM legheader WHERE lgh_startcity = cty_code)
            + (SELECT count(*) FROM legheader WHERE lgh_endcity = cty_code) AS legs
    FROM city
)
SELECT cty_code, first(member ORDER BY legs DESC, member) AS main_code, count(*) AS group_size,
    max(legs) FILTER (member = cty_code) AS leg_uses
FROM reach JOIN uses ON code = member GROUP BY ALL"""
