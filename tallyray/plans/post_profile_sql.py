"""DuckDB reference queries for the profiling jobs. Tests compare job output against their results."""

from tallyray.plans.post_cleaning_sql import CODES, POSTS

_CELLS = f"""
WITH {POSTS},
cells AS (
    SELECT row_id, name, x, min(x) OVER c AS lo, max(x) OVER c AS hi
    FROM p UNPIVOT INCLUDE NULLS (x FOR name IN (page_total_likes, {CODES}, total_reach, total_interactions))
    WINDOW c AS (PARTITION BY name)
),
binned AS (
    SELECT *, CASE WHEN lo = hi THEN 1 ELSE least(30, floor(30 * (x - lo) / (hi - lo)) + 1) END::INT AS bin
    FROM cells WHERE x IS NOT NULL
),
outcomes AS (SELECT * FROM binned WHERE name IN ('total_reach', 'total_interactions')),
targets AS (SELECT row_id, bin AS interactions_bin FROM binned WHERE name = 'total_interactions')"""

# Expects a `measured` relation and defines `bucketed`, which adds the quintile of column `y`.
QUINTILE_BUCKETS = """
ordered AS (SELECT list(y ORDER BY y) AS ys, count(*) - 1 AS last FROM measured WHERE y IS NOT NULL),
edges AS (
    SELECT DISTINCT ys[pos // 5 + 1] + (ys[(pos + 4) // 5 + 1] - ys[pos // 5 + 1]) * (pos % 5) / 5 AS edge
    FROM (SELECT ys, last * unnest(range(6)) AS pos FROM ordered)
),
buckets AS (
    SELECT (row_number() OVER rising - 1)::INT AS quintile, lag(edge) OVER rising AS lower_edge, edge AS upper_edge
    FROM edges WINDOW rising AS (ORDER BY edge) QUALIFY quintile > 0
),
bucketed AS (SELECT * FROM measured LEFT JOIN buckets ON y <= upper_edge AND (y > lower_edge OR quintile = 1))"""

POST_EXPLORATION_REPORT = f"""{_CELLS}
SELECT name AS column_name, count(*) AS n_rows, count(*) - count(x) AS n_missing, count(DISTINCT x) AS n_distinct,
       min(x) AS min_value, max(x) AS max_value, avg(x) AS mean, stddev_samp(x) AS sd,
       nullif(corr(x, total_interactions), 'nan') AS target_r
FROM cells JOIN p USING (row_id) GROUP BY name
"""

POST_VALUE_COUNTS = f"""
WITH {POSTS}
SELECT attribute, value, count(*) AS n, n / sum(n) OVER (PARTITION BY attribute) AS share,
       row_number() OVER (PARTITION BY attribute ORDER BY n DESC, value)::INT AS place
FROM (UNPIVOT p ON {CODES} INTO NAME attribute VALUE value) GROUP BY attribute, value
"""

SPARSE_CODE_COUNTS = """
SELECT 'post_hour' AS attribute, value, (SELECT count(*) FROM posts WHERE post_hour = value) AS n
FROM (SELECT unnest([0, 1, 15, 16, 17, 18, 19, 20, 22, 23]) AS value)
UNION ALL SELECT 'type', 3, count(*) FROM posts WHERE type = 3
"""

POST_CORRELATIONS = f"""{_CELLS}
SELECT a.name AS column_a, b.name AS column_b, count(a.x + b.x) AS n, nullif(corr(a.x, b.x), 'nan') AS r
FROM cells a JOIN cells b USING (row_id) GROUP BY ALL
"""

OUTCOME_HISTOGRAMS = f"""{_CELLS},
widened AS (SELECT name, x, if(lo = hi, lo - 0.5, lo) AS low, if(lo = hi, 1, hi - lo) AS span FROM outcomes),
counts AS (
    SELECT name, least(30, floor(30 * (x - low) / span) + 1)::INT AS bin, count(*) AS n FROM widened GROUP BY ALL
),
grid AS (SELECT *, unnest(range(1, 31))::INT AS bin FROM (SELECT DISTINCT name, low, span FROM widened))
SELECT name AS outcome, bin, low + (bin - 1) * span / 30 AS lower_edge, low + bin * span / 30 AS upper_edge,
       coalesce(n, 0) AS n
FROM grid LEFT JOIN counts USING (name, bin)
"""

OUTCOME_DENSITY = f"""{_CELLS},
curves AS (
    SELECT name, lo, hi, count(*) AS n, stddev_samp(x) * pow(n, -0.2) AS h FROM outcomes WHERE lo < hi GROUP BY ALL
),
points AS (
    SELECT *, lo + point_no * (hi - lo) / 199 AS spot FROM (SELECT *, unnest(range(200)) AS point_no FROM curves)
),
heights AS (
    SELECT name, point_no, spot, n, lo, hi, avg(exp(-pow((spot - x) / h, 2) / 2) / (h * sqrt(2 * pi()))) AS height
    FROM points JOIN outcomes USING (name, lo, hi) GROUP BY ALL
)
SELECT name AS outcome, point_no::INT AS point_no, spot AS x, if(height < 1e-15, 0, height) AS density,
       density * n * (hi - lo) / 30 AS expected_count
FROM heights
"""

FEATURE_TARGET_GRID = f"""{_CELLS}
SELECT name AS feature, bin AS feature_bin, interactions_bin, count(*) AS n
FROM binned JOIN targets USING (row_id) WHERE name NOT IN ('total_reach', 'total_interactions') GROUP BY ALL
"""

LIKES_GRID_BY_ATTRIBUTE = f"""{_CELLS}
SELECT attribute, value, bin AS likes_bin, interactions_bin, count(*) AS n
FROM (UNPIVOT p ON {CODES} INTO NAME attribute VALUE value) JOIN targets USING (row_id) JOIN binned USING (row_id)
WHERE name = 'page_total_likes' GROUP BY ALL
"""

INTERACTION_QUINTILES = f"""
WITH measured AS (SELECT row_id, total_interactions AS y FROM posts), {QUINTILE_BUCKETS}
SELECT row_id, y AS total_interactions, quintile, lower_edge, upper_edge FROM bucketed
"""
