"""DuckDB reference queries for the scaling and per-page jobs. Tests compare job output against their results."""

from tallyray.plans.post_cleaning_sql import CODES, STAGES

_Z_SCORES = f"""{STAGES},
used AS (
    SELECT *, CASE WHEN row_number() OVER (ORDER BY md5('42:' || row_id)) <= count(*) OVER () * 4 // 5
                   THEN 'train' ELSE 'test' END AS split
    FROM cleaned WHERE list_count([page_total_likes, {CODES}]) = 7
),
z_scores AS (
    SELECT row_id, split, name, x,
           (x - avg(x) FILTER (split = 'train') OVER c) / nullif(stddev_samp(x) FILTER (split = 'train') OVER c, 0) AS z
    FROM (UNPIVOT used ON total_interactions, page_total_likes, {CODES} INTO NAME name VALUE x)
    WINDOW c AS (PARTITION BY name)
)"""

STANDARDIZE_POSTS = f"""{_Z_SCORES}
SELECT row_id, split,
       list(z ORDER BY strpos('page_total_likes, {CODES}', name)) FILTER (name <> 'total_interactions') AS features,
       max(z) FILTER (name = 'total_interactions') AS target
FROM z_scores GROUP BY row_id, split
"""

SCALING_DRIFT = f"""{_Z_SCORES}
SELECT split, name AS column_name, count(*) AS n, avg(x) AS raw_mean, stddev_samp(x) AS raw_sd,
       if(abs(avg(z)) <= 1e-9, 0, avg(z)) AS z_mean, stddev_samp(z) AS z_sd
FROM z_scores GROUP BY split, name
"""

LIKES_LINE_PER_PAGE = """
WITH fitted AS (
    SELECT page_id, page_total_likes AS x, total_interactions AS y,
           CASE WHEN min(x) OVER page < max(x) OVER page THEN regr_slope(y, x) OVER page END AS slope,
           avg(y) OVER page - slope * avg(x) OVER page AS intercept
    FROM posts WHERE x IS NOT NULL AND y IS NOT NULL WINDOW page AS (PARTITION BY page_id)
),
errors AS (
    SELECT page_id, count(*) AS n, slope, intercept, avg(pow(y - slope * x - intercept, 2)) AS mse
    FROM fitted GROUP BY ALL
)
SELECT * REPLACE (if(mse < 1e-4, 0, mse) AS mse) FROM errors
"""
