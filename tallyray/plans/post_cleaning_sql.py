"""DuckDB reference queries that the tests use to verify the cleaning jobs."""

POSTS = "p AS (SELECT * REPLACE (CASE WHEN NOT isnan(paid) THEN paid END AS paid) FROM posts)"
CODES = "type, category, post_month, post_weekday, post_hour, paid"

# `rounds` contains the input posts of each clipping round, for each group in the `grouped` table.
_ROUNDS = """
rounds(round_no, grp, row_id, y) AS (
    SELECT 1, grp, row_id, total_interactions FROM grouped WHERE total_interactions IS NOT NULL
    UNION ALL
    SELECT round_no + 1, grp, row_id, y
    FROM (
        SELECT *, coalesce(abs(y - avg(y) OVER g) > 3 * stddev_samp(y) OVER g, false) AS beyond
        FROM rounds WINDOW g AS (PARTITION BY grp)
    )
    QUALIFY bool_or(beyond) OVER (PARTITION BY grp) AND NOT beyond
),
fates AS (
    SELECT grp, row_id, y, max(round_no) AS last_round, last_round = max(last_round) OVER (PARTITION BY grp) AS kept
    FROM rounds GROUP BY grp, row_id, y
)"""

STAGES = f"""
WITH RECURSIVE {POSTS}, grouped AS (SELECT 0 AS grp, * FROM p), {_ROUNDS},
clipped AS (SELECT * FROM p WHERE row_id IN (SELECT row_id FROM fates WHERE kept)),
cleaned AS (
    SELECT * FROM clipped
    WHERE coalesce(post_hour NOT IN (1, 15, 16, 17, 18, 19, 20, 22, 23), true) AND type IS DISTINCT FROM 3
),
staged AS (
    SELECT 'raw' AS stage, * FROM p
    UNION ALL SELECT 'clipped', * FROM clipped
    UNION ALL SELECT 'cleaned', * FROM cleaned
)"""

CLIP_INTERACTION_OUTLIERS = f"""{STAGES}
SELECT row_id, total_interactions, coalesce(fates.kept, false) AS kept,
       CASE WHEN fates.kept THEN NULL ELSE coalesce(last_round, 0) END AS dropped_round
FROM p LEFT JOIN fates USING (row_id)
"""

CLIP_OUTLIERS_PER_PAGE = f"""
WITH RECURSIVE grouped AS (SELECT page_id AS grp, * FROM posts), {_ROUNDS}
SELECT grp AS page_id, count(*) AS n_posts, count(*) FILTER (kept) AS n_kept, max(last_round) - 1 AS rounds,
       min(y) FILTER (kept) AS min_kept, max(y) FILTER (kept) AS max_kept,
       avg(y) FILTER (kept) AS mean, stddev_samp(y) FILTER (kept) AS sd
FROM fates GROUP BY grp
"""

CLEAN_POSTS = f"{STAGES} SELECT * FROM cleaned"

DROP_RARE_CATEGORIES = f"""
WITH {POSTS}, held AS (UNPIVOT p ON {CODES} INTO NAME attribute VALUE value)
SELECT row_id, {CODES} FROM p
WHERE row_id NOT IN (
    SELECT row_id FROM held QUALIFY 100 * count(*) OVER (PARTITION BY attribute, value) < (SELECT count(*) FROM p)
)
"""

CLEANING_IMPACT = f"""{STAGES},
summary AS (
    SELECT stage, column_name, count(*) AS n_rows, count(x) AS n, avg(x) AS mean, stddev_samp(x) AS sd
    FROM staged UNPIVOT INCLUDE NULLS (x FOR column_name IN (total_interactions, page_total_likes, {CODES}))
    GROUP BY ALL
)
SELECT stage, column_name, n_rows, coalesce(lag(n_rows) OVER steps - n_rows, 0) AS n_removed, n, mean, sd
FROM summary WINDOW steps AS (PARTITION BY column_name ORDER BY list_position(['raw', 'clipped', 'cleaned'], stage))
"""

ENGAGEMENT_BY_ATTRIBUTE = f"""{STAGES}
SELECT stage, attribute, value, count(*) AS n_posts, count(total_interactions) AS n,
       avg(total_interactions) AS mean, stddev_samp(total_interactions) AS sd
FROM (UNPIVOT staged ON {CODES} INTO NAME attribute VALUE value) GROUP BY ALL
"""

SPLIT_POSTS = """
SELECT seed, row_id,
       CASE WHEN row_number() OVER (PARTITION BY seed ORDER BY md5(seed || ':' || row_id), row_id)
                 <= count(*) OVER (PARTITION BY seed) * 4 // 5 THEN 'train' ELSE 'test' END AS split
FROM (SELECT unnest([42, 45, 21, 2025]) AS seed, row_id FROM posts)
"""
