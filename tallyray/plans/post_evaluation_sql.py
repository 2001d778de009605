"""DuckDB reference queries that the tests use to verify the prediction evaluation jobs."""

from tallyray.plans.post_cleaning_sql import CODES, POSTS
from tallyray.plans.post_profile_sql import QUINTILE_BUCKETS

_ALIGNED = f"""
WITH measured AS (
    SELECT row_id, total_interactions AS y FROM posts
    WHERE y IS NOT NULL AND row_id IN (SELECT row_id FROM post_predictions)
), {QUINTILE_BUCKETS},
aligned AS (
    SELECT row_id, model, y AS actual, predicted, quintile
    FROM (SELECT *, unnest((SELECT list(DISTINCT model) FROM post_predictions)) AS model FROM bucketed)
    LEFT JOIN (SELECT DISTINCT * FROM post_predictions WHERE isfinite(predicted)) USING (row_id, model)
)"""

HOLDOUT_BALANCE = f"""
WITH {POSTS}
SELECT row_id IN (SELECT row_id FROM post_predictions) AS held_out, column_name,
       count(*) AS n_posts, count(x) AS n, avg(x) AS mean, stddev_samp(x) AS sd
FROM p UNPIVOT INCLUDE NULLS (x FOR column_name IN (total_interactions, page_total_likes, {CODES}))
GROUP BY held_out, column_name
"""

ALIGN_PREDICTIONS = f"{_ALIGNED} SELECT * FROM aligned"

REGRESSION_ERRORS = f"""{_ALIGNED}
SELECT model, count(predicted) AS n_scored, count(*) - n_scored AS n_missing, avg(pow(actual - predicted, 2)) AS mse,
       row_number() OVER (ORDER BY mse NULLS LAST, model)::INT AS place
FROM aligned GROUP BY model
"""

THRESHOLD_ACCURACY = f"""{_ALIGNED}
SELECT model, threshold, count(*) AS n,
       count(*) FILTER (abs(predicted - actual) <= threshold * (SELECT stddev_samp(y) FROM measured)) AS n_within,
       count(*) FILTER (abs(predicted - actual) <= threshold * (SELECT stddev_samp(y) FROM measured)) / n AS accuracy
FROM (SELECT *, unnest([0.25, 0.5, 1])::DOUBLE AS threshold FROM aligned) GROUP BY model, threshold
"""

PREDICTION_BOX_STATS = f"""{_ALIGNED},
melted AS (
    SELECT model, quintile, 'Actual' AS variable, actual::DOUBLE AS x FROM aligned
    UNION ALL SELECT model, quintile, 'Predicted', predicted FROM aligned WHERE predicted IS NOT NULL
),
boxes AS (
    SELECT model, quintile, variable, count(*) AS n,
           quantile_cont(x, 0.25) AS q1, quantile_cont(x, 0.5) AS median, quantile_cont(x, 0.75) AS q3
    FROM melted GROUP BY ALL
)
SELECT model, quintile, variable, n, q1, median, q3,
       least(q1, min(x) FILTER (x >= q1 - 1.5 * (q3 - q1))) AS whisker_low,
       greatest(q3, max(x) FILTER (x <= q3 + 1.5 * (q3 - q1))) AS whisker_high,
       count(*) FILTER (x < q1 - 1.5 * (q3 - q1) OR x > q3 + 1.5 * (q3 - q1)) AS n_outliers
FROM melted JOIN boxes USING (model, quintile, variable) GROUP BY model, quintile, variable, n, q1, median, q3
"""
