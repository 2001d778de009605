"""DuckDB reference queries for the final state of the streaming aggregations. Tests compare job output against them."""

from tallyray.plans.post_cleaning_sql import CODES, POSTS
from tallyray.plans.xray_evaluation_sql import DECODED

STREAM_ENGAGEMENT_PROFILE = f"""
WITH {POSTS}
SELECT page_id, attribute, value, count(*) AS n, avg(total_interactions) AS mean, stddev_samp(total_interactions) AS sd
FROM (UNPIVOT p ON {CODES} INTO NAME attribute VALUE value) WHERE total_interactions IS NOT NULL GROUP BY ALL
"""

STREAM_TRAINING_MONITOR = f"""{DECODED}
SELECT run_id, epoch, split, count(*) AS n, count(*) FILTER (correct) AS n_correct, n_correct / n AS accuracy,
       max(scored_at) AS last_scored_at
FROM decoded GROUP BY run_id, epoch, split
"""
