"""DuckDB reference query for linear network scoring. Tests compare job output against it."""

SCORE_LINEAR_NETWORK = """
SELECT image_id, label, bias + list_dot_product(pixels::DOUBLE[], weights::DOUBLE[]) / 255 AS logit,
       1 / (1 + exp(-logit)) AS probability, (logit > 0)::INT AS predicted
FROM (SELECT *, 'linear' AS network FROM xray_images) JOIN net_weights USING (network)
"""
