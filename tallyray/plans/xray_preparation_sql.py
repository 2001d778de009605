"""DuckDB reference queries for the image preparation jobs. Tests compare job output against these."""

from tallyray.plans.xray_evaluation_sql import NAMES

PREPARED = """
WITH sides AS (
    SELECT image_id, label, pixels, list_sum(pixels)::BIGINT AS pixel_sum,
           CASE WHEN row_number() OVER (ORDER BY md5('42:' || image_id)) <= count(*) OVER () * 4 // 5
                THEN 'train' ELSE 'test' END AS split
    FROM xray_images
),
judged AS (
    SELECT *, pixel_sum - avg(pixel_sum) FILTER (split = 'train') OVER () AS gap,
           stddev_pop(pixel_sum) FILTER (split = 'train') OVER () AS spread,
           coalesce(abs(gap) > 3 * spread, false) AS outlier
    FROM sides
),
pooled AS (
    SELECT split, avg(p) AS raw_mean, stddev_pop(p) AS raw_sd,
           max(raw_mean) FILTER (split = 'train') OVER () AS m,
           nullif(max(raw_sd) FILTER (split = 'train') OVER (), 0) AS s
    FROM (SELECT split, unnest(pixels)::DOUBLE AS p FROM judged WHERE NOT outlier) GROUP BY split
)"""

XRAY_CLASS_COUNTS = f"""
SELECT site_id, label, {NAMES}[label + 1] AS label_name, (label <> 0)::INT AS unhealthy,
       count(DISTINCT image_id) AS n, n / sum(n) OVER (PARTITION BY site_id) AS share,
       avg(p) AS pixel_mean, stddev_pop(p) AS pixel_sd
FROM (SELECT image_id, site_id, label, unnest(pixels)::DOUBLE AS p FROM xray_images) GROUP BY site_id, label
"""

PREPARE_XRAY_DATASET = f"""{PREPARED}
SELECT image_id, split, label, (label <> 0)::INT AS unhealthy,
       CASE WHEN s > 0 THEN list_transform(pixels, lambda p: ((p - m) / s)::FLOAT) END AS pixels
FROM judged JOIN pooled USING (split) WHERE NOT outlier
"""

XRAY_INTENSITY_OUTLIERS = f"""{PREPARED}
SELECT image_id, split, pixel_sum, gap / nullif(spread, 0) AS z, outlier FROM judged
"""

PIXEL_SCALING_CHECK = f"""{PREPARED}
SELECT split, n_before, n_after, raw_mean, raw_sd,
       if(abs(raw_mean - m) / s <= 1e-6, 0, (raw_mean - m) / s) AS scaled_mean, raw_sd / s AS scaled_sd
FROM (SELECT split, count(*) AS n_before, count(*) FILTER (NOT outlier) AS n_after FROM judged GROUP BY split)
LEFT JOIN pooled USING (split)
"""

SPLIT_CLASS_COUNTS = f"""{PREPARED}
SELECT split, label, {NAMES}[label + 1] AS label_name, count(*) FILTER (NOT outlier) AS n,
       count(*) FILTER (outlier) AS n_dropped, n / nullif(sum(n) OVER (PARTITION BY split), 0) AS share
FROM judged GROUP BY split, label
"""

CLASS_MEAN_IMAGES = """
SELECT label, (place // 64)::INT AS pixel_row, (place % 64)::INT AS pixel_column, count(*) AS n, avg(gray) AS mean,
       stddev_pop(gray) AS sd, mean - max(if(label = 0, mean, NULL)) OVER (PARTITION BY place) AS above_normal
FROM (SELECT label, generate_subscripts(pixels, 1) - 1 AS place, unnest(pixels)::DOUBLE AS gray FROM xray_images)
GROUP BY label, place
"""
