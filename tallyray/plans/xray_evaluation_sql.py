"""DuckDB reference queries for the X-ray evaluation jobs. Tests compare job output against their results."""

DECODED = """
WITH logged AS (
    SELECT *, epoch = max(epoch) OVER (PARTITION BY run_id) AS final, len(logits) = 1 AS screening,
           len(logits) IN (1, 4) AND len(list_filter(logits, lambda z: isfinite(z))) = len(logits) AS usable
    FROM (SELECT DISTINCT ON (run_id, epoch, image_id) * FROM xray_scores)
),
terms AS (
    SELECT *, list_max(logits) AS top, (label <> 0)::INT AS y, 1 / (1 + exp(-logits[1])) AS p,
           list_transform(logits, lambda z: exp(z - list_max(logits))) AS exps
    FROM logged WHERE usable
),
decoded AS (
    SELECT *, if(screening, (top > 0)::INT, list_position(logits, top) - 1)::INT AS predicted,
           predicted = if(screening, y, label) AS correct,
           list_transform(
               if(screening, [1 - p, p], list_transform(exps, lambda e: e / list_sum(exps))), lambda s: round(s, 9)
           ) AS probabilities,
           CASE WHEN screening THEN greatest(top, 0) - y * top + ln(1 + exp(-abs(top)))
                ELSE top - logits[label + 1] + ln(list_sum(exps)) END AS loss
    FROM terms
),
final_tests AS (SELECT * FROM decoded WHERE final AND split = 'test'),
diagnoses AS (SELECT * FROM final_tests WHERE NOT screening),
cells AS (SELECT run_id, label, predicted, count(*) AS n, min(image_id) AS first_image_id FROM diagnoses GROUP BY ALL)
"""

NAMES = "['Normal', 'COVID', 'Pneumonia', 'Opacity']"

DECODE_LOGITS = f"{DECODED} SELECT run_id, epoch, image_id, predicted, probabilities, correct FROM decoded"

LOSS_HISTORY = f"""{DECODED}
SELECT run_id, epoch, count(loss) FILTER (split = 'train') AS n_train, count(loss) FILTER (split = 'test') AS n_test,
       count(*) - count(loss) AS n_unusable,
       avg(loss) FILTER (split = 'train') AS train_loss, avg(loss) FILTER (split = 'test') AS test_loss
FROM logged LEFT JOIN decoded USING (run_id, epoch, image_id, split) GROUP BY run_id, epoch
"""

SCREENING_METRICS = f"""{DECODED}
SELECT run_id, epoch, split,
       count(*) FILTER (y = 1 AND top > 0) AS tp, count(*) FILTER (y = 0 AND top > 0) AS fp,
       count(*) FILTER (y = 1 AND top <= 0) AS fn, count(*) FILTER (y = 0 AND top <= 0) AS tn,
       (tp + tn) / count(*) AS accuracy, tp / greatest(tp + fp, 1) AS precision, tp / greatest(tp + fn, 1) AS recall,
       2 * tp / greatest(2 * tp + fp + fn, 1) AS f1, avg(pow(p - y, 2)) AS brier
FROM decoded WHERE screening GROUP BY run_id, epoch, split
"""

INFORMATION_CRITERIA = f"""{DECODED},
sizes AS (
    SELECT network, sum(if(kind = 'norm', 2, len(weights) + 1))::BIGINT AS n_params FROM net_weights GROUP BY ALL
),
last_epochs AS (SELECT run_id, max(epoch) AS epoch FROM logged GROUP BY ALL),
fits AS (SELECT run_id, count(*) AS n, sum(loss) AS nll FROM decoded WHERE final AND split = 'train' GROUP BY ALL)
SELECT run_id, network, n_params, epoch, coalesce(n, 0) AS n, nll,
       2 * n_params + 2 * nll AS aic, n_params * ln(fits.n) + 2 * nll AS bic
FROM training_runs LEFT JOIN sizes USING (network) LEFT JOIN last_epochs USING (run_id) LEFT JOIN fits USING (run_id)
"""

ACCURACY_BY_CLASS = f"""{DECODED}
SELECT run_id, label, {NAMES}[label + 1] AS label_name, count(*) AS n, count(*) FILTER (correct) AS n_correct,
       n_correct / n AS accuracy, sum(n_correct) OVER run / sum(n) OVER run AS run_accuracy
FROM final_tests GROUP BY run_id, label WINDOW run AS (PARTITION BY run_id)
"""

PREDICTION_REVIEW = f"""{DECODED}
SELECT run_id, row_number() OVER (PARTITION BY run_id ORDER BY image_id)::INT AS place, image_id, label,
       top AS top_logit, predicted, NOT correct AS mismatch
FROM final_tests QUALIFY place <= 100
"""

MOST_CONFIDENT_PER_CLASS = f"""{DECODED}
SELECT run_id, class_no, image_id, probability, label
FROM (SELECT *, unnest([0, 1, 2, 3]) AS class_no, unnest(probabilities) AS probability FROM diagnoses)
QUALIFY row_number() OVER (PARTITION BY run_id, class_no ORDER BY probability DESC, image_id) = 1
"""

TOP_CONFUSIONS = f"""{DECODED}
SELECT run_id, row_number() OVER (PARTITION BY run_id ORDER BY n DESC, label, predicted)::INT AS place,
       label, predicted, n, n / sum(n) OVER (PARTITION BY run_id) AS share, first_image_id
FROM cells WHERE label <> predicted QUALIFY place <= 3
"""

DISEASE_ERROR_REPORT = f"""{DECODED},
grid AS (
    SELECT run_id, (cell // 4)::INT AS label, (cell % 4)::INT AS predicted
    FROM (SELECT DISTINCT run_id, unnest(range(16)) AS cell FROM cells)
)
SELECT run_id, label, predicted, {NAMES}[label + 1] AS label_name, {NAMES}[predicted + 1] AS predicted_name,
       coalesce(n, 0) AS n, first_image_id
FROM grid LEFT JOIN cells USING (run_id, label, predicted)
"""

GATHER_MISCLASSIFIED_IMAGES = f"""{DECODED}
SELECT run_id, image_id, diagnoses.label, predicted,
       list_transform(range(64), lambda r: pixels[64 * r + 1 : 64 * r + 64]) AS pixel_rows
FROM diagnoses JOIN xray_images USING (image_id) WHERE NOT correct
"""

FIRST_ERROR_EXAMPLES = f"""{DECODED}
SELECT run_id, cells.label, predicted, n, image_id,
       list_transform(range(64), lambda r: pixels[64 * r + 1 : 64 * r + 64]) AS pixel_rows
FROM cells JOIN xray_images ON image_id = first_image_id WHERE [cells.label, predicted] IN ([3, 0], [1, 0], [0, 3])
"""
