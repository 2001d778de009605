"""DuckDB reference query for the quality report with default thresholds. Reads from the ``documents`` view."""

QUALITY_REPORT = r"""
WITH texts AS MATERIALIZED (
    SELECT row_number() OVER () AS row_no, doc_id, source, coalesce(text, '') AS body,
           regexp_extract_all(body, '[^\x20\x09-\x0D]+') AS words, string_split(body, chr(10)) AS lines,
           [line FOR line IN string_split(body, chr(10)) IF regexp_matches(line, '[^\x20\x09-\x0D]')] AS worded
    FROM documents
), windows AS (
    SELECT row_no, place,
           string_agg(word, ' ') OVER (
               PARTITION BY row_no ORDER BY place ROWS BETWEEN CURRENT ROW AND 4 FOLLOWING
           ) AS five
    FROM (SELECT row_no, unnest(words) AS word, generate_subscripts(words, 1) AS place, len(words) AS n FROM texts)
    QUALIFY place + 4 <= n
), repeated AS (
    SELECT row_no, place FROM windows QUALIFY count(*) OVER (PARTITION BY row_no, five) > 1
), covered AS (
    SELECT row_no, count(DISTINCT word_no) AS n_covered
    FROM (SELECT row_no, unnest(range(place, place + 5)) AS word_no FROM repeated) GROUP BY row_no
), plain_lines AS (
    SELECT *, regexp_replace(regexp_replace(lower(line), '[^\pL\p{Nd}]+', '', 'g'), '\p{Nd}+', '0', 'g') AS plain
    FROM (SELECT row_no, source, md5(body) AS digest, unnest(lines) AS line FROM texts)
), counted AS (
    SELECT *, count(DISTINCT digest) OVER (PARTITION BY source, plain) AS n,
           count(DISTINCT digest) OVER (PARTITION BY source) AS n_of_source
    FROM plain_lines
), removed AS (
    SELECT row_no, count(*) AS n_removed, sum(length(line)) AS removed_chars
    FROM counted WHERE plain <> '' AND (n > 20 OR n > 3 AND n > 0.05 * n_of_source) GROUP BY row_no
), judged AS (
    SELECT doc_id, len(words) AS n_words, length(regexp_replace(body, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
           len(regexp_extract_all(body, '[#*$%&|<>]')) AS n_symbols,
           len(worded) - len(list_distinct(worded)) AS n_dup_lines, coalesce(n_covered, 0) AS n_repeat_words,
           n_words < 10 OR 100 * n_repeat_words > 20 * n_words AS base_failed,
           coalesce(n_removed, 0) AS n_lines_removed,
           coalesce(removed_chars, 0) > 0.7 * length(replace(body, chr(10), '')) AS depleted
    FROM texts LEFT JOIN covered USING (row_no) LEFT JOIN removed USING (row_no)
)
SELECT * EXCLUDE (n_lines_removed, depleted), NOT (base_failed OR depleted) AS kept, n_lines_removed, depleted
FROM judged
"""
