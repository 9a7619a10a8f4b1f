WITH steps AS (
    SELECT candidate, score, count(*) FILTER (label = 1) AS ones,
           count(*) FILTER (label = 0) AS zeros
    FROM score_log WHERE label IN (0, 1) AND isfinite(score) GROUP BY ALL
), points AS (
    SELECT * FROM steps UNION ALL SELECT DISTINCT candidate, NULL, 0, 0 FROM steps
)
SELECT candidate, row_number() OVER so_far - 1 AS point_no, score AS threshold,
       (sum(ones) OVER so_far)::BIGINT AS true_positives,
       (sum(zeros) OVER so_far)::BIGINT AS false_positives,
       sum(ones) OVER so_far / nullif(sum(ones) OVER whole, 0) AS tpr,
       sum(zeros) OVER so_far / nullif(sum(zeros) OVER whole, 0) AS fpr
FROM points
WINDOW whole AS (PARTITION BY candidate),
       so_far AS (PARTITION BY candidate ORDER BY score DESC NULLS FIRST)
