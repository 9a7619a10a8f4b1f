WITH cells AS (
    SELECT measure, value, quantile_cont(value, 0.25) OVER w AS q1,
           quantile_cont(value, 0.75) OVER w AS q3
    FROM {{ heart/clean_basic }}
    UNPIVOT INCLUDE NULLS (value FOR measure IN (COLUMNS(* EXCLUDE (exam_id, target, clinic))))
    WINDOW w AS (PARTITION BY measure)
), judged AS (
    SELECT *, value BETWEEN q1 - 1.5 * (q3 - q1) AND q3 + 1.5 * (q3 - q1) AS inside FROM cells
)
SELECT measure, min(value) FILTER (inside) AS whisker_low, q1, median(value) AS median, q3,
       max(value) FILTER (inside) AS whisker_high, count(*) FILTER (NOT inside) AS n_outliers
FROM judged
GROUP BY measure, q1, q3
