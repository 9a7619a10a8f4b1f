-- The rank-sum form of the area, with tied scores sharing their mean rank.
WITH ranked AS (
    SELECT run_date, candidate, label,
           (rank() OVER by_score + count(*) OVER by_score) / 2 AS mean_rank
    FROM score_log WHERE label IN (0, 1) AND isfinite(score)
    WINDOW by_score AS (PARTITION BY run_date, candidate ORDER BY score)
)
SELECT run_date, candidate, count(*) FILTER (label = 1) AS positives,
       count(*) FILTER (label = 0) AS negatives,
       (sum(mean_rank * label) - positives * (positives + 1) / 2)
           / nullif(positives * negatives, 0) AS auc
FROM ranked
GROUP BY run_date, candidate
