SELECT run_date, candidate, count(label = prediction) AS n, count(*) - n AS n_skipped,
       count(*) FILTER (label = prediction) AS n_correct, n_correct / nullif(n, 0) AS accuracy
FROM score_log
GROUP BY run_date, candidate
