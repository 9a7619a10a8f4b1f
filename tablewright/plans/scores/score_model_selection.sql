WITH runs AS (
    SELECT run_date, any_value(a) FILTER (candidate = 'production') AS p,
           any_value(a) FILTER (candidate = 'max') AS m,
           any_value(a) FILTER (candidate = 'product') AS x
    FROM {{ scores/score_accuracy }} a GROUP BY run_date
)
SELECT run_date, p.accuracy AS production_accuracy, m.accuracy AS max_accuracy,
       x.accuracy AS product_accuracy,
       CASE WHEN p.accuracy + m.accuracy + x.accuracy IS NULL THEN 'incomplete'
            WHEN 100 * (p.n_correct * m.n - m.n_correct * p.n) > p.n * m.n
             AND 100 * (p.n_correct * x.n - x.n_correct * p.n) > p.n * x.n THEN 'do_nothing'
            WHEN m.n_correct * x.n > x.n_correct * m.n THEN 'max'
            ELSE 'product' END AS decision
FROM runs
