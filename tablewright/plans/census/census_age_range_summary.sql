WITH cells AS (
    SELECT column_name, if(isfinite(cell), cell, NULL) AS value
    FROM (
        SELECT COLUMNS('^(age|fnlwgt|education_num|capital_.*|hours_per_week)$')::DOUBLE
        FROM census_people WHERE age BETWEEN 30 AND 50
    ) UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
)
SELECT column_name, count(value) AS n, avg(value) AS mean, stddev_samp(value) AS std,
       min(value) AS min_value, quantile_cont(value, 0.25) AS q1,
       quantile_cont(value, 0.5) AS median, quantile_cont(value, 0.75) AS q3,
       max(value) AS max_value
FROM cells
GROUP BY column_name
