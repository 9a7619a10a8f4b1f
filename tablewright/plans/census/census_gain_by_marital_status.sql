SELECT trim(marital_status, ' ') AS marital_status, count(*) AS n_people,
       count(*) FILTER (isfinite(capital_gain)) AS n_gains,
       avg(capital_gain::DOUBLE) FILTER (isfinite(capital_gain)) AS average_capital_gain
FROM census_people
GROUP BY 1
