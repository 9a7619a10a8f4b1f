SELECT origin, count(*) AS n_flights, count(arr_delay) AS n, avg(arr_delay) AS mean,
       stddev_samp(arr_delay) AS std, min(arr_delay)::DOUBLE AS min_value,
       quantile_cont(arr_delay, 0.25) AS q1, quantile_cont(arr_delay, 0.5) AS median,
       quantile_cont(arr_delay, 0.75) AS q3, max(arr_delay)::DOUBLE AS max_value
FROM flights
GROUP BY origin
