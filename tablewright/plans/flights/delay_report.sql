WITH delays AS {{ flights/delays }}, quartiles AS (
    SELECT measure, quantile_cont(value, 0.25) AS q1, quantile_cont(value, 0.75) AS q3,
           q1 - 1.5 * (q3 - q1) AS low, q3 + 1.5 * (q3 - q1) AS high
    FROM delays GROUP BY measure
)
SELECT measure, count(value) AS n, count(*) - count(value) AS n_missing, avg(value) AS mean,
       stddev_samp(value) AS std, stddev_pop(value) AS fit_std, min(value)::DOUBLE AS min_value,
       q1, quantile_cont(value, 0.5) AS median, q3, max(value)::DOUBLE AS max_value,
       min(if(value >= low, value, NULL))::DOUBLE AS whisker_low,
       max(if(value <= high, value, NULL))::DOUBLE AS whisker_high,
       count(*) FILTER (value < low OR value > high) AS n_outliers
FROM delays JOIN quartiles USING (measure)
GROUP BY measure, q1, q3
