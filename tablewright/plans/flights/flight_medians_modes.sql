WITH cells AS (
    SELECT *, count(*) OVER (PARTITION BY column_name, value) AS copies
    FROM (
        UNPIVOT (SELECT dep_delay, arr_delay, air_time, distance, taxi_in, taxi_out FROM flights)
        ON COLUMNS(*) INTO NAME column_name VALUE value
    )
    WHERE value > 0
), names AS (
    SELECT unnest(['dep_delay', 'arr_delay', 'air_time', 'distance', 'taxi_in', 'taxi_out'])
        AS column_name
)
SELECT column_name, count(value) AS n, quantile_cont(value, 0.5) AS median,
       quantile_disc(value, 0.5) AS lower_median,
       first(value ORDER BY copies DESC, value) AS mode_value, max(copies) AS mode_n
FROM names LEFT JOIN cells USING (column_name)
GROUP BY column_name
