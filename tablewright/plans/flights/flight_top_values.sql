WITH counts AS (
    SELECT column_name, value, count(*) AS n
    FROM (
        UNPIVOT (SELECT origin, dest, reporting_airline, tail_number, cancellation_code
                 FROM flights)
        ON COLUMNS(*) INTO NAME column_name VALUE value
    )
    GROUP BY ALL
)
SELECT column_name, row_number() OVER (PARTITION BY column_name ORDER BY n DESC, value)::INT AS pos,
       value, n
FROM counts
QUALIFY pos <= 10
