WITH cells AS (
    UNPIVOT (
        SELECT row_number() OVER () AS flight,
               [COLUMNS('^(dep_delay|arr_delay|air_time|distance|taxi_in|taxi_out|cancelled)$')]
                   AS '\0'
        FROM flights
    ) ON COLUMNS(* EXCLUDE flight) INTO NAME name VALUE cell
), pairs AS (
    SELECT a.name AS column_a, b.name AS column_b,
           a.cell[1] + 0 * b.cell[1] AS x, b.cell[1] + 0 * a.cell[1] AS y
    FROM cells a JOIN cells b USING (flight)
)
SELECT column_a, column_b, count(x) AS n,
       if(min(x) < max(x) AND min(y) < max(y), corr(x, y), NULL) AS correlation
FROM pairs
GROUP BY column_a, column_b
