WITH present AS (
    SELECT measure, value::BIGINT AS value FROM {{ flights/delays }} WHERE value IS NOT NULL
), ranges AS (
    SELECT measure, min(value) AS lo, max(value) AS hi, count(*) AS n,
           if(lo = hi, lo - 0.5, lo)::DOUBLE AS start, greatest(hi - lo, 1) AS span
    FROM present GROUP BY measure
), counts AS (
    SELECT measure, if(lo = hi, 25, least(50 * (value - lo) // greatest(hi - lo, 1), 49)) AS bin,
           count(*) AS n_values
    FROM present JOIN ranges USING (measure) GROUP BY ALL
)
SELECT measure, bin::INT AS bin, start + bin * span / 50 AS lower_edge,
       start + (bin + 1) * span / 50 AS upper_edge, coalesce(n_values, 0) AS n_values,
       coalesce(n_values, 0) / (n * span / 50) AS density
FROM (SELECT *, unnest(range(50)) AS bin FROM ranges) LEFT JOIN counts USING (measure, bin)
