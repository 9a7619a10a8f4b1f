WITH offsets AS (
    SELECT reporting_airline,
           dep_delay::BIGINT - min(dep_delay) OVER () AS dep,
           arr_delay::BIGINT - min(arr_delay) OVER () AS arr
    FROM flights WHERE dep_delay IS NOT NULL AND arr_delay IS NOT NULL
), cells AS (
    SELECT reporting_airline,
           least(coalesce(50 * dep // nullif(max(dep) OVER (), 0), 25), 49)::INT AS dep_bin,
           least(coalesce(50 * arr // nullif(max(arr) OVER (), 0), 25), 49)::INT AS arr_bin
    FROM offsets
)
SELECT *, count(*) AS n FROM cells GROUP BY ALL
