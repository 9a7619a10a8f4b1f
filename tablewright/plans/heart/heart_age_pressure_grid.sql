WITH offsets AS (
    SELECT target, age - min(age) OVER () AS x, trestbps - min(trestbps) OVER () AS y
    FROM {{ heart/clean_basic }}
), cells AS (
    SELECT target,
           least(coalesce(floor(50 * x / nullif(max(x) OVER (), 0)), 25), 49)::INT AS age_bin,
           least(coalesce(floor(50 * y / nullif(max(y) OVER (), 0)), 25), 49)::INT AS trestbps_bin
    FROM offsets
)
SELECT *, count(*) AS n FROM cells GROUP BY ALL
