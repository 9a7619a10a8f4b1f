WITH fits AS (
    SELECT measure, avg(value) AS mean, stddev_pop(value) AS std,
           min(value)::DOUBLE AS lo, max(value)::DOUBLE AS hi
    FROM {{ flights/delays }} GROUP BY measure HAVING lo < hi
), points AS (
    SELECT *, lo + point_no * (hi - lo) / 99 AS x,
           exp(-pow((x - mean) / std, 2) / 2) / (std * sqrt(2 * pi())) AS height
    FROM (SELECT *, unnest(range(100)) AS point_no FROM fits)
)
SELECT measure, point_no::INT AS point_no, x, if(height < 1e-300, 0, height) AS density, mean, std
FROM points
