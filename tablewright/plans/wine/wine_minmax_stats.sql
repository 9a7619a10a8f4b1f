WITH measurements AS {{ wine/measurements }}, features AS (
    SELECT name, value FROM measurements
    UNION ALL
    SELECT a.name || '_x_' || b.name, a.value * b.value
    FROM measurements a JOIN measurements b ON a.sample_id = b.sample_id AND a.place < b.place
)
SELECT name, min(value) AS data_min, max(value) AS data_max,
       1 / if(data_min = data_max, 1, data_max - data_min) AS scale, -data_min * scale AS min
FROM features
GROUP BY name
