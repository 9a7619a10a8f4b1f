-- Each sample's maximum and product of every pair of scaled measures, scaled in turn.
WITH scaled AS (
    SELECT sample_id, name, place,
           (value - min(value) OVER w)
               / coalesce(nullif(max(value) OVER w - min(value) OVER w, 0), 1) AS value
    FROM {{ wine/measurements }} WINDOW w AS (PARTITION BY name)
), pairs AS (
    SELECT a.sample_id,
           unnest(['max_' || a.name || '_' || b.name, a.name || '_x_' || b.name]) AS name,
           unnest([greatest(a.value, b.value), a.value * b.value]) AS value
    FROM scaled a JOIN scaled b ON a.sample_id = b.sample_id AND a.place < b.place
)
SELECT sample_id, name,
       (value - min(value) OVER w)
           / coalesce(nullif(max(value) OVER w - min(value) OVER w, 0), 1) AS value
FROM pairs
WINDOW w AS (PARTITION BY name)
