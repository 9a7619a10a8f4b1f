-- A map from column name to its commonest value, ties to the smallest. Flags count only up to 1.
WITH counts AS (
    SELECT name, value, count(*) AS n
    FROM (UNPIVOT {{ heart/typed_exams }} ON COLUMNS(* EXCLUDE (exam_id, clinic)))
    WHERE value <= 1 OR name NOT IN ('fbs', 'prop', 'nitr', 'pro', 'diuretic')
    GROUP BY name, value
    QUALIFY row_number() OVER (PARTITION BY name ORDER BY n DESC, value) = 1
)
SELECT map_from_entries(list((name, value))) AS commonest FROM counts
