WITH cells AS (
    SELECT * FROM (SELECT COLUMNS(*)::VARCHAR FROM heart_exams)
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
)
SELECT column_name,
       count(*) FILTER (cell IS NULL
                        OR cell SIMILAR TO '-?nan' AND column_name NOT IN ('age', 'clinic'))
           AS n_missing,
       count(*) AS n_rows, (count(*) OVER ())::INT AS n_columns
FROM cells
GROUP BY column_name
