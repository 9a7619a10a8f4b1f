WITH loaded AS {{ heart/clean_basic }}, clinics AS (
    SELECT list(clinic ORDER BY clinic NULLS LAST) AS known
    FROM (SELECT DISTINCT clinic FROM loaded)
)
SELECT exam_id,
       (COLUMNS(loaded.* EXCLUDE (exam_id, target, clinic))
            - avg(COLUMNS(loaded.* EXCLUDE (exam_id, target, clinic))) OVER ())
           / coalesce(
               nullif(stddev_pop(COLUMNS(loaded.* EXCLUDE (exam_id, target, clinic))) OVER (), 0),
               1),
       target, [(name IS NOT DISTINCT FROM clinic)::INT FOR name IN known] AS clinic_flags
FROM loaded, clinics
