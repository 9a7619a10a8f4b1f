-- The exams with age as a number and with NaN and the infinities as NULL.
WITH aged AS (
    SELECT * REPLACE (
        if(age SIMILAR TO ' *[+-]?(\d+\.?\d*|\.\d+) *', try_cast(age AS DOUBLE), NULL) AS age)
    FROM heart_exams
)
SELECT exam_id,
       if(isfinite(COLUMNS(* EXCLUDE (exam_id, clinic))),
          COLUMNS(* EXCLUDE (exam_id, clinic)), NULL),
       clinic
FROM aged
