WITH filled AS (
    SELECT exams.* REPLACE (
        if(age < 0, median(age) FILTER (age > 0) OVER (), age) AS age,
        coalesce(trestbps, median(trestbps) OVER ()) AS trestbps,
        coalesce(chol, median(chol) OVER ()) AS chol,
        coalesce(painloc, commonest['painloc']) AS painloc,
        coalesce(painexer, commonest['painexer']) AS painexer,
        regexp_replace(clinic, '^[\s\pZ\x0b\x85]+|[\s\pZ\x0b\x85]+$', '', 'g') AS clinic)
    FROM {{ heart/typed_exams }} exams, {{ heart/commonest_values }}
)
SELECT * FROM filled WHERE age + trestbps + chol IS NOT NULL
