WITH repaired AS (
    SELECT exam_id, if(age < 0, median(age) FILTER (age > 0) OVER (), age) AS age, sex,
           coalesce(painloc, commonest['painloc']) AS painloc,
           coalesce(painexer, commonest['painexer']) AS painexer, cp,
           if(trestbps >= 100, trestbps, NULL) AS trestbps,
           coalesce(smoke, commonest['smoke']) AS smoke,
           if(fbs <= 1, fbs, median(fbs) FILTER (fbs <= 1) OVER ()) AS fbs,
           if(prop <= 1, prop, median(prop) FILTER (prop <= 1) OVER ()) AS prop,
           if(nitr <= 1, nitr, median(nitr) FILTER (nitr <= 1) OVER ()) AS nitr,
           if(pro <= 1, pro, median(pro) FILTER (pro <= 1) OVER ()) AS pro,
           if(diuretic <= 1, diuretic, median(diuretic) FILTER (diuretic <= 1) OVER ()) AS diuretic,
           coalesce(thaldur, median(thaldur) OVER ()) AS thaldur,
           coalesce(thalach, median(thalach) OVER ()) AS thalach,
           coalesce(exang, commonest['exang']) AS exang,
           if(oldpeak BETWEEN 0 AND 4, oldpeak, NULL) AS oldpeak,
           coalesce(slope, commonest['slope']) AS slope,
           coalesce(target, commonest['target']) AS target
    FROM {{ heart/typed_exams }}, {{ heart/commonest_values }}
), rated AS (
    SELECT *, CASE WHEN age BETWEEN 18 AND 24 THEN 0.053 WHEN age BETWEEN 25 AND 44 THEN 0.126
                   WHEN age BETWEEN 45 AND 64 THEN 0.149 WHEN age BETWEEN 65 AND 120 THEN 0.083
              END::DOUBLE AS by_age,
           by_age * if(sex = 1, 0.131::DOUBLE / 0.101, 1) AS by_sex
    FROM repaired
)
SELECT * EXCLUDE (by_age, by_sex),
       coalesce(by_age, (SELECT by_age FROM rated WHERE by_age IS NOT NULL
                         GROUP BY 1 ORDER BY count(*) DESC, 1 LIMIT 1)) AS smoke_source1,
       coalesce(by_sex, (SELECT by_sex FROM rated WHERE by_sex IS NOT NULL
                         GROUP BY 1 ORDER BY count(*) DESC, 1 LIMIT 1)) AS smoke_source2
FROM rated
