WITH repaired AS (
    SELECT exam_id, age IS NOT NULL AS readable,
           trunc(if(age <= 0, quantile_disc(age, 0.5) FILTER (age > 0) OVER (), age)) AS age, sex,
           coalesce(painloc, commonest['painloc']) AS painloc,
           coalesce(painexer, avg(painexer) OVER ()) AS painexer, cp,
           if(trestbps < 100, 100, trestbps) AS trestbps, smoke,
           if(fbs <= 1, fbs, commonest['fbs']) AS fbs,
           if(prop <= 1, prop, commonest['prop']) AS prop,
           if(nitr <= 1, nitr, commonest['nitr']) AS nitr,
           if(pro <= 1, pro, commonest['pro']) AS pro,
           if(diuretic <= 1, diuretic, commonest['diuretic']) AS diuretic,
           coalesce(thaldur, avg(thaldur) OVER ()) AS thaldur,
           coalesce(thalach, avg(thalach) OVER ()) AS thalach,
           coalesce(exang, commonest['exang']) AS exang,
           CASE WHEN oldpeak < 0 THEN 0 WHEN oldpeak > 4 THEN 4 ELSE oldpeak END AS oldpeak,
           coalesce(slope, commonest['slope']) AS slope,
           coalesce(target, commonest['target']) AS target
    FROM {{ heart/typed_exams }}, {{ heart/commonest_values }}
)
SELECT * EXCLUDE (readable, smoke),
       CASE WHEN smoke IN (0, 1) THEN smoke WHEN age >= 75 THEN 0.029 WHEN age >= 65 THEN 0.087
            WHEN age >= 55 THEN 0.149 WHEN age >= 45 THEN 0.138 WHEN age >= 25 THEN 0.109
            WHEN age >= 18 THEN 0.073 WHEN age >= 15 THEN 0.016 ELSE 0 END AS smoke_source1,
       CASE WHEN smoke IN (0, 1) THEN smoke
            WHEN age >= 65 THEN CASE sex WHEN 0 THEN 0.083 WHEN 1 THEN 0.108 END
            WHEN age >= 45 THEN CASE sex WHEN 0 THEN 0.149 WHEN 1 THEN 0.193 END
            WHEN age >= 25 THEN CASE sex WHEN 0 THEN 0.126 WHEN 1 THEN 0.163 END
            WHEN age >= 18 THEN CASE sex WHEN 0 THEN 0.053 WHEN 1 THEN 0.069 END
       END AS smoke_source2
FROM repaired
WHERE readable
