SELECT exam_id, if(smoke IN (0, 1), smoke, rate) AS smoke_filled,
       CASE WHEN smoke IN (0, 1) THEN 'observed' WHEN band IS NULL THEN 'none' ELSE 'scraped' END
           AS filled_from,
       if(smoke IN (0, 1), NULL, band) AS band
FROM {{ heart/typed_exams }} LEFT JOIN {{ pages/scraped_smoking_rates }}
  ON trunc(age) BETWEEN age_from AND coalesce(age_to, 'Infinity'::DOUBLE)
QUALIFY row_number() OVER (PARTITION BY exam_id ORDER BY age_from DESC, age_to NULLS LAST) = 1
