SELECT exam_id,
       CASE WHEN age BETWEEN 18 AND 24 THEN 0.053 WHEN age BETWEEN 25 AND 44 THEN 0.126
            WHEN age BETWEEN 45 AND 64 THEN 0.149 WHEN age BETWEEN 65 AND 120 THEN 0.083
       END::DOUBLE * if(sex = 1, 0.131::DOUBLE / 0.101, 1) AS smoking_rate
FROM {{ heart/typed_exams }}
