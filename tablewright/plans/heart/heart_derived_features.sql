SELECT exam_id, age * trestbps AS age_x_trestbps, chol / nullif(thalach, 0) AS chol_per_thalach
FROM {{ heart/typed_exams }}
