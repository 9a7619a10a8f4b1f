-- One row per sample and measure, with the measure's place in the table; missing values are NULL.
SELECT sample_id, name, if(isfinite(cell), cell, NULL) AS value,
       list_position(['fixed_acidity', 'volatile_acidity', 'citric_acid', 'residual_sugar',
                      'chlorides', 'free_sulfur_dioxide', 'total_sulfur_dioxide', 'density', 'ph',
                      'sulphates', 'alcohol'], name) AS place
FROM wine_samples
UNPIVOT INCLUDE NULLS (cell FOR name IN (COLUMNS(* EXCLUDE (sample_id, style, quality))))
