WITH products AS (
    SELECT * FROM {{ wine/scaled_pairs }} PIVOT (max(value) FOR name IN (
        'fixed_acidity_x_volatile_acidity', 'fixed_acidity_x_citric_acid',
        'fixed_acidity_x_residual_sugar', 'fixed_acidity_x_chlorides',
        'fixed_acidity_x_free_sulfur_dioxide', 'fixed_acidity_x_total_sulfur_dioxide',
        'fixed_acidity_x_density', 'fixed_acidity_x_ph', 'fixed_acidity_x_sulphates',
        'fixed_acidity_x_alcohol', 'volatile_acidity_x_citric_acid',
        'volatile_acidity_x_residual_sugar', 'volatile_acidity_x_chlorides',
        'volatile_acidity_x_free_sulfur_dioxide', 'volatile_acidity_x_total_sulfur_dioxide',
        'volatile_acidity_x_density', 'volatile_acidity_x_ph', 'volatile_acidity_x_sulphates',
        'volatile_acidity_x_alcohol', 'citric_acid_x_residual_sugar', 'citric_acid_x_chlorides',
        'citric_acid_x_free_sulfur_dioxide', 'citric_acid_x_total_sulfur_dioxide',
        'citric_acid_x_density', 'citric_acid_x_ph', 'citric_acid_x_sulphates',
        'citric_acid_x_alcohol', 'residual_sugar_x_chlorides',
        'residual_sugar_x_free_sulfur_dioxide', 'residual_sugar_x_total_sulfur_dioxide',
        'residual_sugar_x_density', 'residual_sugar_x_ph', 'residual_sugar_x_sulphates',
        'residual_sugar_x_alcohol', 'chlorides_x_free_sulfur_dioxide',
        'chlorides_x_total_sulfur_dioxide', 'chlorides_x_density', 'chlorides_x_ph',
        'chlorides_x_sulphates', 'chlorides_x_alcohol',
        'free_sulfur_dioxide_x_total_sulfur_dioxide', 'free_sulfur_dioxide_x_density',
        'free_sulfur_dioxide_x_ph', 'free_sulfur_dioxide_x_sulphates',
        'free_sulfur_dioxide_x_alcohol', 'total_sulfur_dioxide_x_density',
        'total_sulfur_dioxide_x_ph', 'total_sulfur_dioxide_x_sulphates',
        'total_sulfur_dioxide_x_alcohol', 'density_x_ph', 'density_x_sulphates',
        'density_x_alcohol', 'ph_x_sulphates', 'ph_x_alcohol', 'sulphates_x_alcohol'
    ))
)
SELECT * FROM wine_samples LEFT JOIN products USING (sample_id)
