SELECT * FROM {{ wine/scaled_pairs }} PIVOT (max(value) FOR name IN (
    'max_fixed_acidity_volatile_acidity', 'max_fixed_acidity_citric_acid',
    'max_fixed_acidity_residual_sugar', 'max_fixed_acidity_chlorides',
    'max_fixed_acidity_free_sulfur_dioxide', 'max_fixed_acidity_total_sulfur_dioxide',
    'max_fixed_acidity_density', 'max_fixed_acidity_ph', 'max_fixed_acidity_sulphates',
    'max_fixed_acidity_alcohol', 'max_volatile_acidity_citric_acid',
    'max_volatile_acidity_residual_sugar', 'max_volatile_acidity_chlorides',
    'max_volatile_acidity_free_sulfur_dioxide', 'max_volatile_acidity_total_sulfur_dioxide',
    'max_volatile_acidity_density', 'max_volatile_acidity_ph', 'max_volatile_acidity_sulphates',
    'max_volatile_acidity_alcohol', 'max_citric_acid_residual_sugar', 'max_citric_acid_chlorides',
    'max_citric_acid_free_sulfur_dioxide', 'max_citric_acid_total_sulfur_dioxide',
    'max_citric_acid_density', 'max_citric_acid_ph', 'max_citric_acid_sulphates',
    'max_citric_acid_alcohol', 'max_residual_sugar_chlorides',
    'max_residual_sugar_free_sulfur_dioxide', 'max_residual_sugar_total_sulfur_dioxide',
    'max_residual_sugar_density', 'max_residual_sugar_ph', 'max_residual_sugar_sulphates',
    'max_residual_sugar_alcohol', 'max_chlorides_free_sulfur_dioxide',
    'max_chlorides_total_sulfur_dioxide', 'max_chlorides_density', 'max_chlorides_ph',
    'max_chlorides_sulphates', 'max_chlorides_alcohol',
    'max_free_sulfur_dioxide_total_sulfur_dioxide', 'max_free_sulfur_dioxide_density',
    'max_free_sulfur_dioxide_ph', 'max_free_sulfur_dioxide_sulphates',
    'max_free_sulfur_dioxide_alcohol', 'max_total_sulfur_dioxide_density',
    'max_total_sulfur_dioxide_ph', 'max_total_sulfur_dioxide_sulphates',
    'max_total_sulfur_dioxide_alcohol', 'max_density_ph', 'max_density_sulphates',
    'max_density_alcohol', 'max_ph_sulphates', 'max_ph_alcohol', 'max_sulphates_alcohol'
))
