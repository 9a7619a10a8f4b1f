WITH complete AS (
    SELECT * FROM wine_samples
    WHERE isfinite(COLUMNS(* EXCLUDE (sample_id, style, quality)))
      AND style IS NOT NULL AND quality IS NOT NULL
), by_fixed_acidity AS (
    FROM complete
    QUALIFY abs(fixed_acidity - avg(fixed_acidity) OVER ())
        / nullif(stddev(fixed_acidity) OVER (), 0) < 3.01 IS NOT FALSE
), by_volatile_acidity AS (
    FROM by_fixed_acidity
    QUALIFY abs(volatile_acidity - avg(volatile_acidity) OVER ())
        / nullif(stddev(volatile_acidity) OVER (), 0) < 3.01 IS NOT FALSE
), by_citric_acid AS (
    FROM by_volatile_acidity
    QUALIFY abs(citric_acid - avg(citric_acid) OVER ())
        / nullif(stddev(citric_acid) OVER (), 0) < 3.01 IS NOT FALSE
), by_residual_sugar AS (
    FROM by_citric_acid
    QUALIFY abs(residual_sugar - avg(residual_sugar) OVER ())
        / nullif(stddev(residual_sugar) OVER (), 0) < 3.01 IS NOT FALSE
), by_chlorides AS (
    FROM by_residual_sugar
    QUALIFY abs(chlorides - avg(chlorides) OVER ())
        / nullif(stddev(chlorides) OVER (), 0) < 3.01 IS NOT FALSE
), by_free_sulfur_dioxide AS (
    FROM by_chlorides
    QUALIFY abs(free_sulfur_dioxide - avg(free_sulfur_dioxide) OVER ())
        / nullif(stddev(free_sulfur_dioxide) OVER (), 0) < 3.01 IS NOT FALSE
), by_total_sulfur_dioxide AS (
    FROM by_free_sulfur_dioxide
    QUALIFY abs(total_sulfur_dioxide - avg(total_sulfur_dioxide) OVER ())
        / nullif(stddev(total_sulfur_dioxide) OVER (), 0) < 3.01 IS NOT FALSE
), by_density AS (
    FROM by_total_sulfur_dioxide
    QUALIFY abs(density - avg(density) OVER ())
        / nullif(stddev(density) OVER (), 0) < 3.01 IS NOT FALSE
), by_ph AS (
    FROM by_density
    QUALIFY abs(ph - avg(ph) OVER ())
        / nullif(stddev(ph) OVER (), 0) < 3.01 IS NOT FALSE
), by_sulphates AS (
    FROM by_ph
    QUALIFY abs(sulphates - avg(sulphates) OVER ())
        / nullif(stddev(sulphates) OVER (), 0) < 3.01 IS NOT FALSE
), by_alcohol AS (
    FROM by_sulphates
    QUALIFY abs(alcohol - avg(alcohol) OVER ())
        / nullif(stddev(alcohol) OVER (), 0) < 3.01 IS NOT FALSE
)
SELECT *, (dense_rank() OVER (ORDER BY style) - 1)::INT AS style_encoded FROM by_alcohol
