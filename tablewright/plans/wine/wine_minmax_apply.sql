WITH measurements AS {{ wine/measurements }}, ranges AS (
    SELECT name, min(value) AS low, if(min(value) = max(value), 1, max(value) - min(value)) AS span
    FROM measurements SEMI JOIN {{ wine/wine_clean }} USING (sample_id) GROUP BY name
), samples AS (
    SELECT sample_id, map(list(name), list(coalesce((value - low) / span, value))) AS scaled,
           map(list(name), list(value)) AS original
    FROM measurements LEFT JOIN ranges USING (name) GROUP BY sample_id
)
SELECT sample_id,
       scaled['fixed_acidity'] AS fixed_acidity,
       scaled['volatile_acidity'] AS volatile_acidity,
       scaled['citric_acid'] AS citric_acid,
       scaled['residual_sugar'] AS residual_sugar,
       scaled['chlorides'] AS chlorides,
       scaled['free_sulfur_dioxide'] AS free_sulfur_dioxide,
       scaled['total_sulfur_dioxide'] AS total_sulfur_dioxide,
       scaled['density'] AS density,
       scaled['ph'] AS ph,
       scaled['sulphates'] AS sulphates,
       scaled['alcohol'] AS alcohol,
       style, quality,
       original['fixed_acidity'] AS fixed_acidity_restored,
       original['volatile_acidity'] AS volatile_acidity_restored,
       original['citric_acid'] AS citric_acid_restored,
       original['residual_sugar'] AS residual_sugar_restored,
       original['chlorides'] AS chlorides_restored,
       original['free_sulfur_dioxide'] AS free_sulfur_dioxide_restored,
       original['total_sulfur_dioxide'] AS total_sulfur_dioxide_restored,
       original['density'] AS density_restored,
       original['ph'] AS ph_restored,
       original['sulphates'] AS sulphates_restored,
       original['alcohol'] AS alcohol_restored
FROM samples JOIN wine_samples USING (sample_id)
