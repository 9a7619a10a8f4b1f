WITH present AS (
    SELECT if(isfinite(COLUMNS('^(age|fnlwgt|education_num|capital_.*|hours_per_week)$')::DOUBLE),
              COLUMNS('^(age|fnlwgt|education_num|capital_.*|hours_per_week)$')::DOUBLE, NULL),
           [{'place': place, 'value': coalesce(trim(value, ' '), 'missing')}
            FOR value, place IN [workclass, education, marital_status, occupation, relationship,
                                 race, sex, native_country]] AS categories,
           income
    FROM census_people
), filled AS (
    SELECT coalesce(COLUMNS(* EXCLUDE (categories, income)),
                    median(COLUMNS(* EXCLUDE (categories, income))) OVER ()),
           categories, income,
           (SELECT list(DISTINCT entry ORDER BY entry)
            FROM (SELECT unnest(categories) AS entry FROM present)) AS known
    FROM present
)
SELECT (COLUMNS(* EXCLUDE (categories, income, known))
            - avg(COLUMNS(* EXCLUDE (categories, income, known))) OVER ())
           / coalesce(
               nullif(stddev_pop(COLUMNS(* EXCLUDE (categories, income, known))) OVER (), 0), 1),
       [list_position(known, entry) - 1 FOR entry IN categories] AS ones,
       len(known)::INT AS width, income
FROM filled
