WITH people AS (
    SELECT age, trim(workclass, ' ') AS workclass, try_cast(trunc(fnlwgt) AS INT) AS fnlwgt,
           trim(education, ' ') AS education,
           try_cast(trunc(education_num) AS INT) AS education_num,
           trim(COLUMNS(['marital_status', 'occupation', 'relationship', 'race', 'sex']), ' '),
           try_cast(trunc(COLUMNS(['capital_gain', 'capital_loss', 'hours_per_week'])) AS INT),
           trim(native_country, ' ') AS native_country, trim(income, ' ') AS income
    FROM census_people
)
SELECT * FROM people WHERE COLUMNS(*) IS NOT NULL AND marital_status = 'Divorced'
