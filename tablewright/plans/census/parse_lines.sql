WITH cells AS (
    SELECT file_name, [trim(nullif(cell, ''), ' ') FOR cell IN string_split(line, ',')] AS t,
           [if(cell SIMILAR TO '[+-]?(\d+\.?\d*|\.\d+)',
               try_cast(trunc(try_cast(cell AS DOUBLE)) AS INT), NULL)
            FOR cell IN t] AS n
    FROM census_lines WHERE trim(line, ' ') != ''
)
SELECT file_name, if(contains(t[1], '.'), NULL, n[1]) AS age, t[2] AS workclass, n[3] AS fnlwgt,
       t[4] AS education, n[5] AS education_num, t[6] AS marital_status, t[7] AS occupation,
       t[8] AS relationship, t[9] AS race, t[10] AS sex, n[11] AS capital_gain,
       n[12] AS capital_loss, n[13] AS hours_per_week, t[14] AS native_country, t[15] AS income
FROM cells
