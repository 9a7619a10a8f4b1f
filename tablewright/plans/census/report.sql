WITH people AS (
    SELECT * EXCLUDE file_name FROM {{ census/parse_lines }} WHERE COLUMNS(*) IS NOT NULL
), marital (marital_status_statistics, male, female) AS (
    VALUES ('Never-married', 47.35::DOUBLE, 41.81::DOUBLE), ('Married-AF-spouse', 67.54, 68.33),
           ('Widowed', 3.58, 11.61), ('Divorced', 10.82, 15.09)
)
SELECT people.*,
       age::BIGINT * age AS age_x_age,
       age::BIGINT * fnlwgt AS age_x_fnlwgt,
       age::BIGINT * education_num AS age_x_education_num,
       age::BIGINT * capital_gain AS age_x_capital_gain,
       age::BIGINT * capital_loss AS age_x_capital_loss,
       age::BIGINT * hours_per_week AS age_x_hours_per_week,
       fnlwgt::BIGINT * fnlwgt AS fnlwgt_x_fnlwgt,
       fnlwgt::BIGINT * education_num AS fnlwgt_x_education_num,
       fnlwgt::BIGINT * capital_gain AS fnlwgt_x_capital_gain,
       fnlwgt::BIGINT * capital_loss AS fnlwgt_x_capital_loss,
       fnlwgt::BIGINT * hours_per_week AS fnlwgt_x_hours_per_week,
       education_num::BIGINT * education_num AS education_num_x_education_num,
       education_num::BIGINT * capital_gain AS education_num_x_capital_gain,
       education_num::BIGINT * capital_loss AS education_num_x_capital_loss,
       education_num::BIGINT * hours_per_week AS education_num_x_hours_per_week,
       capital_gain::BIGINT * capital_gain AS capital_gain_x_capital_gain,
       capital_gain::BIGINT * capital_loss AS capital_gain_x_capital_loss,
       capital_gain::BIGINT * hours_per_week AS capital_gain_x_hours_per_week,
       capital_loss::BIGINT * capital_loss AS capital_loss_x_capital_loss,
       capital_loss::BIGINT * hours_per_week AS capital_loss_x_hours_per_week,
       hours_per_week::BIGINT * hours_per_week AS hours_per_week_x_hours_per_week,
       marital.*
FROM people FULL JOIN marital ON marital_status = marital_status_statistics
