SELECT car_model, year_of_manufacture, round_even(price * 100, 0) / 100 AS price, fuel
FROM {{ cars/typed_records }}
QUALIFY row_number() OVER (PARTITION BY car_model ORDER BY format, file_id, record_no) = 1
