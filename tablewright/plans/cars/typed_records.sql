SELECT file_id, format, record_no::INT AS record_no, nullif(fields[1], '') AS car_model,
       if(fields[2] SIMILAR TO '\s*[+-]?\d+\s*', try_cast(fields[2] AS INT), NULL)
           AS year_of_manufacture,
       if(fields[3] SIMILAR TO '[-+.\deE\s]+', try_cast(fields[3] AS DOUBLE), NULL) AS price,
       nullif(fields[4], '') AS fuel
FROM {{ cars/raw_records }}
