WITH figures AS (
    SELECT try_cast(regexp_extract(cells[1], '^\d+') AS INT) AS age_from,
           try_cast(regexp_extract(cells[1], '\d+$') AS INT) AS age_to,
           try_cast(cells[-1] AS DOUBLE) AS percentage
    FROM {{ pages/latest_pages }} JOIN {{ pages/html_table_rows }} USING (page_id)
    WHERE row_no > 0 AND cells[1] SIMILAR TO '\d{1,3}([-\x{2013}]\d{1,3}|\+)'
      AND cells[-1] SIMILAR TO '\d+(\.\d+)?'
)
SELECT age_from || coalesce('-' || age_to, '+') AS band, age_from, age_to, count(*) AS n_rows,
       avg(percentage) / 100 AS rate
FROM figures
GROUP BY age_from, age_to
