WITH named AS (
    SELECT *, cells[list_position(header, column_name)] AS cell
    FROM (SELECT *, unnest(list_distinct(header)) AS column_name FROM {{ cars/csv_lines }})
), kinds AS (
    SELECT column_name,
           CASE WHEN line_no = 0 THEN 'header'
                WHEN coalesce(cell, '') IN ('', 'NA', 'N/A', 'NaN', 'NULL', 'null') THEN 'missing'
                WHEN cell SIMILAR TO '[+-]?\d+' AND try_cast(cell AS BIGINT) IS NOT NULL
                    THEN 'integer'
                WHEN cell SIMILAR TO '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?' THEN 'decimal'
                ELSE 'text' END AS kind
    FROM named
)
SELECT column_name, count(*) FILTER (kind = 'header') AS n_files,
       count(*) FILTER (kind = 'missing') AS n_missing,
       count(*) FILTER (kind = 'integer') AS n_integer,
       count(*) FILTER (kind = 'decimal') AS n_decimal, count(*) FILTER (kind = 'text') AS n_text,
       CASE WHEN n_text > 0 OR n_integer + n_decimal = 0 THEN 'string'
            WHEN n_decimal > 0 THEN 'double' ELSE 'bigint' END AS inferred_type
FROM kinds
GROUP BY column_name
