WITH files AS (
    SELECT *, coalesce(nullif(regexp_extract(file_name, '\.(csv|json|xml)$', 1), ''), 'other')
        AS format
    FROM car_files
), counts AS (
    SELECT file_id, count(*) AS n FROM {{ cars/raw_records }} GROUP BY file_id
)
SELECT file_id, file_name, format,
       CASE WHEN format = 'other' THEN 'ignored'
            WHEN n > 0 THEN 'ok'
            WHEN format = 'json' AND regexp_matches(content, '\S') THEN 'malformed'
            WHEN format = 'xml' AND NOT regexp_matches(content, '^$|</root>\s*$') THEN 'malformed'
            ELSE 'empty' END AS status,
       coalesce(n, 0) AS n_records
FROM files LEFT JOIN counts USING (file_id)
