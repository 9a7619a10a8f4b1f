WITH lines AS (
    SELECT unnest(regexp_split_to_array(regexp_replace(content, '(\r\n|\r|\n)$', ''), '\r\n|\r|\n'))
        AS line
    FROM text_files WHERE suffix(file_name, '.txt') AND content != ''
)
SELECT word, count(*) AS n
FROM (SELECT unnest(string_split(line, ' ')) AS word FROM lines)
GROUP BY word
