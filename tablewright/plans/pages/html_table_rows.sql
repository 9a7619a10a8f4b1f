WITH chosen AS (
    SELECT page_id, regexp_extract_all(
        html, '(?s)(?i:<table[^>]* class=)["'']responsive-enabled["''].*?(?i:</table>)'
    )[2] AS markup
    FROM {{ pages/page_markup }}
), split AS (
    SELECT page_id,
           string_split(regexp_replace(markup, '(?s)<tfoot>.*?</tfoot>', '', 'g'), '<tr>')[2:]
               AS rows
    FROM chosen
), texts AS (
    SELECT page_id, row_no,
           [regexp_replace(cell, '<[^>]*>', ' ', 'g').replace('&nbsp;', ' ')
                .replace('&ndash;', chr(8211)).replace('&#8211;', chr(8211))
                .replace('&lt;', '<').replace('&gt;', '>').replace('&amp;', '&')
            FOR cell IN regexp_split_to_array(markup, '<t[dh]( [^>]*)?>')[2:]] AS cells
    FROM (SELECT page_id, unnest(range(len(rows))) AS row_no, unnest(rows) AS markup FROM split)
)
SELECT page_id, row_no::INT AS row_no,
       [regexp_replace(trim(regexp_replace(cell, '[\s\pZ]+', ' ', 'g')), '<.*?>', ' ', 'g')
        FOR cell IN cells] AS cells
FROM texts
