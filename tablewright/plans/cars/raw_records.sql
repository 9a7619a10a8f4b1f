-- The fields of every record as text. JSON and XML are matched by pattern, which is enough for
-- files of flat records whose only damage is being cut off.
WITH json_files AS (
    SELECT file_id, '[' || regexp_replace(content, '\}\s+\{', '},{', 'g') || ']' AS objects
    FROM car_files WHERE suffix(file_name, '.json')
), json_records AS (
    SELECT file_id, generate_subscripts(objects, 1) AS record_no, unnest(objects) AS record
    FROM (SELECT file_id, json_extract(if(json_valid(objects), objects, '[]'), '$[*]') AS objects
          FROM json_files)
), xml_records AS (
    SELECT file_id, generate_subscripts(elements, 1) AS record_no, unnest(elements) AS record
    FROM (SELECT file_id,
                 regexp_extract_all(content, '(?s)<(?:row|car)>.*?</(?:row|car)>') AS elements
          FROM car_files WHERE suffix(file_name, '.xml') AND regexp_matches(content, '</root>\s*$'))
)
SELECT file_id, 'csv' AS format, line_no AS record_no,
       [cells[list_position(header, name)]
        FOR name IN ['car_model', 'year_of_manufacture', 'price', 'fuel']] AS fields
FROM {{ cars/csv_lines }} WHERE line_no > 0
UNION ALL
SELECT file_id, 'json', record_no,
       json_extract_string(record, ['car_model', 'year_of_manufacture', 'price', 'fuel'])
FROM json_records
UNION ALL
SELECT file_id, 'xml', record_no,
       [regexp_extract(record, '<' || name || '>([^<]*)<', 1)
            .replace('&quot;', '"').replace('&lt;', '<').replace('&gt;', '>').replace('&amp;', '&')
        FOR name IN ['car_model', 'year_of_manufacture', 'price', 'fuel']]
FROM xml_records
