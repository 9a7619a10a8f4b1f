-- The cells of every non-empty line of the CSV files; line 0 is the header.
WITH files AS (
    SELECT file_id, [
        [if(cell LIKE '"%"', replace(cell[2:-2], '""', '"'), cell)
         FOR cell IN regexp_extract_all(line || ',', '("(?:[^"]|"")*"|[^,]*),', 1)]
        FOR line IN regexp_split_to_array(content, '\r?\n') IF line != ''
    ] AS lines
    FROM car_files WHERE suffix(file_name, '.csv')
)
SELECT file_id, lines[1] AS header, unnest(range(len(lines))) AS line_no, unnest(lines) AS cells
FROM files
