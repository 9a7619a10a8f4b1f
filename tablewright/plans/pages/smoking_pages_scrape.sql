WITH table_rows AS {{ pages/html_table_rows }}, headings AS (
    SELECT page_id, generate_subscripts(cells, 1)::INT AS col_no, unnest(cells) AS heading
    FROM table_rows WHERE row_no = 0
)
SELECT url, page_id, row_no, col_no, heading, cells[col_no] AS value
FROM {{ pages/latest_pages }} JOIN table_rows USING (page_id) JOIN headings USING (page_id)
WHERE row_no > 0
