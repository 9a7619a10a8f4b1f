WITH table_rows AS {{ pages/html_table_rows }}, headings AS (
    SELECT page_id, [split_part(heading, ' ', 1) FOR heading IN cells] AS names
    FROM table_rows WHERE row_no = 0
)
SELECT url, page_id, row_no,
       cells[list_position(names, 'Age')] AS age_group,
       cells[list_position(names, '2004')] AS year_2004,
       cells[list_position(names, '2005')] AS year_2005,
       cells[list_position(names, '2006')] AS year_2006,
       cells[list_position(names, '2007')] AS year_2007,
       cells[list_position(names, '2008')] AS year_2008,
       cells[list_position(names, '2009')] AS year_2009,
       cells[list_position(names, '2010')] AS year_2010,
       cells[list_position(names, '2011')] AS year_2011,
       cells[list_position(names, '2012')] AS year_2012,
       cells[list_position(names, '2013')] AS year_2013,
       cells[list_position(names, '2014')] AS year_2014,
       cells[list_position(names, '2015')] AS year_2015,
       cells[list_position(names, '2016')] AS year_2016,
       cells[list_position(names, '2017')] AS year_2017,
       cells[list_position(names, '2018')] AS year_2018,
       cells[list_position(names, '2019')] AS year_2019,
       cells[list_position(names, '2020')] AS year_2020,
       cells[list_position(names, '2021')] AS year_2021,
       cells[list_position(names, '2022')] AS year_2022,
       cells[list_position(names, '2023')] AS year_2023
FROM {{ pages/latest_pages }} JOIN table_rows USING (page_id) JOIN headings USING (page_id)
WHERE row_no > 0
