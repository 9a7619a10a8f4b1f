SELECT url, page_id, html
FROM health_pages
WHERE http_status = 200
QUALIFY row_number() OVER (PARTITION BY url ORDER BY fetched_at DESC, page_id DESC) = 1
