-- Successful pages without their comments and scripts. The statements built on this one match
-- tags by pattern, which is enough for pages that nest neither tables nor lists.
SELECT page_id, regexp_replace(html, '(?is)<!--.*?-->|<script.*?</script>', '', 'g') AS html
FROM health_pages
WHERE http_status = 200 AND html IS NOT NULL
