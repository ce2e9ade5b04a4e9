-- The latest successful fetch of each sitemap.
SELECT url, coalesce(body, '') AS body FROM crawl_pages WHERE spider = 'sitemap' AND http_status = 200
QUALIFY row_number() OVER (PARTITION BY url ORDER BY fetched_at DESC, fetch_id DESC) = 1
