SELECT DISTINCT ON (kind, content_key) * FROM ad_contents
ORDER BY kind, content_key, fetched_at DESC, body DESC NULLS LAST
