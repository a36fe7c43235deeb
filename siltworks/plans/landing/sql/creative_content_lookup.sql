-- uses: land_creatives
WITH wanted AS (
    SELECT DISTINCT
        entity_id AS creative_urn,
        json_value(json_payload, '$.content.reference') ->> '$' AS reference,
        if(contains(reference, ':adInMailContent:'), 'message', 'post') AS kind,
        if(kind = 'message', string_split(reference, ':')[-1], reference) AS content_key,
        'https://api.ads.example/rest/' || if(kind = 'message', 'adInMailContents/', 'posts/')
            || replace(url_encode(content_key), '%2F', '/') AS url
    FROM land_creatives WHERE reference IS NOT NULL
),
newest AS (
    SELECT DISTINCT ON (kind, content_key) *, try_cast(body AS JSON) AS doc FROM ad_contents
    ORDER BY kind, content_key, fetched_at DESC, body DESC NULLS LAST
)
SELECT
    wanted.*,
    CASE
        WHEN fetched_at IS NULL THEN 'missing'
        WHEN doc IS NULL OR 'errorDetailType' IN json_keys(doc) THEN 'failed'
        ELSE 'found'
    END AS outcome,
    if(outcome = 'found', body, NULL) AS body
FROM wanted LEFT JOIN newest USING (kind, content_key)
