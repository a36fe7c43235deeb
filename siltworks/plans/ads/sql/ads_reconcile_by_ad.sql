-- uses: ads_mart_build
WITH facts AS (
    SELECT adid, count(*) AS n, sum(impressions) AS shown FROM ads_fact GROUP BY ALL
),
views AS (
    SELECT adid, count(*) AS n, sum(impressions) AS shown FROM ads_mart_view GROUP BY ALL
),
marts AS (
    SELECT adid, count(*) AS n, sum(impressions) AS shown FROM ads_mart_build GROUP BY ALL
)
SELECT
    facts.adid,
    CASE
        WHEN views.n > facts.n THEN 'multiplied'
        WHEN coalesce(marts.n, 0) < facts.n THEN 'refused'
        WHEN listed.adid IS NULL THEN 'unlisted'
    END AS problem,
    facts.n AS fact_rows, views.n AS view_rows, coalesce(marts.n, 0) AS mart_rows,
    coalesce(facts.shown, 0)::BIGINT AS fact_impressions,
    coalesce(views.shown, 0)::BIGINT AS view_impressions,
    coalesce(marts.shown, 0)::BIGINT AS mart_impressions
FROM facts
JOIN views ON facts.adid IS NOT DISTINCT FROM views.adid
LEFT JOIN marts ON facts.adid = marts.adid
LEFT JOIN (SELECT DISTINCT adid FROM ads_dim) AS listed ON facts.adid = listed.adid
WHERE problem IS NOT NULL
