-- uses: ads_fact, keyed_ad_listings
WITH totals AS (
    SELECT
        accountid, adid,
        coalesce(sum(impressions), 0)::BIGINT AS impressions,
        coalesce(sum(clicks), 0)::BIGINT AS clicks,
        coalesce(sum(cost), 0) AS cost
    FROM ads_fact WHERE accountid IS NOT NULL AND adid IS NOT NULL GROUP BY ALL
),
newest AS (
    SELECT DISTINCT ON (adid) adid, type, status FROM keyed_ad_listings
    ORDER BY adid, landed_at DESC, status DESC, type DESC NULLS LAST
)
SELECT
    accountid,
    row_number() OVER (PARTITION BY accountid ORDER BY clicks DESC, impressions DESC, adid)::INT
        AS position,
    adid, type, status, impressions, clicks, cost
FROM totals LEFT JOIN newest USING (adid)
QUALIFY position <= 10
