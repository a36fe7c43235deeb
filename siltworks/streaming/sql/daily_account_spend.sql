-- uses: ads_fact
SELECT
    accountid, date,
    coalesce(sum(impressions), 0)::BIGINT AS impressions,
    coalesce(sum(clicks), 0)::BIGINT AS clicks,
    coalesce(sum(cost), 0) AS cost,
    coalesce(sum(conversions), 0) AS conversions
FROM ads_fact
GROUP BY ALL
