-- uses: ads_fact
SELECT
    CASE grouping(accountid, campaignid, adgroupid)
        WHEN 0 THEN 'adgroup' WHEN 1 THEN 'campaign' WHEN 3 THEN 'account' ELSE 'total'
    END AS level,
    accountid, campaignid, adgroupid, count(DISTINCT adid) AS ad_count,
    sum(impressions)::BIGINT AS impressions, sum(clicks)::BIGINT AS clicks,
    sum(cost) AS cost, sum(conversions) AS conversions
FROM ads_fact
GROUP BY ROLLUP (accountid, campaignid, adgroupid)
