-- uses: dated_ad_facts
WITH daily AS (
    SELECT
        accountid, campaignid, report_day,
        sum(impressions)::BIGINT AS impressions, sum(clicks)::BIGINT AS clicks, sum(cost) AS cost,
        sum(conversions) AS conversions, sum(conversionsvalue) AS conversionsvalue
    FROM dated_ad_facts GROUP BY ALL
)
SELECT
    *,
    clicks / nullif(impressions, 0) AS click_rate,
    cost / nullif(clicks, 0) AS cost_per_click,
    conversionsvalue / nullif(cost, 0) AS return_on_spend,
    sum(cost) OVER (
        PARTITION BY accountid, campaignid ORDER BY report_day RANGE INTERVAL 6 DAYS PRECEDING
    ) AS cost_7d
FROM daily
