-- uses: dated_ad_facts, creative_performance_mart
WITH daily AS (
    SELECT
        platform, account_id, report_day,
        coalesce(sum(impressions), 0)::BIGINT AS impressions,
        coalesce(sum(clicks), 0)::BIGINT AS clicks,
        coalesce(sum(conversions), 0) AS conversions,
        coalesce(sum(cost), 0) AS cost
    FROM (
        SELECT 'search' AS platform, accountid AS account_id, * FROM dated_ad_facts
        UNION ALL BY NAME
        SELECT 'professional' AS platform, * FROM creative_performance_mart
    )
    GROUP BY ALL
)
SELECT *, cost / nullif(sum(cost) OVER (PARTITION BY report_day), 0) AS cost_share FROM daily
