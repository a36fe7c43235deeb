-- uses: ad_report_lines
WITH deliveries AS (
    SELECT
        sourcefile, landed_at,
        coalesce(sum(metrics['impressions']::BIGINT), 0)::BIGINT AS impressions,
        coalesce(sum(metrics['clicks']::BIGINT), 0)::BIGINT AS clicks,
        coalesce(sum(metrics['cost']::DOUBLE), 0) / 1e6 AS cost,
        coalesce(sum(metrics['conversions']::DOUBLE), 0) AS conversions
    FROM ad_report_lines GROUP BY ALL
)
SELECT
    sourcefile, count(*) AS deliveries,
    min(landed_at) AS first_landed_at, max(landed_at) AS last_landed_at,
    arg_min(impressions, landed_at) AS first_impressions,
    arg_max(impressions, landed_at) AS last_impressions,
    arg_min(clicks, landed_at) AS first_clicks, arg_max(clicks, landed_at) AS last_clicks,
    arg_min(cost, landed_at) AS first_cost, arg_max(cost, landed_at) AS last_cost,
    arg_min(conversions, landed_at) AS first_conversions,
    arg_max(conversions, landed_at) AS last_conversions
FROM deliveries
GROUP BY ALL
HAVING count(*) > 1
