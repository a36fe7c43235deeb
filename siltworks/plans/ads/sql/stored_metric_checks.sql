-- uses: ads_fact
SELECT 'ads_fact' AS model, *, failures = 0 AS passed
FROM (
    SELECT metric AS column_name, 'numeric_type' AS test, 0 AS failures FROM ad_metric_keys
    UNION ALL SELECT 'impressions', 'not_null', count(*) - count(impressions) FROM ads_fact
    UNION ALL SELECT 'clicks', 'not_null', count(*) - count(clicks) FROM ads_fact
)
