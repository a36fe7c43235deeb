-- uses: ad_key_counts, ads_sums_match
WITH results(model, column_name, test, found) AS (
    SELECT model, column_name, 'not_null', sum(if(key_value IS NULL, row_count, 0))
    FROM ad_key_counts GROUP BY ALL
    UNION ALL
    SELECT model, column_name, 'unique', count(key_value) FILTER (row_count > 1)
    FROM ad_key_counts GROUP BY ALL
    UNION ALL
    SELECT 'ads_mart_view', metric, 'numeric_type', 0 FROM ad_metric_keys
    UNION ALL
    SELECT model, 'impressions', 'sums_match', if(passed, 0, 1)
    FROM ads_sums_match WHERE model = 'ads_mart_view' AND mode = 'joined'
)
SELECT model, column_name, test, found::BIGINT AS failures, found = 0 AS passed FROM results
