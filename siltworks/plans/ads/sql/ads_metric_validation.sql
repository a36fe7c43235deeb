-- uses: ads_staging, ad_metric_keys
SELECT
    source_table, sourcefile, metric,
    json_value(try_cast(json_payload AS JSON), '$.metrics.' || metric_key) ->> '$' AS bad_value,
    count(*) AS row_count
FROM ads_staging, ad_metric_keys
WHERE source_table IN ('ad_reports', 'ad_basic_reports')
    AND NOT contains(json_payload, 'no data')
    AND bad_value IS NOT NULL
    AND if(
        metric IN ('impressions', 'clicks'),
        try_cast(regexp_extract(bad_value, '^ *[+-]?\d+ *$') AS BIGINT) IS NULL,
        NOT regexp_full_match(bad_value, ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *')
    )
GROUP BY ALL
