-- uses: ads_staging
SELECT source_table, json_key, count(*) AS row_count
FROM (
    SELECT
        source_table, unnest(list_distinct(json_keys(try_cast(json_payload AS JSON)))) AS json_key
    FROM (
        SELECT source_table, json_payload FROM ads_staging
        UNION ALL
        SELECT 'claim_snapshots', json_payload FROM claim_snapshots
    )
)
GROUP BY ALL
