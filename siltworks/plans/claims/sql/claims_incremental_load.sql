-- uses: claims_current
WITH earlier AS (
    SELECT item_key, count(*) AS previous_version
    FROM typed_claim_lines WHERE landed_at < '2024-03-31' GROUP BY ALL
)
SELECT
    claims_current.*,
    previous_version,
    CASE
        WHEN previous_version IS NULL THEN 'inserted'
        WHEN previous_version = item_key_version THEN 'kept'
        ELSE 'updated'
    END AS action
FROM claims_current LEFT JOIN earlier USING (item_key)
