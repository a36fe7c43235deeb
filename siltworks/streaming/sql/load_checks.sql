-- uses: typed_claim_lines
SELECT
    converted_at,
    count(*) AS line_count,
    count(*) FILTER (doc IS NULL) AS broken_lines,
    count(*) FILTER (
        claim.service_provider IS NULL OR claim.claimant_id IS NULL OR claim.claim_item_id IS NULL
    ) AS incomplete_keys,
    count(DISTINCT primary_key) FILTER (copies > 1) AS duplicate_keys
FROM (SELECT *, count(*) OVER (PARTITION BY primary_key) AS copies FROM typed_claim_lines)
GROUP BY ALL
