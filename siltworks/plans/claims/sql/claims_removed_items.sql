-- uses: claim_load_states
WITH last_states AS (
    SELECT item_key, max(converted_at) AS last_seen, arg_max(claim, converted_at) AS claim
    FROM claim_load_states GROUP BY ALL
)
SELECT
    item_key, claim.service_provider, claim.claimant_id, claim.claim_item_id,
    claim.charge_amount, claim.allowed_amount, last_seen,
    min(converted_at) AS missing_since, count(*) AS loads_missed
FROM last_states
JOIN (SELECT DISTINCT converted_at FROM claim_load_states) ON converted_at > last_seen
GROUP BY ALL
