-- uses: claims_current
SELECT
    item_key, lag(item_key) OVER alike AS previous_item_key,
    claimant_id, service_provider, claim_code, received_date,
    (received_date - lag(received_date) OVER alike)::INT AS days_apart, charge_amount
FROM claims_current
WHERE COLUMNS('^(claimant_id|service_provider|claim_code|received_date)$') IS NOT NULL
    AND charge_amount > 0
WINDOW alike AS (
    PARTITION BY claimant_id, service_provider, charge_amount,
        claim_code, claim_code_modifier, claim_code_modifier_2
    ORDER BY received_date, item_key
)
QUALIFY days_apart <= 7
