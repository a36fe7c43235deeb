-- uses: claims_current
SELECT
    item_key, claimant_id, claim_item_id, received_date,
    year(received_date) AS received_year, month(received_date) AS received_month,
    charge_amount, allowed_amount, COLUMNS('^diagnostic_code_'), claim_code, units, oi_in_network
FROM claims_current
