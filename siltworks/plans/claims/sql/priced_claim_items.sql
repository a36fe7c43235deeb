-- uses: claims_current
SELECT *, charge_amount::DOUBLE / units AS unit_charge
FROM claims_current
WHERE claim_code IS NOT NULL AND charge_amount > 0 AND units > 0
