-- uses: priced_claim_items
SELECT
    item_key, service_provider, claim_code, unit_charge, median_unit_charge, peer_count,
    unit_charge / median_unit_charge AS times_median
FROM priced_claim_items
JOIN (
    SELECT claim_code, median(unit_charge) AS median_unit_charge, count(*) AS peer_count
    FROM priced_claim_items GROUP BY ALL
) USING (claim_code)
WHERE peer_count >= 5 AND unit_charge > 3 * median_unit_charge
