-- uses: claims_fact_items, claims_dim_providers
SELECT
    service_provider, received_year, received_month,
    count(*) AS item_count,
    count(DISTINCT claimant_id) AS claimant_count,
    count(*) FILTER (oi_in_network = 'Y') AS in_network_items,
    sum(charge_amount) AS charge_total,
    sum(allowed_amount) AS allowed_total,
    sum(charge_amount - allowed_amount) AS savings_total
FROM claims_fact_items JOIN claims_dim_providers USING (item_key)
GROUP BY ALL
