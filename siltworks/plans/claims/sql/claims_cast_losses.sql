-- uses: claim_cells
SELECT
    converted_at, column_name,
    count(value) AS typed_count,
    count(*) - count(field) AS absent_count,
    count(field) - count(value) AS lost_count
FROM claim_cells
WHERE column_name IN (
    'claimant_id', 'claim_item_id', 'received_date', 'charge_amount', 'allowed_amount', 'units'
)
GROUP BY ALL
