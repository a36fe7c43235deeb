-- uses: claim_cells
SELECT
    item_key, item_key_version, converted_at, column_name,
    lag(value) OVER (PARTITION BY item_key, column_name ORDER BY item_key_version) AS old_value,
    value AS new_value
FROM claim_cells
QUALIFY item_key_version > 1 AND old_value IS DISTINCT FROM new_value
