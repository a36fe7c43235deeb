-- Every value of every column that must not be null, and whether it must also be unique.
-- uses: claims_bronze, claims_fact_items, claims_dim_codes, claims_dim_providers
WITH cells(model, cell) AS (
    SELECT 'claims_bronze', unnest(map_entries(
        MAP {'_path': _path, 'converted_at': converted_at::TEXT}))
    FROM claims_bronze
    UNION ALL
    SELECT model, unnest(map_entries(MAP {
        'primary_key': primary_key, '_path': _path, 'converted_at': converted_at::TEXT,
        'item_key': item_key, 'item_key_version': item_key_version::TEXT}))
    FROM (
        SELECT 'claims_versions' AS model, * FROM claims_versions
        UNION ALL
        SELECT 'claims_current', * FROM claims_current
    )
    UNION ALL
    SELECT 'claims_fact_items', {'key': 'item_key', 'value': item_key} FROM claims_fact_items
    UNION ALL
    SELECT 'claims_dim_providers', {'key': 'item_key', 'value': item_key} FROM claims_dim_providers
    UNION ALL
    SELECT 'claims_dim_codes', {'key': 'primary_key', 'value': primary_key} FROM claims_dim_codes
)
SELECT
    model, cell.key AS column_name, cell.value AS key_value,
    cell.key IN ('primary_key', 'item_key')
        AND (model, cell.key) <> ('claims_versions', 'item_key') AS must_be_unique
FROM cells
