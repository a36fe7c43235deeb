-- uses: claims_versions
SELECT * FROM claims_versions
QUALIFY item_key_version = max(item_key_version) OVER (PARTITION BY item_key)
