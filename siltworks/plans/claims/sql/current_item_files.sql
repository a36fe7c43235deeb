-- uses: claims_current
SELECT item_key, item_key_version, _path, converted_at FROM claims_current
