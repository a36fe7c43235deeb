-- uses: claims_versions
SELECT item_key, item_key_version, _path, converted_at FROM claims_versions
