-- uses: claims_versions
SELECT item_key, count(*) AS item_key_version FROM claims_versions GROUP BY ALL
