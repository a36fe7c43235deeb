-- uses: typed_claim_lines
SELECT primary_key, item_key, item_key_version, _path, converted_at, claim.* FROM typed_claim_lines
