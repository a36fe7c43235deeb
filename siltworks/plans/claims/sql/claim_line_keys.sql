-- uses: claims_versions
SELECT service_provider, claimant_id, claim_item_id, converted_at, item_key, primary_key
FROM claims_versions
