-- uses: typed_claim_lines
SELECT _path, claim.* FROM typed_claim_lines
