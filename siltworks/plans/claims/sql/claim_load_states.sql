-- Each item's highest version in each timed load.
-- uses: typed_claim_lines
SELECT item_key, converted_at, arg_max(claim, item_key_version) AS claim
FROM typed_claim_lines
WHERE converted_at IS NOT NULL
GROUP BY ALL
