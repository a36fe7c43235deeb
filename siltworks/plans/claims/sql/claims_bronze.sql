-- uses: claim_lines
SELECT _path, converted_at, json_payload FROM claim_lines
