-- uses: claim_lines
SELECT _path, fields.* FROM claim_lines
