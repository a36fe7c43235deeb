-- Every typed claim column of every version, as text.
-- uses: typed_claim_lines
SELECT
    item_key, item_key_version, converted_at, column_name,
    to_json(fields) ->> column_name AS field,
    regexp_replace(to_json(claim) ->> column_name,
        if(column_name LIKE '%_amount', '\.0$', '^$'), '') AS value
FROM (SELECT *, unnest(json_keys(to_json(claim))) AS column_name FROM typed_claim_lines)
