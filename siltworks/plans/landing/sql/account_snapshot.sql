SELECT TIMESTAMP '2024-04-01' AS converted_at, to_json(ad_accounts)::TEXT AS json_payload
FROM ad_accounts
