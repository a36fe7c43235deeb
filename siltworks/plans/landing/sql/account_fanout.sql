SELECT DISTINCT platform, user_id, person_id, account_id, entity, kind
FROM ad_accounts JOIN ad_entities USING (platform)
WHERE enabled AND user_id IS NOT NULL AND person_id IS NOT NULL AND account_id IS NOT NULL
