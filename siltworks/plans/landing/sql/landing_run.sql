-- uses: land_accounts, report_records
SELECT regexp_replace(coalesce(COLUMNS(*), ''), '[\t\r\n]', ' ', 'g')
FROM (
    SELECT * FROM land_accounts
    UNION ALL
    SELECT * EXCLUDE (user_id, run_day)
    FROM listed_records
    SEMI JOIN discovered_accounts USING (user_id, person_id, run_day, account_id)
    WHERE folder IN ('dims/campaigngroups', 'dims/campaigns', 'dims/creatives')
    UNION ALL
    SELECT * EXCLUDE (is_newest, is_newest_discovered, report_day)
    FROM report_records WHERE is_newest_discovered
)
