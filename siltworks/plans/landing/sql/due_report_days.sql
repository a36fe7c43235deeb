SELECT DISTINCT
    user_id, person_id, account_id, DATE '2024-04-01' AS run_day, run_day - age::INT AS report_day
FROM ad_accounts, range(1, 91) AS ages(age)
WHERE platform = 'professional' AND person_id IS NOT NULL AND account_id IS NOT NULL
