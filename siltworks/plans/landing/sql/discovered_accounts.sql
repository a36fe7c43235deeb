-- uses: listed_records
SELECT DISTINCT user_id, person_id, run_day, account_id
FROM listed_records WHERE folder = 'dims/accounts' AND account_id <> ''
