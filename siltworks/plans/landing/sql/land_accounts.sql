-- uses: listed_records
SELECT * EXCLUDE (user_id, run_day) FROM listed_records WHERE folder = 'dims/accounts'
