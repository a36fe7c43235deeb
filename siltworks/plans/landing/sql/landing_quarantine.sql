-- uses: judged_responses
SELECT
    fetched_at, response_id, md5(user_id) AS user_hash, person_id, account_id, entity,
    run_day, report_day, page_token, url, body, outcome AS reason
FROM judged_responses WHERE NOT is_answer
