-- uses: discovered_accounts
WITH listings AS (
    SELECT DISTINCT user_id, person_id, run_day, NULL::TEXT AS account_id, 'accounts' AS entity
    FROM api_responses
    UNION ALL
    SELECT *, unnest(['campaigngroups', 'campaigns', 'creatives']) FROM discovered_accounts
),
owed AS (
    SELECT * FROM listings
    UNION ALL BY NAME
    SELECT *, 'creativeperformance' AS entity, run_day - unnest(range(1, 91))::INT AS report_day
    FROM discovered_accounts
    UNION ALL BY NAME
    SELECT listings.*, next_token AS page_token
    FROM listings JOIN judged_responses AS page USING (user_id, person_id, run_day, entity)
    WHERE listings.account_id IS NOT DISTINCT FROM page.account_id
        AND response_id IN (SELECT response_id FROM api_page_walk WHERE stop_reason = 'unanswered')
)
SELECT
    user_id, person_id, run_day, account_id, entity, report_day, page_token,
    count(response_id) AS failed_attempts
FROM (SELECT *, true AS is_owed FROM owed UNION ALL BY NAME SELECT * FROM judged_responses)
GROUP BY ALL
HAVING bool_or(is_owed) AND bool_or(is_answer) IS NOT TRUE
