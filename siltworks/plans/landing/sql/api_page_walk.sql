-- uses: judged_responses
WITH RECURSIVE answers AS (
    SELECT
        response_id, page_token, next_token,
        dense_rank() OVER (ORDER BY user_id, person_id, account_id, entity, run_day) AS listing
    FROM judged_responses
    WHERE is_answer AND entity <> 'creativeperformance'
    QUALIFY row_number() OVER (
        PARTITION BY user_id, person_id, account_id, entity, run_day, page_token
        ORDER BY fetched_at DESC, response_id DESC
    ) = 1
),
walk(listing, response_id, next_token, followed) AS (
    SELECT listing, response_id, next_token, []::TEXT[] FROM answers WHERE page_token IS NULL
    UNION ALL
    SELECT walk.listing, answers.response_id, answers.next_token, followed || [page_token]
    FROM walk JOIN answers ON answers.listing = walk.listing AND page_token = walk.next_token
    WHERE page_token NOT IN followed
)
SELECT
    response_id, user_id, person_id, account_id, entity, run_day, page_token,
    len(followed)::INT AS page_num, outcome,
    CASE
        WHEN page_num < max(page_num) OVER (PARTITION BY listing) THEN NULL
        WHEN walk.next_token IS NULL THEN 'end'
        WHEN walk.next_token IN followed THEN 'loop'
        ELSE 'unanswered'
    END AS stop_reason
FROM walk JOIN judged_responses USING (response_id)
