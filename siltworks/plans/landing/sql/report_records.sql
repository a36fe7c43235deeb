-- The records of every due report answer, and whether that answer is its slice's newest among
-- all answers, and among those of discovered accounts.
-- uses: discovered_accounts
WITH answers AS (
    SELECT judged_responses.*, discovered_accounts.user_id IS NOT NULL AS is_discovered
    FROM judged_responses
    LEFT JOIN discovered_accounts USING (user_id, person_id, run_day, account_id)
    WHERE entity = 'creativeperformance' AND is_answer AND run_day - report_day BETWEEN 1 AND 90
),
ranked AS (
    SELECT *,
        row_number() OVER (slice ORDER BY fetched_at DESC, response_id DESC) = 1 AS is_newest,
        row_number() OVER (slice ORDER BY is_discovered DESC, fetched_at DESC, response_id DESC) = 1
            AND is_discovered AS is_newest_discovered
    FROM answers WINDOW slice AS (PARTITION BY user_id, person_id, account_id, report_day)
)
SELECT
    is_newest, is_newest_discovered, report_day, 'facts/creatives' AS folder,
    concat_ws(
        ':', md5(user_id), person_id, coalesce(account_id, ''),
        'facts-creatives', report_day, report_day
    ) AS landing_key,
    md5(user_id) AS user_hash, person_id, coalesce(account_id, '') AS account_id,
    coalesce(json_value(json_payload, '$.pivotValue') ->> '$', '') AS entity_id, url, json_payload
FROM (SELECT *, unnest(payloads) AS json_payload FROM ranked)
