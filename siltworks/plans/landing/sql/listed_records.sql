-- The landed records of all four listings, with the run that fetched each.
-- uses: api_page_walk
WITH elements AS (
    SELECT api_page_walk.*, url, unnest(payloads) AS json_payload
    FROM api_page_walk JOIN judged_responses USING (response_id)
),
identified AS (
    SELECT *, md5(user_id) AS user_hash,
        coalesce(json_value(json_payload, '$.id') ->> '$', '') AS entity_id,
        json_value(json_payload, '$.status') ->> '$' AS status,
        status IN (
            'ACTIVE', 'ARCHIVED', 'CANCELED', 'DRAFT', 'PAUSED', 'PENDING_DELETION', 'REMOVED'
        ) AS has_wanted_status
    FROM elements
)
SELECT
    user_id, run_day, 'dims/' || entity AS folder,
    concat_ws(
        ':', user_hash, person_id, if(entity = 'accounts', NULL, coalesce(account_id, '')),
        'dims-' || entity, run_day, run_day, 100, page_num
    ) AS landing_key,
    user_hash, person_id,
    if(entity = 'accounts', entity_id, coalesce(account_id, '')) AS account_id,
    entity_id, url, json_payload
FROM identified
WHERE outcome = 'no_data' OR CASE entity
    WHEN 'accounts' THEN (json_value(json_payload, '$.type') ->> '$') IN ('BUSINESS', 'ENTERPRISE')
    WHEN 'campaigngroups' THEN has_wanted_status
    WHEN 'campaigns' THEN has_wanted_status OR status = 'COMPLETED'
    ELSE true
END
