-- Every response with its outcome, elements and next token.
SELECT
    *,
    try_cast(body AS JSON) AS doc,
    CASE
        WHEN doc IS NULL THEN 'bad_json'
        WHEN list_has_any(json_keys(doc), ['errorDetailType', 'code']) THEN 'api_error'
        WHEN 'elements' IN json_keys(doc) THEN 'data'
        ELSE 'no_data'
    END AS outcome,
    outcome IN ('data', 'no_data') AS is_answer,
    CASE WHEN outcome = 'data' THEN json_extract(doc, '$.elements[*]') END AS elements,
    CASE WHEN outcome = 'data'
        THEN nullif(json_value(doc, '$.metadata.nextPageToken') ->> '$', '')
    END AS next_token,
    coalesce(
        [nullif(element::TEXT, 'null') FOR element IN elements], ['{"msg": "no data"}']
    ) AS payloads
FROM api_responses
