-- uses: judged_responses
SELECT response_id, entity, unnest(payloads) AS json_payload
FROM judged_responses WHERE outcome = 'data'
