-- uses: judged_responses
SELECT response_id, entity, outcome, len(elements)::INT AS element_count, next_token
FROM judged_responses
