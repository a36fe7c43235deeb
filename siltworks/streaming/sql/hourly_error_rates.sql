-- uses: judged_responses
SELECT
    date_trunc('hour', fetched_at) AS hour_start, entity, count(*) AS responses,
    count(*) FILTER (outcome = 'data') AS data_count,
    count(*) FILTER (outcome = 'no_data') AS no_data_count,
    count(*) FILTER (outcome = 'api_error') AS api_error_count,
    count(*) FILTER (outcome = 'bad_json') AS bad_json_count,
    count(*) FILTER (NOT is_answer) / count(*) AS failure_rate
FROM judged_responses
GROUP BY ALL
