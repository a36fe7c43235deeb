-- uses: judged_responses
SELECT run_day, entity, outcome, count(*) AS responses FROM judged_responses GROUP BY ALL
