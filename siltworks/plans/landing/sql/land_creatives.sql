-- uses: listed_records
SELECT * EXCLUDE (user_id, run_day), string_split(entity_id, ':')[-1] AS creative_id
FROM listed_records WHERE folder = 'dims/creatives'
