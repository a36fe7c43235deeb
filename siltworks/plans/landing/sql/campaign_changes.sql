-- uses: listed_records
WITH daily AS (
    SELECT
        user_hash, person_id, account_id, entity_id AS campaign_id, run_day,
        max(json_payload) AS doc
    FROM listed_records WHERE folder = 'dims/campaigns' AND entity_id <> '' GROUP BY ALL
),
cells AS (
    SELECT *, json_value(doc, '$.' || field_name) ->> '$' AS new_value
    FROM daily, unnest(['name', 'status', 'campaignGroup', 'dailyBudget.amount']) AS _(field_name)
)
SELECT
    user_hash, person_id, account_id, campaign_id, run_day,
    lag(run_day) OVER in_time AS previous_day,
    field_name, lag(new_value) OVER in_time AS old_value, new_value
FROM cells
WINDOW in_time AS (
    PARTITION BY user_hash, person_id, account_id, campaign_id, field_name ORDER BY run_day
)
QUALIFY previous_day IS NOT NULL AND old_value IS DISTINCT FROM new_value
