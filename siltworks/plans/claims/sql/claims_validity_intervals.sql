-- uses: claim_load_states
WITH marked AS (
    SELECT *, claim IS DISTINCT FROM lag(claim) OVER in_time AS is_start
    FROM claim_load_states WINDOW in_time AS (PARTITION BY item_key ORDER BY converted_at)
),
numbered AS (
    SELECT *, sum(is_start::INT) OVER (PARTITION BY item_key ORDER BY converted_at) AS stretch
    FROM marked
),
stretches AS (
    SELECT item_key, stretch, claim, min(converted_at) AS valid_from, count(*) AS load_count
    FROM numbered GROUP BY ALL
)
SELECT
    item_key, valid_from,
    lead(valid_from) OVER (PARTITION BY item_key ORDER BY stretch) AS valid_to,
    load_count, claim.*
FROM stretches
