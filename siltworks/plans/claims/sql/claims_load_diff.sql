-- uses: claim_load_states
WITH loads AS (
    SELECT converted_at, lag(converted_at) OVER (ORDER BY converted_at) AS previous_load
    FROM (SELECT DISTINCT converted_at FROM claim_load_states)
),
earlier AS (
    SELECT item_key, loads.converted_at, claim AS old
    FROM claim_load_states AS states JOIN loads ON states.converted_at = previous_load
)
SELECT
    converted_at,
    previous_load,
    count(*) FILTER (old IS NULL) AS added,
    count(*) FILTER (claim IS NULL) AS removed,
    count(old) FILTER (claim IS NOT NULL AND claim IS DISTINCT FROM old) AS changed,
    count(*) FILTER (claim IS NOT DISTINCT FROM old) AS unchanged,
    coalesce(sum(claim.charge_amount), 0) - coalesce(sum(old.charge_amount), 0) AS charge_delta
FROM claim_load_states
FULL JOIN earlier USING (item_key, converted_at)
JOIN loads USING (converted_at)
GROUP BY ALL
