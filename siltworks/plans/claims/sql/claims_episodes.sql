-- uses: claims_current
WITH marked AS (
    SELECT *, coalesce(received_date - lag(received_date) OVER in_time > 30, true) AS is_start
    FROM claims_current
    WHERE claimant_id IS NOT NULL AND received_date IS NOT NULL
    WINDOW in_time AS (PARTITION BY claimant_id ORDER BY received_date)
),
numbered AS (
    SELECT *, sum(is_start::INT) OVER (PARTITION BY claimant_id ORDER BY received_date) AS episode
    FROM marked
)
SELECT
    claimant_id, episode::INT AS episode_no,
    min(received_date) AS first_date, max(received_date) AS last_date,
    count(*) AS item_count, count(DISTINCT service_provider) AS provider_count,
    sum(charge_amount) AS charge_total, sum(allowed_amount) AS allowed_total
FROM numbered
GROUP BY ALL
