-- uses: claims_current
WITH spend AS (
    SELECT
        service_provider, claimant_id, count(*) AS item_count, sum(allowed_amount) AS allowed_total
    FROM claims_current
    WHERE service_provider IS NOT NULL AND claimant_id IS NOT NULL AND allowed_amount IS NOT NULL
    GROUP BY ALL
)
SELECT
    service_provider,
    row_number() OVER (provider ORDER BY allowed_total DESC, claimant_id)::INT AS position,
    claimant_id, item_count, allowed_total,
    allowed_total::DOUBLE / nullif(sum(allowed_total) OVER provider, 0) AS share
FROM spend
WINDOW provider AS (PARTITION BY service_provider)
QUALIFY position <= 5
